"""Structured Streaming stages and utilities to run, stop and resume them."""
