"""End-to-end jobs that read the shop's inputs and maintain warehouse tables."""
