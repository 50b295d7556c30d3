"""Fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.blocks import BLOCK_BYTES_SETTING
from tillhouse.llm.byte_bpe import DEFAULT_TOKENIZER, TOKENIZER_FOLDER_VARIABLE
from tillhouse.session import session_settings


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even a small corpus has enough blocks to exchange counts through relays."""
    with session_settings(spark, {BLOCK_BYTES_SETTING: "1000"}):
        yield


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
