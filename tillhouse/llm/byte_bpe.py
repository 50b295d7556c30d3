"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Unicode's White_Space characters, which the tokenizer's split pattern treats as spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Target input size per WordCache call. Every call scans the whole cache, so small batches are inefficient.
CACHE_SLICE_BYTES = 4 << 20

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a ``tokenizers`` file and broadcast its JSON definition (a few megabytes).

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by ``TOKENIZER_DIR``.
    """
    path = path or Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"[^!-~]", token["content"]) for token in config["added_tokens"]),
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


class WordCache:
    """Applies a function that maps each word to an int32 sequence, caching recent results.

    Text is split wherever whitespace follows a non-whitespace character. Tokens never cross
    these boundaries, and a word's tokens do not depend on the surrounding text.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = self._answers = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated per-word results and each text's offset into them."""
        data, offsets = unpack_binary(texts)
        boundaries = _find_word_boundaries(data, offsets)
        encoded = pack_binary(data, boundaries).dictionary_encode()
        values, value_offsets = unpack_binary(
            self._recall(encoded.dictionary).take(encoded.indices), np.int32
        )
        return values, value_offsets[np.searchsorted(boundaries, offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        # Building the hash table on the requested words is cheaper than building it on the whole cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices[request_indices[hits]] = hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._answers = pa.concat_arrays(
            [self._answers, self._function(uncached_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        results = self._answers.take(cache_indices)
        if self._words.nbytes + self._answers.nbytes > _REMEMBERED_BYTES:
            self._words, self._answers = words, results
        return results


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordCache:
    """Return a caching encoder whose token ids match the ``tokenizers`` library, without adding special tokens."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level vocabulary represents each byte as one character, so string length equals byte length.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode(words: pa.Array) -> pa.Array:
        ids = array("i")
        for text in join_words_in_chunks(words):
            ids.extend(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.asarray(ids)
        return pack_binary(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), unpack_binary(words)[1]
            ),
        )

    return WordCache(encode)


def join_words_in_chunks(words: pa.Array) -> list[str]:
    """Concatenate words in chunks of up to ``_WORDS_PER_CALL``, splitting where adjacent words would merge."""
    data, offsets = unpack_binary(words)
    forced_splits = np.setdiff1d(
        offsets, _find_word_boundaries(data, offsets[:1]), assume_unique=True
    )
    return (
        pack_binary(data, np.union1d(offsets[::_WORDS_PER_CALL], forced_splits))
        .cast(pa.string())
        .to_pylist()
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data > 127))
    for space in (space.encode() for space in WHITE_SPACE if not space.isascii()):
        positions = after_multibyte
        for lookback, byte in enumerate(reversed(space), 1):
            positions = positions[data.take(positions - lookback, mode="clip") == byte]
        is_boundary[positions] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
