"""Vectorized word tokenization and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, row_sums


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words encoded as indices into the batch's ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def to_arrow_strings(texts: pa.Array) -> pa.Array:
    """Reinterpret bytes as the string type required by Arrow's string functions."""
    return texts.cast(pa.binary()).view(pa.string())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(to_arrow_strings(texts)))
    words = word_lists.flatten().view(pa.binary())
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        lengths_to_offsets(row_sums(non_empty, offsets)),
        encoded.dictionary,
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` words."""
    num_ngrams = max(0, len(word_hashes) - width + 1)
    hashes = word_hashes[:num_ngrams].astype(np.uint64)
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams].view(np.uint64)
    return mix64(hashes)
