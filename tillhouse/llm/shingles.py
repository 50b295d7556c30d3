"""Shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles
are globally ordered by ascending frequency. A set is indexed on a prefix of its shingles: rare ones
individually, frequent ones in combinations of two or three, which are far more selective. The prefix
is extended until any set sharing none of its signatures would miss too many shingles to be similar.
"""

from collections.abc import Sequence
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
)
from tillhouse.llm.words import hash_ngrams, split_words


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the row offsets.

    A text with fewer than ``width`` words forms a single shingle. A text without words has none.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], padding), 0
    )
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingles = hash_ngrams(padded, width)[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def min_required_overlap(set_size, percent: int):
    """Return the minimum number of shingles a set must share with another to reach ``percent`` similarity."""
    return -(-set_size * percent // 100)


def compute_signatures(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    percent: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the signatures of a set of ``set_size`` shingles, given the sorted ones that also occur in other sets.

    Each signature comes with an upper bound on the overlap, valid when it is the first one two sets share.

    A shingle's arity (combination size) grows by one for each of the ``class_limits`` its frequency exceeds.
    To limit the combinations for long texts, each frequency class is hashed into buckets, and shingles
    are only combined within a bucket. Two sets must use the same bucket count, so it is derived from the
    smaller set's size rounded down to a power of two, and each set is indexed for every possible count.
    """
    order = np.argsort(frequencies, kind="stable")
    shingles, arities = shingles[order], 1 + np.searchsorted(
        class_limits, frequencies[order]
    )
    min_overlap = min_required_overlap(set_size, percent)
    miss_threshold = len(shingles) - min_overlap + 1
    single_signatures = shingles[:miss_threshold], len(shingles) - np.arange(
        miss_threshold
    )
    if arities[miss_threshold - 1] == 1:
        return single_signatures
    # A bucket can share arity - 1 shingles without a signature match. The total must stay below min_overlap.
    max_undetected = sum(range(len(class_limits) + 1))
    powers = range(min_overlap.bit_length() - 1, set_size.bit_length())
    bucket_counts = {
        (percent << power) // (100 * (max_undetected + 1)) for power in powers
    }
    signatures = (
        (
            _hash_combinations(shingles, arities, n, miss_threshold)
            if n
            else single_signatures
        )
        for n in bucket_counts
    )
    return tuple(map(np.concatenate, zip(*signatures)))


def _hash_combinations(
    shingles: np.ndarray, arities: np.ndarray, n_buckets: int, miss_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = arities * n_buckets + (shingles % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    # If no k-combination in a bucket is shared, each shingle from the k-th onward implies one more miss.
    implies_miss = np.empty(len(buckets), bool)
    implies_miss[order] = (
        np.arange(1, len(buckets) + 1) - offsets[offsets_to_row_indices(offsets)]
        >= arities[order]
    )
    prefix = order[order <= np.flatnonzero(implies_miss)[miss_threshold - 1]]
    offsets = run_offsets(buckets[prefix])
    starts, lengths = offsets[:-1], np.diff(offsets)
    bucket_arities = arities[prefix[starts]]
    max_overlap = len(shingles) - lengths_to_offsets(implies_miss)
    signatures = []
    for length, arity in set(zip(lengths.tolist(), bucket_arities.tolist())):
        bucket_starts = starts[(lengths == length) & (bucket_arities == arity)]
        indices = prefix[
            bucket_starts[:, None, None] + _combination_indices(length, arity)
        ].reshape(-1, arity)
        sums = shingles[indices].sum(axis=1)
        signatures.append(
            (sums if arity == 1 else mix64(sums), max_overlap[indices[:, -1]])
        )
    return tuple(map(np.concatenate, zip(*signatures)))


@cache
def _combination_indices(length: int, arity: int) -> np.ndarray:
    return np.array(list(combinations(range(length), arity)), np.int64).reshape(
        -1, arity
    )
