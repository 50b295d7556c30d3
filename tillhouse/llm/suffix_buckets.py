"""Bucket suffixes by common prefix, and compute minimizer keys that co-locate suffixes with equal prefixes."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, mix64, row_sums, run_start_mask

_PACKED_GRAM_BYTES = 5
# Windows hashed per chunk; small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer: the start of its bucket when sorted by the first ``depth`` bytes.

    This is bucket-pointer refinement (Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix
    Array Construction", 2007), stopped at ``depth``. Suffixes are first bucketed by their leading q-gram.
    Each bucket with multiple suffixes is then sorted by the pointers at a later offset, and split where
    they differ. Each iteration reuses the previous one's pointers, doubling the sorted depth.
    Pointers are undefined for suffixes shorter than ``depth``.
    """
    size = len(data)
    sorted_depth = min(depth, _PACKED_GRAM_BYTES)
    pointer_bits = np.uint64(size.bit_length())
    pointers = np.zeros(size + depth, np.uint64)
    pending = np.arange(size)
    ranks = np.arange(size, dtype=np.uint64)
    keys = _leading_bytes(data, sorted_depth)
    while len(pending):
        keys, order = _sort_with_indices(keys)
        pending = pending[order]
        is_bucket_start = run_start_mask(keys)
        pointers[pending] = np.maximum.accumulate(ranks * is_bucket_start)
        if sorted_depth == depth:
            break
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        pending, ranks = pending[is_tied], ranks[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[pending] << pointer_bits | pointers[offset:][pending]
        sorted_depth += offset
    return pointers[:size].view(np.int64)


class Segments(NamedTuple):
    """Byte ranges covering runs of consecutive windows that share a minimizer key.

    ``anchors`` counts the occurrences of the minimizer q-gram in each range.
    """

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    anchors: np.ndarray


def segment_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Segments:
    """Key every ``window``-byte window within a text by its minimizer, the smallest of its q-gram hashes.

    Equal windows get equal keys regardless of position. Adjacent windows usually do too, so a run can be
    shuffled as one piece of text, or pruned entirely if its key has only one anchor in the corpus.
    """
    ends = offsets[1:]
    boundaries = np.unique(
        np.concatenate([offsets, np.maximum(offsets[:-1], ends - window + 1)])
    )
    empty = np.zeros(0, np.int64)
    chunks = [Segments(empty, empty, empty.view(np.uint64), empty)]
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _hash_qgrams(data[start : start + _CHUNK_SIZE + window - 1], gram)
        minimizers = _sliding_window_reduce(np.minimum, hashes, 1, window - gram + 1)
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(minimizers)]))
            ]
            - start
        ] = True
        runs = np.append(np.flatnonzero(is_start), len(minimizers))
        # If the minimizer leaves the window but the key is unchanged, count another occurrence of that q-gram.
        is_start[1:] |= hashes[: len(minimizers) - 1] == minimizers[:-1]
        chunk = Segments(
            start + runs[:-1],
            start + runs[1:] + window - 1,
            minimizers[runs[:-1]],
            row_sums(is_start, runs),
        )
        within_text = chunk.ends <= ends[np.searchsorted(ends, chunk.starts, "right")]
        chunks.append(Segments(*(column[within_text] for column in chunk)))
    segments = Segments(*map(np.concatenate, zip(*chunks)))
    return segments._replace(keys=mix64(segments.keys))


def _leading_bytes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Pack the first ``n_bytes`` (at most 8) of each suffix into an integer that preserves their sort order."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    ) >> np.uint64(64 - 8 * n_bytes)


def _hash_qgrams(data: np.ndarray, gram: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = left * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
        hashes += right
        return hashes

    n_bytes = min(gram, 8)
    return (
        _sliding_window_reduce(
            combine_hashes,
            _leading_bytes(data, n_bytes)[: len(data) - n_bytes + 1],
            n_bytes,
            gram,
        )
        * GOLDEN_RATIO_64
    )


def _sliding_window_reduce(
    combine, values: np.ndarray, span: int, width: int
) -> np.ndarray:
    """Combine aggregates over ``span`` positions into aggregates over ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and sort indices. Packing the index into the low bits is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << np.uint64(index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(index_bits), (
        packed & np.uint64((1 << index_bits) - 1)
    ).view(np.int64)
