"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A string is repeated when two suffixes start with it, that is, when they share a suffix array bucket
at that depth. The array is built in shards. Each suffix is partitioned by a q-gram derived from its
leading bytes, so a bucket never spans shards, and suffixes whose q-gram is unique in the corpus
are pruned before the shuffle. Each shard then refines its buckets on the actual bytes, so the
result is exact: hashes are only used for partitioning.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import evaluate_once
from tillhouse.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    unpack_binary,
)
from tillhouse.llm.blocks import Blocks, text_checksum
from tillhouse.llm.count_exchange import CountLookup
from tillhouse.llm.suffix_buckets import segment_by_minimizer, suffix_buckets
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import map_groups, apply_text_udf

_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Rows with content are candidate pieces still to be checked. Rows with null content are confirmed repeated spans.
_PIECES_SCHEMA = "doc_id long, start long, end long, content binary"
_SORT_BATCH_BYTES = 1 << 18


def find_repeated_spans(
    docs: DataFrame, length: int = 200, gram: int = 64, crowd: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``spans`` for each document that contains a repeated substring.

    A byte is in a span if it lies in a window of ``length`` UTF-8 bytes that also occurs elsewhere,
    in the same document or another, overlaps included. Every occurrence is reported, even the first.
    Spans are maximal, sorted, half-open ranges ``[start, end)``. Null, empty and shorter texts have
    none. Rows with a null id are skipped, and rows that share an id are one document, so duplicate
    rows do not match each other (see ``Blocks``). Texts are never truncated. No other
    column is read, and empty input produces an empty result.

    ``gram`` is the q-gram length used to partition suffixes. ``crowd`` is the hot-key threshold: suffixes
    whose q-gram occurs more often are repartitioned by their full window. Neither affects the result.
    """
    if length < 1 or gram < 1:
        raise ValueError("length and gram must be at least 1")
    blocks = Blocks.of(docs)
    raw_spans = _find_raw_spans(
        blocks, length, sorted({min(gram, length), length}), crowd
    )
    spans = map_groups(
        raw_spans,
        "doc_id",
        _group_spans_by_document,
        f"doc_id long, spans {_SPANS_TYPE}",
    )
    return store(
        blocks.members.select("doc_id", "version").join(spans, "doc_id"),
        "repeated-spans",
    )


def with_repeats_removed(
    docs: DataFrame, length: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Add ``removed_spans`` (see ``find_repeated_spans``) and ``kept_bytes``, the bytes outside those spans.

    A span boundary can fall inside a multi-byte character. With ``whole_characters``, the entire character
    is removed so that ``kept_bytes`` is valid UTF-8. Nothing is removed from rows that do not count as
    documents. Existing columns with either name are replaced.
    """
    spans_df = find_repeated_spans(docs, length)
    keyed_df = docs.select(
        "doc_id", text_checksum().alias("version"), F.struct("*").alias("row")
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    kept_bytes = apply_text_udf(
        partial(_remove_spans, whole_characters=whole_characters),
        "binary",
        "row.text",
        spans,
    )
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("removed_spans", "kept_bytes")
    ]
    return keyed_df.join(spans_df, ["doc_id", "version"], "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        spans.alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
    )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated substrings from ``text`` on character boundaries, preserving all columns.

    For modified rows, ``n_chars`` is updated if present, and the row is dropped if only whitespace
    remains. Rows without repeats, including those with null or empty text, are returned unchanged.
    """
    without_text = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    df = with_repeats_removed(
        docs.select("doc_id", "text", without_text), length, whole_characters=True
    )
    df = evaluate_once(
        df, rest=F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    )
    is_unchanged = F.size("removed_spans") == 0
    row = F.col("row").withField("text", F.col("rest"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("rest")),
        )
    return (
        df.where(is_unchanged | F.col("rest").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_raw_spans(
    blocks: Blocks, length: int, gram_sizes: Sequence[int], crowd: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover all repeated substrings."""
    gram, *longer_grams = gram_sizes

    def extract_keys(texts: pa.Array) -> np.ndarray:
        segments = segment_by_minimizer(*unpack_binary(texts), length, gram)
        return np.repeat(segments.keys, segments.anchors)

    assign_shards = partial(
        _shard_candidate_pieces,
        length=length,
        gram=gram,
        crowd=crowd if longer_grams else np.inf,
    )
    sharded_df = blocks.map_with_counts(
        extract_keys, assign_shards, f"{_PIECES_SCHEMA}, shard long, to_sort boolean"
    )
    checked_df = map_groups(
        sharded_df,
        "shard",
        partial(_sort_shards, length=length),
        _PIECES_SCHEMA,
        _SORT_BATCH_BYTES,
    )
    checked_df = store(
        checked_df.withColumn("piece", F.monotonically_increasing_id()), "suffix-shards"
    )
    duplicate_docs = blocks.members.where(
        (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    )
    spans = checked_df.where("content IS NULL").select("doc_id", "start", "end")
    spans = spans.union(duplicate_docs.select("doc_id", F.lit(0), "n_bytes"))
    skewed_df = checked_df.where("content IS NOT NULL")
    if not longer_grams or skewed_df.isEmpty():
        return spans
    # Equal strings share a key, so pieces with hot keys can be processed as an independent corpus.
    inner = Blocks.of(skewed_df.selectExpr("piece AS doc_id", "content AS text"))
    inner = _find_raw_spans(inner, length, longer_grams, crowd).toDF(
        "piece", "first", "last"
    )
    return spans.union(
        skewed_df.join(inner, "piece").selectExpr(
            "doc_id", "start + first", "start + last"
        )
    )


def _shard_candidate_pieces(
    ids: np.ndarray,
    texts: pa.Array,
    count_of: CountLookup,
    length: int,
    gram: int,
    crowd: float,
) -> dict:
    """Find the pieces of a block that may contain a repeat and assign each to a shard.

    Identical pieces are marked as repeats immediately. Only one copy is shuffled, to match against other blocks.
    """
    data, offsets = unpack_binary(texts)
    segments = segment_by_minimizer(data, offsets, length, gram)
    counts = count_of(segments.keys)
    starts, ends, keys, counts = (
        column[counts > 1] for column in (*segments[:3], counts)
    )
    raw, dictionary = data.tobytes(), {}
    bounds = zip(starts.tolist(), ends.tolist())
    codes = np.array(
        [
            dictionary.setdefault(raw[start:end], len(dictionary))
            for start, end in bounds
        ],
        np.int64,
    )
    _, first_idx, copy_counts = np.unique(codes, return_index=True, return_counts=True)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    locations = ids[doc_idx], starts - offsets[doc_idx], ends - offsets[doc_idx]
    repeats = _merge_spans(*(column[copy_counts[codes] > 1] for column in locations))
    rows = _build_piece_rows(
        [column[first_idx] for column in locations],
        pa.array(list(dictionary), pa.binary()),
        repeats,
    )
    to_sort = np.append(counts[first_idx] <= crowd, np.zeros(len(repeats[0]), bool))
    shard = mix64(mix64(rows["doc_id"]) + rows["start"].view(np.uint64))
    shard[to_sort] = keys[first_idx][to_sort[: len(first_idx)]]
    return rows | {"shard": shard.view(np.int64), "to_sort": to_sort}


def _sort_shards(pieces: pa.RecordBatch, length: int) -> dict:
    """Replace pieces flagged ``to_sort`` with their repeated spans, and pass the other rows through."""
    to_sort = pieces["to_sort"].to_numpy(zero_copy_only=False)
    passthrough = pieces.filter(~to_sort)
    pieces = pieces.filter(to_sort)
    encoded = pieces["content"].dictionary_encode()
    (data, offsets), codes = (
        unpack_binary(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    window_counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    buckets = suffix_buckets(data, length)[suffixes]
    bucket_sizes = np.bincount(buckets, np.repeat(np.bincount(codes), window_counts))
    repeated = suffixes[bucket_sizes[buckets] > 1]
    run_bounds = run_offsets(
        repeated - np.arange(len(repeated)) + offsets_to_row_indices(offsets)[repeated]
    )
    first_suffixes = repeated[run_bounds[:-1]]
    last_suffixes = repeated[run_bounds[1:] - 1]
    runs_before = np.searchsorted(first_suffixes, offsets)
    run_counts = np.diff(runs_before)[codes]
    run_idx = concat_ranges(runs_before[codes], run_counts)
    piece_idx = offsets_to_row_indices(lengths_to_offsets(run_counts))
    shift = (pieces["start"].to_numpy() - offsets[codes])[piece_idx]
    repeats = (
        pieces["doc_id"].to_numpy()[piece_idx],
        first_suffixes[run_idx] + shift,
        last_suffixes[run_idx] + shift + length,
    )
    return _build_piece_rows(
        [passthrough[name].to_numpy() for name in ("doc_id", "start", "end")],
        passthrough["content"],
        repeats,
    )


def _build_piece_rows(
    locations: Sequence[np.ndarray], contents: pa.Array, repeats: Sequence[np.ndarray]
) -> dict:
    columns = dict(
        zip(("doc_id", "start", "end"), map(np.concatenate, zip(locations, repeats)))
    )
    return columns | {
        "content": pa.concat_arrays(
            [contents, pa.nulls(len(repeats[0]), contents.type)]
        )
    }


def _merge_spans(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    by_start = np.lexsort((starts, ids))
    by_end = np.lexsort((ends, ids))
    ids = ids[by_start]
    starts = starts[by_start]
    ends = ends[by_end]
    is_span_start = run_start_mask(ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return ids[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _group_spans_by_document(spans: pa.RecordBatch) -> dict:
    ids, starts, ends = _merge_spans(*(column.to_numpy() for column in spans.columns))
    offsets = run_offsets(ids)
    span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {"doc_id": ids[offsets[:-1]], "spans": to_list_array(span_structs, offsets)}


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = unpack_binary(texts)
    text_starts = offsets[offsets_to_row_indices(spans.offsets.to_numpy())]
    starts, ends = (
        text_starts + column.to_numpy() for column in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data >> 6 == 2, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    return pack_binary(
        data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))
    )
