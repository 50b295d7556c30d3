"""Pack tokenized documents into training sequences with little padding and few document splits."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices, pack_binary
from tillhouse.llm.byte_bpe import CACHE_SLICE_BYTES, encoder, broadcast_tokenizer
from tillhouse.llm.packing_plan import PlacementRun, plan_runs
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import map_batches, slice_batches, text_bytes, to_valid_utf8

TOKEN_ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, serial long"


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
    max_depth: int = 3,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``window`` tokens.

    Each document is encoded with the byte-level BPE tokenizer at ``tokenizer_path`` and terminated
    with ``eos_id``; a null or empty text yields only that id. Full-window pieces form their own
    sequences and are never shuffled. The remainder shares a sequence with up to ``max_depth`` - 1
    other pieces (see ``packing_plan``), or is packed greedily and may be split once more. Pieces of
    equal length are placed in input order. Every row is packed without truncation, including
    duplicates and null ids. Only ``doc_id`` and ``text`` are read, and empty input produces no pieces.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``token_ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Sequence ids
    are consecutive from 0, and the pieces in each sequence are contiguous from offset 0.
    """
    if window < 1 or max_depth < 1:
        raise ValueError("window and depth must be at least 1")
    spark = docs.sparkSession
    tokenizer_definition = broadcast_tokenizer(spark, tokenizer_path)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes(to_valid_utf8()).alias("text")
    )
    pieces = map_batches(
        texts,
        lambda batches: _tokenize_and_split(
            batches, tokenizer_definition.value, window, eos_id
        ),
        _PIECES_SCHEMA,
    )
    pieces = store(pieces.withColumn("task", F.spark_partition_id()), "pieces")

    # Each task indexes its pieces locally by length, so no task has to process all pieces of one length.
    running_total_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    counts = store(
        counts.withColumn(
            "before", F.sum("count").over(running_total_window) - F.col("count")
        ),
        "counts",
    )
    histogram = dict(counts.groupBy("length").sum("count").collect())
    runs = np.array(plan_runs(histogram, window, max_depth), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(PlacementRun._fields, runs.T))))
    plan = plan.groupBy("length").agg(
        F.collect_list(F.struct("first", "place", "stride")).alias("runs")
    )

    # Both broadcast tables are small: one row per task and one row per length, respectively.
    is_full = F.col("length") == window
    join_keys = ["length", "task"]
    full_pieces = pieces.where(is_full).join(
        F.broadcast(counts.where(is_full)), join_keys
    )
    pieces_with_plan = full_pieces.union(
        pieces.where(~is_full).join(counts, join_keys)
    ).join(F.broadcast(plan), "length")
    piece_index = F.col("before") + F.col("serial")
    run = F.array_max(
        F.filter("runs", lambda candidate: candidate["first"] <= piece_index)
    )
    pieces_with_run = pieces_with_plan.withColumn("run", run)
    global_offset = F.col("run.place") + (piece_index - F.col("run.first")) * F.col(
        "run.stride"
    )
    return _split_at_sequence_ends(
        pieces_with_run.withColumn("place", global_offset), window
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into unpadded ``token_ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pad_sequences(
    sequences: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Right-pad assembled sequences to ``window`` tokens, except those whose length is a power of two.

    Adds ``n_tokens``, the unpadded length, which a trainer can use to build its padding mask.
    """
    length = F.col("n_tokens")
    ids = F.col("token_ids")
    padded = F.rpad(
        ids,
        F.greatest(length, F.lit(window)) * TOKEN_ID_BYTES,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    with_lengths = sequences.withColumn(
        "n_tokens", (F.length(ids) / TOKEN_ID_BYTES).cast("int")
    )
    return with_lengths.withColumn(
        "token_ids", F.when(F.bit_count(length) == 1, ids).otherwise(padded)
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    window: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    counts_by_length = Counter()

    def next_local_index(length: int) -> int:
        counts_by_length[length] += 1
        return counts_by_length[length] - 1

    for batch in slice_batches(batches, CACHE_SLICE_BYTES):
        ids, offsets = encoder(tokenizer_definition)(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
        doc_indices = offsets_to_row_indices(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": pack_binary(
                    ids.astype("<u4"), lengths_to_offsets(lengths)
                ),
                "serial": np.fromiter(
                    map(next_local_index, lengths.tolist()), np.int64
                ),
            }
        )


def _split_at_sequence_ends(pieces: DataFrame, window: int) -> DataFrame:
    length = F.col("length")
    remaining_capacity = window - F.col("place") % window

    def make_segment(offset: Column, size: Column) -> Column:
        return F.struct(offset.cast("long").alias("skipped"), size.alias("size"))

    segments = F.when(
        length <= remaining_capacity, F.array(make_segment(F.lit(0), length))
    )
    segments = segments.otherwise(
        F.array(
            make_segment(F.lit(0), remaining_capacity),
            make_segment(remaining_capacity, length - remaining_capacity),
        )
    )
    return pieces.select("*", F.inline(segments)).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "size AS length",
        f"substring(token_ids, int(skipped * {TOKEN_ID_BYTES} + 1), int(size * {TOKEN_ID_BYTES})) AS token_ids",
        "doc_tokens",
        f"(place + skipped) div {window} AS sequence_id",
        f"(place + skipped) % {window} AS offset",
    )
