"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.llm.arrays import run_offsets, unpack_binary

SLICE_BYTES = 1 << 20


def text_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text_col) if isinstance(text_col, str) else text_col).cast("binary"),
        F.lit(b""),
    )


def to_valid_utf8(text_col: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(text_col).cast("string"))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes. Texts are never split, so a slice may run over by one."""
    starts = unpack_binary(texts)[1][:-1]
    return (slice(*bounds) for bounds in pairwise(run_offsets(starts // size).tolist()))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``size`` bytes of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size):
            # Workers are long-lived, and Arrow would otherwise hold on to its peak memory allocation.
            pa.default_memory_pool().release_unused()
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to output columns with ``func``, which receives ``text`` as bytes."""

    def process_partition(batches):
        return (pa.record_batch(func(batch)) for batch in slice_batches(batches, size))

    return map_batches(docs.withColumn("text", text_bytes()), process_partition, schema)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""

    def run(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    ship_library(SparkSession.active())
    return F.arrow_udf(run, return_type)(*columns)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column,
    size: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text_col`` (as bytes) and ``extra_cols``, one slice at a time."""

    def apply_by_slice(*arrays):
        slices = iter_slices(arrays[0], size)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    return apply_batch_udf(
        apply_by_slice, return_type, text_bytes(text_col), *extra_cols
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = SLICE_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, about ``size`` bytes each, sorted by an integer key.

    Intended for many small groups, where the overhead of one call per group would dominate.
    The caller must ensure that no group is large. For sequential keys starting at 0, set ``tasks`` to
    assign groups round-robin to that many partitions, which balances better than hash partitioning.
    """

    def process_partition(batches):
        return (
            pa.record_batch(func(batch))
            for batch in _rebatch_by_group(batches, key_col, size)
        )

    partitioned_df = (
        df.repartitionById(tasks, key_col) if tasks else df.repartition(key_col)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key_col), process_partition, schema
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_key = [], None
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            keys = chunk[key_col].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffered_key != keys[-1]):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
            buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it with ``addPyFile``, so executors do not need it installed."""
    package_dir = Path(tillhouse.__file__).parent
    archive_path = Path(SparkFiles.get("tillhouse-code.zip"))
    if package_dir.is_dir() and not archive_path.exists():
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
