"""Deduplication stages whose results are independent of micro-batch boundaries.

``dropDuplicates`` keeps an arbitrary row within a micro-batch, shuffles every duplicate of a hot key
to one task, and either keeps all keys in the state store indefinitely or drops late rows. These
stages pick the earliest row per key with an aggregation and track keys from earlier batches in a
state table, from which each batch reads only the relevant key ranges. However late a row arrives,
it is processed if it is the first for its key and ignored otherwise.

Streams must have an ``arrived_at`` column. ``seq`` and ``pos`` break ties when present.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import slot_start
from tillhouse.operators.joins import union_all
from tillhouse.operators.keyed import first_per_key
from tillhouse.session import cached, run_concurrently
from tillhouse.streaming.progress import END_OF_INPUT, CarryoverState, Progress
from tillhouse.streaming.runtime import MicroBatch, Sink, Stage

_ARRIVAL_ORDER = ("arrived_at", "seq", "pos")
_HEARTBEAT_STREAM_INDEX = -1


@dataclass(frozen=True)
class WatermarkedBatch(MicroBatch):
    """A micro-batch with a watermark: as of this batch, all rows that arrived before ``clock`` have been emitted."""

    clock_micros: int
    previous_micros: int

    @property
    def clock(self) -> Column:
        """The watermark as a timestamp, always aligned to the start of a window."""
        return F.timestamp_micros(F.lit(self.clock_micros))

    @property
    def previous_clock(self) -> Column:
        """The previous batch's watermark."""
        return F.timestamp_micros(F.lit(self.previous_micros))

    def carrying(self, state: CarryoverState) -> Sink:
        """Return a sink that buffers rows for the next batch, or a no-op sink once the input has ended."""
        return (
            state.leave
            if self.clock_micros < END_OF_INPUT
            else lambda df, batch_id: None
        )


class SeenKeys:
    """Tracks the keys a stage has processed. The first key column must be an integer, date or timestamp."""

    def __init__(self, progress: Progress, keys: StructType) -> None:
        self._names = keys.names
        self._table = progress.table("seen", keys, lambda df: df, sort_by=keys.names[0])

    def process_new(
        self, batch: MicroBatch, df: DataFrame, process: Callable[[DataFrame], None]
    ) -> None:
        """Process rows whose keys were not seen in earlier batches. ``df`` must be cached and unique by key."""
        if not self._table.is_blank(before=batch.id):
            seen_df = self._table.matching(df, *self._names[1:], before=batch.id)
            df = batch.keep(
                df.join(seen_df, self._names, "left_anti").select(*df.columns)
            )
        run_concurrently(
            batch.spark, lambda: process(df), lambda: self._table.upsert(df, batch.id)
        )


def deduplication_stage(
    progress: Progress,
    stream: DataFrame,
    keys: Sequence[str],
    process: Callable[[MicroBatch, DataFrame], None],
    may_repeat: bool = True,
) -> Stage:
    """Build a stage that processes the first row per key immediately, without waiting for its window to close."""
    if not may_repeat:
        return Stage(progress, stream, process)
    seen_keys = SeenKeys(progress, stream.select(*keys).schema)
    order_cols = [name for name in _ARRIVAL_ORDER if name in stream.columns]

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        seen_keys.process_new(
            batch,
            batch.keep(first_per_key(df, keys, order_cols)),
            lambda new_df: process(batch, new_df),
        )

    return Stage(progress, stream, process_batch)


def first_arrival_stage(
    progress: Progress,
    streams: Sequence[DataFrame],
    process: Callable[..., None],
    keys: Sequence[str] = ("id",),
    one_source: bool = False,
    may_repeat: bool = True,
) -> Stage:
    """Build a stage that calls ``process(batch, *dfs)`` with each stream's first row per key.

    Streams must deliver rows in arrival order. Rows are buffered until their 5-second window closes
    in their own stream, so ``process`` sees each stream's windows complete and in order. The batch
    watermark is that of the slowest stream. Out-of-order rows are processed late rather than dropped.

    Set ``one_source`` if the streams derive from the same source, so a row in any of them advances the
    watermark for all. If ``may_repeat`` is false, keys are assumed to be unique and are not tracked.
    """
    window_buffer = progress.carry("open_slot")
    heartbeats_df = progress.heartbeats().withColumn(
        "lane", F.lit(_HEARTBEAT_STREAM_INDEX)
    )
    unioned_df = _union_streams(streams, keys)
    seen_keys = SeenKeys(progress, unioned_df.select(*keys, "lane").schema)

    def process_closed_windows(batch: MicroBatch, df: DataFrame) -> None:
        combined_df = window_buffer.added_to(
            df.withColumn("carried_at", F.lit(-END_OF_INPUT)), batch.id
        )
        arrivals_df = _cache_flattened(
            batch,
            (
                _aggregate_by_key(combined_df, streams, keys)
                if may_repeat
                else combined_df
            ),
        )
        watermarks, previous_watermark = _read_watermarks(
            arrivals_df, len(streams), one_source
        )
        watermarked_batch = WatermarkedBatch(
            batch.spark, batch.id, batch.cleanup, min(watermarks), previous_watermark
        )
        stream_watermark = F.coalesce(
            F.timestamp_micros(F.get(F.lit(watermarks), "lane")),
            watermarked_batch.clock,
        )
        ready_df = arrivals_df.where(F.col("earliest.arrived_at") < stream_watermark)

        def emit(new_df: DataFrame) -> None:
            process(
                watermarked_batch,
                *(
                    new_df.where(F.col("lane") == i).select(f"row_{i}.*")
                    for i in range(len(streams))
                ),
            )

        # Buffer duplicates in the open window too, as the next batch needs them to compute its watermark.
        pending_df = arrivals_df.where(F.col("latest") >= stream_watermark)
        pending_df = pending_df.withColumn(
            "carried_at", F.lit(watermarked_batch.clock_micros).cast("long")
        )
        run_concurrently(
            batch.spark,
            lambda: (
                seen_keys.process_new(batch, ready_df, emit)
                if may_repeat
                else emit(ready_df)
            ),
            lambda: watermarked_batch.carrying(window_buffer)(pending_df, batch.id),
        )

    return Stage(
        progress, union_all([unioned_df, heartbeats_df]), process_closed_windows
    )


def _union_streams(streams: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the streams, storing each row's stream index in ``lane`` and its columns in a ``row_<lane>`` struct."""

    def tag_stream(stream_index: int, stream: DataFrame) -> DataFrame:
        order_cols = (
            name if name in stream.columns else F.lit(0).alias(name)
            for name in _ARRIVAL_ORDER
        )
        return stream.select(
            F.lit(stream_index).alias("lane"),
            *keys,
            F.struct(*stream.columns).alias(f"row_{stream_index}"),
            F.struct(*order_cols).alias("earliest"),
            F.col("arrived_at").alias("latest"),
        )

    return union_all(tag_stream(i, stream) for i, stream in enumerate(streams))


def _aggregate_by_key(
    arrivals_df: DataFrame, streams: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    return arrivals_df.groupBy("lane", *keys).agg(
        *(
            F.min_by(f"row_{i}", "earliest").alias(f"row_{i}")
            for i in range(len(streams))
        ),
        F.min("earliest").alias("earliest"),
        *(F.max(name).alias(name) for name in ("latest", "carried_at")),
    )


def _cache_flattened(batch: MicroBatch, df: DataFrame) -> DataFrame:
    """Cache ``df`` with its structs flattened until the batch ends, and return it with the structs rebuilt.

    Spark's cache neither compresses structs nor prunes their fields, so nested rows take many times
    their on-disk size when cached. A null struct is returned as a struct of nulls.
    """
    struct_fields = {
        field.name: field.dataType.names
        for field in df.schema
        if isinstance(field.dataType, StructType)
    }
    flat_cols = {
        f"{name}_{subfield}": F.col(name)[subfield]
        for name, subfields in struct_fields.items()
        for subfield in subfields
    }
    flat_df = batch.cleanup.enter_context(
        cached(df.withColumns(flat_cols).drop(*struct_fields))
    )

    def rebuild_struct(name: str) -> Column:
        return F.struct(
            *(
                F.col(f"{name}_{subfield}").alias(subfield)
                for subfield in struct_fields[name]
            )
        ).alias(name)

    return flat_df.select(
        *(
            rebuild_struct(name) if name in struct_fields else name
            for name in df.columns
        )
    )


def _read_watermarks(
    arrivals_df: DataFrame, num_streams: int, one_source: bool
) -> tuple[list[int], int]:
    """Return each stream's watermark (its open window's start) and the previous batch's, in epoch microseconds."""
    latest_arrival = F.max("latest")
    window_start_micros = F.when(
        F.unix_micros(latest_arrival) < END_OF_INPUT,
        F.unix_micros(slot_start(latest_arrival)),
    )
    stream_stats = (
        arrivals_df.groupBy("lane")
        .agg(window_start_micros.otherwise(END_OF_INPUT), F.max("carried_at"))
        .collect()
    )
    watermark_by_stream = {i: watermark for i, watermark, _ in stream_stats}
    no_watermark = -END_OF_INPUT
    watermarks = [
        max(
            watermark_by_stream.get(i, no_watermark),
            watermark_by_stream.get(_HEARTBEAT_STREAM_INDEX, no_watermark),
        )
        for i in range(num_streams)
    ]
    return [max(watermarks)] * num_streams if one_source else watermarks, max(
        [no_watermark, *(previous for *_, previous in stream_stats)]
    )
