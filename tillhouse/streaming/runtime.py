"""Lifecycle management for the streaming queries that make up a job."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import cached, session_settings, run_concurrently
from tillhouse.streaming.progress import Progress

DEFAULT_TRIGGER_INTERVAL = "5 seconds"
BACKLOG_SPLIT_BYTES = 16 << 20

Sink = Callable[[DataFrame, int], None]
"""Takes a micro-batch's DataFrame and id. Must be idempotent, since a batch can be replayed."""

# Streaming defaults, applied only when the session does not set its own value.
_STREAM_DEFAULTS = {"spark.sql.streaming.noDataProgressEventInterval": "1s"}
# On a local file system, the default checkpoint file manager spawns several shell commands per rename.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class MicroBatch:
    """Context for the micro-batch that a stage is processing."""

    spark: SparkSession
    id: int
    cleanup: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and keep it cached until the batch ends."""
        self.cleanup.enter_context(cached(df)).count()
        return df

    def write(self, *outputs: tuple[Sink, DataFrame]) -> None:
        """Write the DataFrames to their sinks concurrently."""
        write_tasks = (
            lambda sink=sink, df=df: sink(df, self.id) for sink, df in outputs
        )
        run_concurrently(self.spark, *write_tasks)


@dataclass(frozen=True)
class Stage:
    """A streaming query, defined by an input stream and a function that processes each micro-batch."""

    progress: Progress
    stream: DataFrame
    process: Callable[[MicroBatch, DataFrame], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``. If omitted, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.queryName(
                f"{self.progress.name}-{uuid.uuid4().hex[:8]}"
            )
            .option("checkpointLocation", self.progress.checkpoint.uri)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        # A query copies the session's settings when it starts.
        with _QUERY_START_LOCK, session_settings(
            self.stream.sparkSession, self._unset_defaults()
        ):
            return writer.start()

    def _unset_defaults(self) -> dict[str, str]:
        spark = self.stream.sparkSession
        defaults = {
            **_STREAM_DEFAULTS,
            **(_LOCAL_DEFAULTS if self.progress.checkpoint.is_local() else {}),
        }
        return {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch runs as an ordinary batch query. It needs adaptive execution and a partition
        # count sized for the current cluster, not the one the stream first started on. A backlog gets
        # one shuffle partition per input partition, so partition size does not grow with the backlog.
        spark = batch_df.sparkSession
        shuffle_partitions = (
            self.stream.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        input_partitions = batch_df.rdd.getNumPartitions()
        # Even a small batch has one file per partition from each of a join's two topics, plus a heartbeat.
        if input_partitions > 2 * int(shuffle_partitions) + 1:
            shuffle_partitions = input_partitions
        settings = {
            "spark.sql.adaptive.enabled": "true",
            _SHUFFLE_PARTITIONS_KEY: str(shuffle_partitions),
        }
        with session_settings(spark, settings), ExitStack() as cleanup:
            self.process(MicroBatch(spark, batch_id, cleanup), batch_df)


def sink_stage(progress: Progress, stream: DataFrame, sink: Sink) -> Stage:
    """Create a stage that writes a stream to a single sink."""
    return Stage(progress, stream, lambda batch, batch_df: sink(batch_df, batch.id))


class Job:
    """Stages grouped into layers, where each layer consumes the output of upstream layers."""

    def __init__(self, *layers: Sequence[Stage]) -> None:
        self.layers = layers
        self.stages = {
            stage.progress.name: stage for layer in layers for stage in layer
        }

    def only(self, *stage_names: str) -> "Job":
        """Return a job with only the named stages, for example to run them in a separate Spark application."""
        if unknown := sorted(set(stage_names) - set(self.stages)):
            raise ValueError(
                f"Unknown stages {unknown}; the job has {list(self.stages)}"
            )
        return Job(
            *(
                [stage for stage in layer if stage.progress.name in stage_names]
                for layer in self.layers
            )
        )

    def start(
        self, interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> dict[str, StreamingQuery]:
        """Run all stages continuously. Each can be stopped and restarted independently."""
        return {name: stage.start(interval) for name, stage in self.stages.items()}

    def catch_up(self) -> None:
        """Process the currently available input, then stop without flushing buffered rows."""
        for layer in self.layers:
            with ExitStack() as cleanup:
                queries = []
                for stage in layer:
                    cleanup.enter_context(_limit_split_size(stage.stream.sparkSession))
                    queries.append(stage.start())
                    cleanup.callback(queries[-1].stop)
                for query in queries:
                    query.awaitTermination()

    def advance_clock(self, watermark: datetime | None) -> None:
        """Signal that all rows arriving before ``watermark`` have been delivered. None signals end of input.

        Stages derive their watermarks from input rows, so an idle stream needs this heartbeat to flush its
        last rows. It takes effect in the next micro-batch, so let rate-limited streams catch up first.
        """
        for stage in self.stages.values():
            stage.progress.advance_clock(watermark)

    def keep_time(
        self,
        active_queries: Mapping[str, StreamingQuery],
        max_delay: timedelta,
        paced: bool = False,
    ) -> None:
        """Advance the watermarks of running stages, assuming input is readable within ``max_delay`` of arrival.

        A layer receives the heartbeat only after consuming all upstream output for that input, so
        during a backlog no buffered row expires while its matching row is still upstream.
        Set ``paced`` for rate-limited sources, where a micro-batch may not consume all available input.
        """
        watermark = datetime.now(UTC) - max_delay
        for layer in self.layers:
            queries = [active_queries[stage.progress.name] for stage in layer]
            _await_available_input(queries, paced)
            Job(layer).advance_clock(watermark)
            _await_available_input(queries, paced)

    def finish(self) -> None:
        """Process a bounded input to completion and flush all buffered rows."""
        self.catch_up()
        self.advance_clock(None)
        self.catch_up()


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size at ``BACKLOG_SPLIT_BYTES``.

    A stage caches each split as one block and uses one shuffle partition per split, so a larger backlog
    produces more tasks, not larger ones. A file stream reads this setting from the caller's session
    on every micro-batch, not from the copy made when its query started.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as cleanup:
        # When jobs run concurrently, only the one that lowered the setting may restore it.
        with _QUERY_START_LOCK:
            if (
                parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY))
                > BACKLOG_SPLIT_BYTES
            ):
                cleanup.enter_context(
                    session_settings(
                        spark, {_MAX_PARTITION_BYTES_KEY: str(BACKLOG_SPLIT_BYTES)}
                    )
                )
        yield


def _await_available_input(queries: Sequence[StreamingQuery], paced: bool) -> None:
    """Wait for each query to complete a trigger started after this call. If ``paced``, wait for an empty one."""
    now = datetime.now(UTC)
    for query in queries:
        while True:
            last_progress = query.lastProgress
            if (
                last_progress
                and datetime.fromisoformat(last_progress.timestamp) > now
                and not (paced and last_progress.numInputRows)
            ):
                break
            if not query.isActive:
                raise query.exception() or RuntimeError(f"{query.name} has stopped")
            time.sleep(_POLL_SECONDS)
