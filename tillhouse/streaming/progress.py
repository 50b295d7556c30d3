"""Checkpoints and persistent state that let a streaming stage resume after a restart."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import KeyedTable, MergeFunction

END_OF_INPUT = 2**62
"""Sentinel watermark, in epoch microseconds, that is later than any arrival time."""

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class CarryoverState:
    """A small set of rows carried from one micro-batch to the next, such as those of an open time slot.

    The rows are stored as Parquet under the batch id, so a replayed batch starts from the same state.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def added_to(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with any rows carried over from the batch before ``batch_id``."""
        previous_folder = self._folder / (batch_id - 1)
        if not previous_folder.exists():
            return df
        return df.unionByName(
            df.sparkSession.read.schema(df.schema).parquet(previous_folder.uri)
        )

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Save rows for the next batch and delete state from this run that is no longer needed for replay."""
        self._folder.add_folder(
            batch_id, df.hint("rebalance").write.parquet, disposable=True
        )
        (self._folder / (batch_id - 2)).discard()


@dataclass(frozen=True)
class Progress:
    """A job's shared checkpoint folder. Use ``progress / name`` to scope it to one stage."""

    folder: Folder

    def __truediv__(self, name: str) -> "Progress":
        return Progress(self.folder / name)

    @property
    def name(self) -> str:
        """The stage's name."""
        return self.folder.name

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint location where Spark stores its offsets."""
        return self.folder / "checkpoint"

    def last_batch_id(self) -> int | None:
        """Return the id of the last committed micro-batch, if any."""
        return max(map(int, (self.checkpoint / "commits").names()), default=None)

    def carry(self, name: str) -> CarryoverState:
        """Return the named state for rows carried from one micro-batch to the next."""
        return CarryoverState(self.folder / "carry" / name)

    def table(
        self, name: str, schema: StructType, merge: MergeFunction, sort_by: str
    ) -> KeyedTable:
        """Return a keyed table in which the stage can retain state indefinitely.

        Unlike Spark's state store, it has no fixed partition count and is never fully loaded: a batch
        reads only the files that may contain its keys, and can join to it like any DataFrame.
        """
        return KeyedTable(
            self.folder / "tables" / name,
            schema,
            merge=merge,
            sort_by=sort_by,
            disposable=True,
        )

    def advance_clock(self, watermark: datetime | None) -> None:
        """Signal that all rows arriving before ``watermark`` have been delivered. None signals end of input."""
        watermark_micros = (
            END_OF_INPUT
            if watermark is None
            else (watermark - _EPOCH) // timedelta(microseconds=1)
        )
        (self.folder / "heartbeats").add_text(str(watermark_micros))

    def heartbeats(self) -> DataFrame:
        """Return the heartbeats written by ``advance_clock`` as a stream with a ``latest`` column."""
        heartbeats_df = self.folder.spark.readStream.text(
            (self.folder / "heartbeats").create().uri
        )
        return heartbeats_df.select(
            F.timestamp_micros(F.col("value").cast("long")).alias("latest")
        )
