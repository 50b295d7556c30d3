"""Parquet tables with idempotent writes.

Spark replays a micro-batch with the same id if the query stopped before committing it, so each
table stores a batch id at most once. A table is tied to a single writer and that writer's
checkpoint directory: a new checkpoint requires a new table.

Compaction and rewrites never rely on deletes. Reads skip superseded files; ``tidy`` deletes
those created by this process and lists the rest for the storage retention policy.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from itertools import chain
from math import ceil, inf
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import filter_referenced_rows, union_all
from tillhouse.schemas import DATE, conform_to_schema, drop_fields
from tillhouse.sources.folders import Folder, cleanup_paths

MergeFunction = Callable[[DataFrame], DataFrame]

INITIAL_LOAD_BATCH_ID = -1
"""Batch id reserved for data loaded before the table's stream starts."""

TARGET_FILE_BYTES = 128 << 20

_BATCH_DIR_PREFIX = "batch_id="


@dataclass(frozen=True)
class _ParquetDataset:
    folder: Folder
    schema: StructType
    partition_by: str | None = None
    rebalance: bool = True
    row_group_bytes: int | None = field(default=None, kw_only=True)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer. Rebalancing writes one file per small partition and splits large ones across tasks."""
        df = conform_to_schema(df, self.schema)
        options = (
            {"parquet.block.size": self.row_group_bytes} if self.row_group_bytes else {}
        )
        if not self.partition_by:
            return df.write.options(**options)
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        return df.write.options(**options).partitionBy(self.partition_by)

    def _unless_empty(self, df: DataFrame) -> Callable[[str], bool]:
        """Return an ``add_folder`` callback that writes ``df`` and reports whether it had any rows.

        For unpartitioned output, Spark writes a file even if the DataFrame is empty.
        """

        def write(path: str) -> bool:
            self._writer(df).parquet(path)
            staging_dir = Folder(self.folder.spark, path)
            return (
                bool(self.partition_by)
                or len(staging_dir.names()) > 1
                or not self._scan(staging_dir, [staging_dir]).isEmpty()
            )

        return write

    def _refuse_if_behind(self, batch_id: int, committed_ids: list[int]) -> None:
        """Reject a stale batch id. Only the last batch is replayed, so an older id means the checkpoint was lost."""
        if INITIAL_LOAD_BATCH_ID < batch_id < max(committed_ids, default=batch_id):
            raise ValueError(
                f"{self.folder.uri} already holds batch {max(committed_ids)} but was given batch {batch_id}: "
                "it belongs to a job with another progress folder"
            )

    def _scan(self, root: Folder, paths: list[Folder]) -> DataFrame:
        spark = root.spark
        if not paths:
            null_cols = (F.lit(None).alias(name) for name in self.schema.names)
            return conform_to_schema(
                spark.range(1).limit(0).select(*null_cols), self.schema
            )
        reader = spark.read.schema(self.schema).option("basePath", root.uri)
        return reader.parquet(*(path.uri for path in paths)).selectExpr(
            *self.schema.names
        )


@dataclass(frozen=True)
class Table(_ParquetDataset):
    """A plain Parquet table, usually partitioned by day, that any tool can read.

    New files for existing partitions are first staged atomically as a *rewrite*, along with a manifest
    of the files they replace. They are moved into place once the replaced files have been deleted.
    """

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        if not self._rewrites():
            return self._scan(
                self.folder, [self.folder] if self.folder.exists() else []
            )
        replaced_files = self._replaced(self._rewrites())

        def iter_active_paths(root: Folder) -> Iterator[Folder]:
            for value, partition in self._partitions(root).items():
                excluded = replaced_files.get(value)
                yield from (
                    (
                        partition / name
                        for name in partition.names()
                        if name not in excluded
                    )
                    if excluded
                    else [partition]
                )

        return union_all(
            self._scan(root, list(iter_active_paths(root))) for root in self._roots()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        if self.folder.names() or self._rewrites():
            self._supersede(self._writer(df))
            self.tidy()
        else:
            self._writer(df).parquet(self.folder.uri, mode="append")

    def replace_partition(self, partition_value: object, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty."""
        self._supersede(
            self._writer(df.withColumn(self.partition_by, F.lit(partition_value))),
            [str(partition_value)],
        )
        self.tidy()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once.

        The whole batch is written to a staging directory, then its files are moved into place.
        A replay finds that directory and moves only the remaining files.
        """
        staging_root = self.folder / "_received"
        staged_ids = sorted(map(int, staging_root.names()))
        self._refuse_if_behind(batch_id, staged_ids)
        staging_root.add_folder(batch_id, self._unless_empty(df), disposable=True)
        (staging_root / batch_id).merge_into(self.folder)
        for completed_id in staged_ids[:-1]:
            (staging_root / completed_id).discard()

    @property
    def is_daily(self) -> bool:
        """Whether the table is partitioned by a date column."""
        return (
            bool(self.partition_by) and self.schema[self.partition_by].dataType == DATE
        )

    def by_day(self) -> DataFrame:
        """Read a date-partitioned table, exposing the partition date as ``dt``."""
        return self.read().withColumn("dt", F.col(self.partition_by))

    def files(
        self, partition_values: Collection[str] | None = None
    ) -> dict[str, list[Folder]]:
        """Return active data files keyed by partition value as a string, optionally for the given partitions only."""
        replaced_files = self._replaced(self._rewrites())
        active_files = defaultdict(list)
        for root in self._roots():
            for value, partition in self._partitions(root).items():
                if partition_values is None or value in partition_values:
                    active_files[value] += [
                        partition / name
                        for name in set(partition.names())
                        - replaced_files.get(value, set())
                    ]
        return {value: files for value, files in active_files.items() if files}

    def rewrite(
        self, partition_values: Collection[object], transform: MergeFunction
    ) -> None:
        """Atomically rewrite the given partitions by applying ``transform`` to their rows."""
        if partition_values:
            df = self.read().where(F.col(self.partition_by).isin(*partition_values))
            self._supersede(
                self._writer(transform(df)), list(map(str, partition_values))
            )

    def merge_small_files(
        self, below: object = None, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact partitions that have at least twice as many files as their size requires.

        ``below`` is an optional exclusive upper bound on the partition value. An unpartitioned table
        is always open to new writes, so only its files smaller than half of ``file_bytes`` are compacted.
        """
        if not self.partition_by:
            return self._merge_loose_files(file_bytes)
        partition_col = F.col(self.partition_by).cast("string")

        def is_eligible(value: str) -> bool:
            """Check the ``below`` bound, skipping null and values that are escaped in directory names."""
            return bool(re.fullmatch("[0-9a-z][0-9a-z_-]*", value)) and (
                below is None or value < str(below)
            )

        while True:
            candidates = {
                value: files
                for value, files in self.files().items()
                if is_eligible(value) and len(files) > 1
            }
            target_counts = {
                value: ceil(sum(map(Folder.size, files)) / file_bytes)
                for value, files in candidates.items()
            }
            target_counts = {
                value: count
                for value, count in target_counts.items()
                if len(candidates[value]) >= 2 * count
            }
            if not target_counts:
                return
            bucket_counts = F.map_from_arrays(
                F.lit(list(target_counts)), F.lit(list(target_counts.values()))
            )
            bucket = F.pmod(
                F.xxhash64(*self.schema.names), bucket_counts[partition_col]
            )
            df = (
                self.read()
                .where(partition_col.isin(*target_counts))
                .repartition(sum(target_counts.values()), partition_col, bucket)
            )
            self._supersede(df.write.partitionBy(self.partition_by), target_counts)

    def tidy(self) -> list[str]:
        """Finalize rewrites whose replaced files are deleted or deletable, and return the paths left to clean up.

        Until a rewrite is finalized, external tools reading the table directory see the old rows.
        """
        replaced_files = self._replaced(self._rewrites())
        undeleted_paths = defaultdict(list)
        for root in self._roots():
            for value, partition in self._partitions(root).items():
                if value in replaced_files:
                    undeleted_paths[value] += cleanup_paths(
                        [
                            partition / name
                            for name in replaced_files[value] & set(partition.names())
                        ]
                    )
        completed_rewrites = []
        for rewrite in self._rewrites():
            partitions = self._partitions(rewrite / "rows")
            for value, partition in partitions.items():
                if not undeleted_paths[value]:
                    partition.merge_into(
                        (
                            self.folder / partition.name if value else self.folder
                        ).create()
                    )
            if not any(
                undeleted_paths[value]
                for value in (*partitions, *self._replaced([rewrite]))
            ):
                completed_rewrites.append(rewrite)
        return [
            *chain.from_iterable(undeleted_paths.values()),
            *cleanup_paths(completed_rewrites),
        ]

    def _merge_loose_files(self, file_bytes: int) -> None:
        while (
            len(
                small_files := [
                    file
                    for file in self.files().get("", ())
                    if 2 * file.size() < file_bytes
                ]
            )
            > 1
        ):
            df = self.folder.spark.read.schema(self.schema).parquet(
                *(file.uri for file in small_files)
            )
            self._supersede(
                df.repartition(
                    ceil(sum(map(Folder.size, small_files)) / file_bytes)
                ).write,
                only={"": small_files},
            )

    def _supersede(
        self,
        writer: DataFrameWriter,
        partition_values: Collection[str] = (),
        only: dict[str, list[Folder]] | None = None,
    ) -> None:
        """Stage new files along with a manifest of the files they replace.

        The manifest lists the files in ``only``, if given. Otherwise it lists every file in
        ``partition_values`` and in the partitions being written.
        """

        def write(path: str) -> None:
            staging_dir = Folder(self.folder.spark, path)
            writer.parquet((staging_dir / "rows").uri)
            old_files = only or self.files(
                {*partition_values, *self._partitions(staging_dir / "rows")}
            )
            (staging_dir / "replaces").add_text(
                "".join(
                    f"{value}/{file.name}\n"
                    for value in old_files
                    for file in old_files[value]
                )
            )

        (self.folder / "_rewrites").add_folder(uuid.uuid4().hex, write, disposable=True)

    def _rewrites(self) -> list[Folder]:
        return [
            self.folder / "_rewrites" / name
            for name in (self.folder / "_rewrites").names()
        ]

    def _roots(self) -> list[Folder]:
        return [self.folder, *(rewrite / "rows" for rewrite in self._rewrites())]

    def _partitions(self, root: Folder) -> dict[str, Folder]:
        """Map partition values to directories under ``root``. An unpartitioned table has a single empty key."""
        return (
            {name.partition("=")[2]: root / name for name in root.names()}
            if self.partition_by
            else {"": root}
        )

    def _replaced(self, rewrites: list[Folder]) -> dict[str, set[str]]:
        """Return the names of the files replaced by ``rewrites``, keyed by partition value."""
        manifests = [(rewrite / "replaces").uri for rewrite in rewrites]
        replaced_files = defaultdict(set)
        for (path,) in (
            self.folder.spark.read.text(manifests).collect() if manifests else ()
        ):
            value, _, name = path.partition("/")
            replaced_files[value].add(name)
        return dict(replaced_files)


class _LogSegment(NamedTuple):
    """A log directory holding one batch, or a snapshot of batches ``first`` through ``batch_id``."""

    batch_id: int
    revision: int
    first: float
    folder: Folder


@dataclass(frozen=True)
class BatchLog(_ParquetDataset):
    """A table with one immutable, atomically committed directory per micro-batch.

    Readers and downstream streams only see complete batches, and a job can read the table as it
    was before a given batch. ``looks_back`` means the table's own writer does this, so that
    version must be retained for a replay of the last batch.
    """

    looks_back: bool = field(default=True, kw_only=True)
    disposable: bool = field(default=False, kw_only=True)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch with its id. An already committed batch is left unchanged."""
        segments = self._needed()
        self._refuse_if_behind(batch_id, [segment.batch_id for segment in segments])
        if not any(
            segment.revision and batch_id <= segment.batch_id for segment in segments
        ):
            self.folder.add_folder(
                f"{_BATCH_DIR_PREFIX}{batch_id}",
                self._unless_empty(df),
                self.disposable,
            )

    def next_batch_id(self) -> int:
        """Return the batch id to use for a non-streaming write."""
        return (
            max(
                [
                    INITIAL_LOAD_BATCH_ID,
                    *(segment.batch_id for segment in self._needed()),
                ]
            )
            + 1
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id less than ``before``."""
        return self._read(self._needed(before))

    def stream(self, partitions: list[str] | None = None) -> DataFrame:
        """Stream all batches without the partition column, optionally limited to ``partitions``."""
        path_glob = self.folder / f"{_BATCH_DIR_PREFIX}*"
        if self.partition_by:
            path_glob /= f"{self.partition_by}={{{','.join(partitions or '*')}}}"
        file_schema = drop_fields(self.schema, self.partition_by)
        return self.folder.spark.readStream.schema(file_schema).parquet(path_glob.uri)

    def compact(self, merge: MergeFunction) -> None:
        """Apply ``merge`` to all rows and atomically replace the log with a snapshot of the result.

        Existing files are not modified, so the writer and readers can run concurrently.
        """
        if segments := self._needed():
            self._snapshot(segments, merge)

    def rewrite(self, transform: MergeFunction) -> None:
        """Apply ``transform`` to all rows and replace the table with a single snapshot."""
        self.compact(transform)

    def compact_if_worthwhile(self, min_delta_ratio: float = 0.0) -> None:
        """Compact into one snapshot if later segments exceed ``min_delta_ratio`` of the base segment's size."""
        sizes = [folder.size() for folder in self.folders()]
        if sum(sizes[1:]) > min_delta_ratio * sum(sizes[:1]):
            self.rewrite(lambda df: df)

    def folders(self) -> list[Folder]:
        """Return the directories of the active segments, oldest first."""
        return [segment.folder for segment in self._needed()]

    def superseded(self) -> list[str]:
        """List directories no longer needed for reads or replay, which a retention policy can expire."""
        retained = self._needed() + (
            self._needed(before=self.next_batch_id() - 1) if self.looks_back else []
        )
        return [
            segment.folder.uri for segment in self._stored() if segment not in retained
        ]

    def tidy(self) -> list[str]:
        """Delete ``superseded`` directories where possible and return the remaining paths."""
        return cleanup_paths(
            [Folder(self.folder.spark, uri) for uri in self.superseded()]
        )

    @property
    def _snapshots(self) -> Folder:
        return self.folder / "_snapshots"

    def _snapshot(self, segments: list[_LogSegment], merge: MergeFunction) -> None:
        revision = max(segment.revision for segment in segments) + 1
        first_id_suffix = (
            "" if segments[0] == self._needed()[0] else f".{segments[0].first}"
        )
        write = self._writer(merge(self._read(segments))).parquet
        self._snapshots.add_folder(
            f"{_BATCH_DIR_PREFIX}{segments[-1].batch_id}.{revision}{first_id_suffix}",
            write,
            self.disposable,
        )

    def _stored(self) -> list[_LogSegment]:
        return _list_segments(self.folder) + _list_segments(self._snapshots)

    def _needed(self, before: int | None = None) -> list[_LogSegment]:
        """Return the segments that cover each batch exactly once, at its latest revision."""
        active_segments = []
        upper_bound = inf if before is None else before
        for segment in sorted(
            self._stored(), key=lambda segment: segment[:2], reverse=True
        ):
            if segment.batch_id < upper_bound:
                active_segments.append(segment)
                upper_bound = segment.first
        return active_segments[::-1]

    def _read(self, segments: list[_LogSegment]) -> DataFrame:
        batches_df = self._scan(
            self.folder,
            [segment.folder for segment in segments if not segment.revision],
        )
        if snapshot_dirs := [
            segment.folder for segment in segments if segment.revision
        ]:
            return self._scan(self._snapshots, snapshot_dirs).unionByName(batches_df)
        return batches_df


@dataclass(frozen=True)
class KeyedTable(BatchLog):
    """A merge-on-read table, stored as a log that ``merge`` reduces to one row per key.

    Write cost scales with the batch size rather than the table size. To avoid reading a directory per
    batch, every ``fan_in`` small segments of the same revision are compacted, provided they fit in a
    single file. Larger compactions are left to ``compact_if_worthwhile``, outside the stream.

    Files are sorted by ``sort_by``, so ``matching`` can skip those that cannot contain its keys.
    """

    merge: MergeFunction = field(kw_only=True)
    sort_by: str | None = field(default=None, kw_only=True)
    fan_in: int = field(default=8, kw_only=True)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table exactly once."""
        self.append(self.merge(conform_to_schema(df, self.schema)), batch_id)
        if self.disposable and self._mergeable():
            self.tidy()
        while segments := self._mergeable():
            self._snapshot(
                segments, lambda segments_df: self.merge(segments_df).repartition(1)
            )

    def current(self, before: int | None = None) -> DataFrame:
        """Return one merged row per key, optionally using only batch ids less than ``before``."""
        segments = self._needed(before)
        df = self._read(segments)
        return (
            conform_to_schema(self.merge(df), self.schema) if len(segments) > 1 else df
        )

    def matching(
        self, keys_df: DataFrame, *extra_keys: str, before: int | None = None
    ) -> DataFrame:
        """Return the ``current`` rows that match ``keys_df`` on ``sort_by`` and ``extra_keys``."""
        current_df = self.current(before)
        return (
            current_df
            if self.is_blank(before)
            else filter_referenced_rows(
                current_df, self.sort_by, keys_df, also=extra_keys
            )
        )

    def by_day(self) -> DataFrame:
        """Return the ``current`` rows with a null ``dt``, for reports that also cover date-partitioned tables."""
        return self.current().withColumn("dt", F.lit(None).cast(DATE))

    def is_blank(self, before: int | None = None) -> bool:
        """Return whether no batches are stored, optionally counting only ids less than ``before``."""
        return not self._needed(before)

    def rewrite(self, transform: MergeFunction) -> None:
        """Apply ``transform`` to the current rows and replace the table with a single sorted snapshot."""

        def build_snapshot(df: DataFrame) -> DataFrame:
            df = transform(self.merge(df))
            return df.repartitionByRange(self.sort_by) if self.sort_by else df

        self.compact(build_snapshot)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        )

    def _mergeable(self) -> list[_LogSegment]:
        segments = [
            segment
            for segment in self._needed()[-self.fan_in :]
            if segment.batch_id != INITIAL_LOAD_BATCH_ID
        ]
        is_full_tier = (
            len(segments) == self.fan_in
            and len({segment.revision for segment in segments}) == 1
        )
        return (
            segments
            if is_full_tier
            and sum(segment.folder.size() for segment in segments) <= TARGET_FILE_BYTES
            else []
        )


def _list_segments(folder: Folder) -> list[_LogSegment]:
    """List the segments named ``batch_id=<id>``, or ``batch_id=<id>.<revision>[.<first>]`` if compacted."""
    segments = []
    for name in folder.names():
        batch_id, *snapshot_fields = map(
            int, name.removeprefix(_BATCH_DIR_PREFIX).split(".")
        )
        revision, first_batch_id = (
            (*snapshot_fields, -inf)[:2] if snapshot_fields else (0, batch_id)
        )
        segments.append(_LogSegment(batch_id, revision, first_batch_id, folder / name))
    return segments
