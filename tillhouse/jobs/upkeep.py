"""Warehouse compaction, retention and user erasure. Stop the streaming jobs first.

Neither job deletes files written by an earlier run. Reads skip superseded files, and the jobs
return their paths for the storage retention policy. Both are safe to interrupt and rerun.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import instant_literal
from tillhouse.operators import erasure
from tillhouse.operators.joins import union_all
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.folders import cleanup_paths
from tillhouse.sources.tables import BatchLog, KeyedTable, Table
from tillhouse.sources.topics import FileTopics
from tillhouse.warehouse import Warehouse


def acknowledge(
    warehouse: Warehouse, log: str, consumer: str, read_before: datetime
) -> None:
    """Record that a consumer has read all messages in a log that arrived before ``read_before``.

    ``log`` is ``changes``, or a stage name for the topics that stage publishes. Only registered
    consumers block message expiry, so register a new one with an early timestamp before its first run.
    """
    ack_cols = {
        "log": F.lit(log),
        "consumer": F.lit(consumer),
        "read_before": instant_literal(read_before),
    }
    warehouse.read_marks.upsert(
        warehouse.spark.range(1).withColumns(ack_cols),
        warehouse.read_marks.next_batch_id(),
    )


def maintain(
    warehouse: Warehouse, first_open_day: date, min_share: float = 0.0
) -> DataFrame:
    """Compact closed date partitions and keyed tables, expire consumed messages, and return deletable paths.

    Small files are also merged in tables not partitioned by date. A batch log is compacted once its
    changes exceed ``min_share`` of its size. Messages expire, in whole days or batches, once all
    consumers that ``acknowledge`` their log have read them. Totals are preserved, late rows can still
    be written to closed partitions, and batch replays remain idempotent.
    """
    cutoffs = (
        warehouse.read_marks.current()
        .groupBy("log")
        .agg(F.unix_seconds(F.min("read_before")))
        .collect()
    )
    expired_paths = [
        path
        for log, cutoff in cutoffs
        for path in _expire_consumed_batches(
            warehouse, log, datetime.fromtimestamp(cutoff, UTC)
        )
    ]

    def compact_table(table: Table | BatchLog) -> list[str]:
        if isinstance(table, BatchLog):
            table.compact_if_worthwhile(min_share)
        else:
            table.merge_small_files(below=first_open_day if table.is_daily else None)
        return table.tidy()

    tables = warehouse.tables()
    return _build_deletable_paths_df(
        warehouse,
        chain(
            expired_paths,
            *run_concurrently(
                warehouse.spark, *(partial(compact_table, table) for table in tables)
            )
        ),
    )


def erase_users(warehouse: Warehouse, ids: DataFrame | Sequence[int]) -> DataFrame:
    """Erase users from the user, log, device and wide tables, preserving device counts and revenue.

    Their rows are deleted from the user and log tables, and stripped of personal data in the others.
    Only affected date partitions are rewritten. Returns the affected row counts per table and day.
    Erasure is complete once the files in ``to_delete`` are deleted and the job has been rerun.
    """
    spark = warehouse.spark
    if not isinstance(ids, DataFrame):
        ids = spark.range(1).select(
            F.explode(F.lit(list(ids)).cast("array<long>")).alias("id")
        )
    users = materialize(ids.select("id").distinct(), "erased-users")

    def erase_from_table(table: Table | KeyedTable) -> DataFrame:
        counts = materialize(
            erasure.filter_by_users(table.by_day(), users).groupBy("dt").count(),
            "erased-counts",
        )
        remove_user_data = partial(erasure.without_users, users=users)
        if isinstance(table, Table):
            table.rewrite([row.dt for row in counts.collect()], remove_user_data)
        elif not counts.isEmpty():
            table.rewrite(remove_user_data)
        report = union_all(
            [
                counts.toDF("dt", "erased_count"),
                _build_deletable_paths_df(warehouse, table.tidy()),
            ]
        )
        return report.select(F.lit(table.folder.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark,
            *(partial(erase_from_table, table) for table in warehouse.erasable_tables())
        )
    )


def _expire_consumed_batches(
    warehouse: Warehouse, log: str, read_before: datetime
) -> list[str]:
    if log == warehouse.changes.folder.name:
        expired_days = [
            day for day in warehouse.changes.files() if day < str(read_before.date())
        ]
        warehouse.changes.rewrite(expired_days, lambda df: df.limit(0))
        return []
    return cleanup_paths(
        FileTopics(warehouse.root / "topics" / log).batches_before(read_before)
    )


def _build_deletable_paths_df(warehouse: Warehouse, paths: Iterable[str]) -> DataFrame:
    path_col = F.explode(F.split(F.lit("\n".join(paths)), "\n")).alias("to_delete")
    return warehouse.spark.range(1).select(path_col).where("to_delete != ''")
