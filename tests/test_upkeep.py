"""Test that maintenance and user erasure modify only the targeted data and delete only files from their own run."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from tests.compare import assert_rows, collect_rows
from tests.rows import (
    DAY,
    timestamp_at,
    make_cdc_message,
    make_df,
    append_input_rows,
    make_launch_log,
)
from tillhouse.jobs import batch, live, upkeep
from tillhouse.operators.dimensions import USER
from tillhouse.plans.runs import create_warehouse
from tillhouse.schemas import ARCHIVED_LOG
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Table
from tillhouse.streaming.runtime import Job, sink_stage

CLOSED = date(2024, 6, 18)
OPEN = date(2024, 6, 19)


@pytest.fixture
def own_warehouse(spark):
    """Create a warehouse in a scratch directory owned by this process."""
    return create_warehouse(spark)


def archive_batches(warehouse, *batch_ids: int) -> list[tuple]:
    for batch_id in batch_ids:
        rows = [(batch_id, timestamp_at(0), "log", day) for day in (CLOSED, OPEN)]
        warehouse.log_archive.append(
            make_df(warehouse.spark, ARCHIVED_LOG.toDDL(), rows), batch_id
        )
    return collect_rows(warehouse.log_archive.read())


def list_parquet_files(folder: Folder) -> set[Path]:
    return set(Path(folder.uri).rglob("*.parquet"))


def count_files_per_partition(table) -> list[int]:
    return [len(files) for _, files in sorted(table.files().items())]


def test_closed_partitions_are_compacted_and_accept_replays_and_late_rows(
    spark, own_warehouse
):
    table = own_warehouse.log_archive
    archived_rows = archive_batches(own_warehouse, 0, 1, 2)
    assert_rows(upkeep.maintain(own_warehouse, OPEN), [])
    assert count_files_per_partition(table) == [1, 3]
    assert_rows(spark.read.parquet(table.folder.uri), archived_rows)
    files = list_parquet_files(table.folder)
    upkeep.maintain(own_warehouse, OPEN)
    assert list_parquet_files(table.folder) == files
    assert len(archive_batches(own_warehouse, 2, 3)) == 8


def test_tables_without_date_partitions_are_compacted(spark, own_warehouse):
    tables = own_warehouse.payment_alerts, own_warehouse.inbox("reader")

    def append_batches(*batch_ids: int) -> None:
        for table, batch_id in product(tables, batch_ids):
            table.append(
                make_df(spark, table.schema.toDDL(), [(None,) * len(table.schema)]),
                batch_id,
            )

    append_batches(0, 1, 2)
    assert_rows(upkeep.maintain(own_warehouse, OPEN), [])
    append_batches(2, 3)
    assert [
        (len(list_parquet_files(table.folder)), table.read().count())
        for table in tables
    ] == [(2, 4)] * 2


def test_unpartitioned_table_compaction_skips_large_files(spark, warehouse):
    table = Table(warehouse.root / "table", ARCHIVED_LOG)
    batches = [
        [(log_id, None, "log", None) for log_id in range(size)] for size in (5000, 1, 2)
    ]
    for batch_id, rows in enumerate(batches):
        table.append(make_df(spark, ARCHIVED_LOG.toDDL(), rows).coalesce(1), batch_id)
    *small_files, large_file = sorted(
        list_parquet_files(table.folder), key=lambda path: path.stat().st_size
    )
    for _ in range(2):
        table.merge_small_files(file_bytes=large_file.stat().st_size)
        assert set(map(Path, table.tidy())) == set(
            small_files
        ) and count_files_per_partition(table) == [2]
    assert_rows(table.read(), sum(batches, []))


@pytest.mark.parametrize("step", ["discard", "merge_into"])
def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    own_warehouse, monkeypatch, step
):
    archived_rows = archive_batches(own_warehouse, 0, 1, 2)
    original_method = getattr(Folder, step)

    def fail_after_step(*args) -> None:
        original_method(*args)
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, step, fail_after_step)
        upkeep.maintain(own_warehouse, OPEN)
    assert_rows(own_warehouse.log_archive.read(), archived_rows)
    upkeep.maintain(own_warehouse, OPEN)
    assert_rows(own_warehouse.log_archive.read(), archived_rows)
    assert len(list_parquet_files(own_warehouse.log_archive.folder)) == 4


def test_superseded_files_from_other_runs_are_skipped_and_reported_but_not_deleted(
    spark, warehouse
):
    table = warehouse.log_archive
    archived_rows = archive_batches(warehouse, 0, 1)
    original_files = list_parquet_files(table.folder)
    reported_files = {
        Path(path) for (path,) in collect_rows(upkeep.maintain(warehouse, OPEN))
    }
    assert reported_files < original_files < list_parquet_files(
        table.folder
    ) and count_files_per_partition(table) == [1, 2]
    assert_rows(table.read(), archived_rows)
    assert_rows(spark.read.parquet(table.folder.uri), archived_rows)
    table.replace(table.read().where(f"log_id = 1 AND archive_day = '{CLOSED}'"))
    assert table.read().count() == 3
    for (path,) in collect_rows(upkeep.maintain(warehouse, OPEN)):
        Path(path).unlink()
    upkeep.maintain(warehouse, OPEN)
    assert spark.read.parquet(table.folder.uri).count() == table.read().count() == 3


def test_retention_removes_only_messages_acknowledged_by_all_consumers(
    inputs, own_warehouse, progress
):
    received = []

    def run_batch(day: int) -> None:
        append_input_rows(
            inputs.path,
            "db_changes",
            [make_cdc_message(day, "sku_info", "insert", {"id": 1}, day * DAY)],
        )
        live.change_archive(inputs, own_warehouse, progress).catch_up()
        live.routing(inputs, own_warehouse, progress, "maxwell").catch_up()
        stream = (
            own_warehouse.topics("maxwell_route")
            .subscribe("ods_sku_info")
            .select("seq")
        )
        Job(
            [
                sink_stage(
                    progress / "reader",
                    stream,
                    lambda df, _: received.extend(collect_rows(df)),
                )
            ]
        ).catch_up()

    for day in range(3):
        run_batch(day)
    for log_name in ("changes", "maxwell_route"):
        upkeep.acknowledge(own_warehouse, log_name, "fast", timestamp_at(9 * DAY))
        upkeep.acknowledge(own_warehouse, log_name, "slow", timestamp_at(DAY))
    upkeep.maintain(own_warehouse, CLOSED)
    run_batch(3)
    assert_rows(own_warehouse.changes.read().select("seq"), [(1,), (2,), (3,)])
    assert_rows(
        own_warehouse.topics("maxwell_route").read().select("seq"), [(1,), (2,), (3,)]
    )
    assert received == [(0,), (1,), (2,), (3,)]


def test_erasure_purges_user_data_and_preserves_unaffected_partitions(
    spark, shop, own_warehouse, progress
):
    append_input_rows(shop.path, "user_info", [{"id": 7}, {"id": 8}])
    append_input_rows(
        shop.path, "db_changes", [make_cdc_message(1, "user_info", "delete", {"id": 7})]
    )
    logs = [
        make_launch_log(1, "a", 0, uid="007"),
        make_launch_log(2, "b", DAY, uid="8"),
        make_launch_log(3, "c", DAY, uid=" 7"),
    ]
    append_input_rows(shop.path, "app_log", logs)
    live.dimension_updates(shop, own_warehouse, progress, [USER]).catch_up()
    live.log_intake(shop, own_warehouse, progress).only("log_archive").catch_up()
    batch.rebuild_dau_index(shop, own_warehouse)
    next_day_files = {
        path
        for path in list_parquet_files(own_warehouse.root)
        if str(OPEN) in str(path)
    }

    report_df = upkeep.erase_users(own_warehouse, [7, 99])
    assert_rows(
        report_df,
        [
            ("dim_user", None, 1, None),
            ("log_archive", CLOSED, 1, None),
            ("dau_index", CLOSED, 1, None),
        ],
    )

    def read_raw_parquet(table, *columns):
        return spark.read.parquet(*map(str, list_parquet_files(table.folder))).select(
            *columns
        )

    assert_rows(read_raw_parquet(own_warehouse.dimension(USER), "id"), [(8,)])
    assert_rows(read_raw_parquet(own_warehouse.log_archive, "log_id"), [(2,), (3,)])
    assert_rows(
        read_raw_parquet(own_warehouse.dau_index, "mid", "uid"),
        [("a", None), ("b", "8"), ("c", " 7")],
    )
    assert next_day_files < list_parquet_files(own_warehouse.root)
    assert_rows(upkeep.erase_users(own_warehouse, [7, 99]), [])


@pytest.mark.parametrize("partition_by", [None, "archive_day"])
def test_rebuild_does_not_delete_files_from_previous_run(
    spark, warehouse, partition_by
):
    table = Table(warehouse.root / "table", ARCHIVED_LOG, partition_by)
    old_rows, new_rows = ([(log_id, None, "log", CLOSED)] for log_id in (1, 2))
    table.replace(make_df(spark, ARCHIVED_LOG.toDDL(), old_rows))
    original_files = list_parquet_files(table.folder)
    table.replace(make_df(spark, ARCHIVED_LOG.toDDL(), new_rows))
    assert_rows(table.read(), new_rows)
    assert set(map(Path, table.tidy())) == original_files
    for path in original_files:
        path.unlink()
    assert table.tidy() == []
    assert_rows(spark.read.parquet(table.folder.uri), new_rows)


def test_nightly_maintenance_completes_previous_compaction(spark, warehouse):
    archived_rows = archive_batches(warehouse, 0, 1)
    for (path,) in collect_rows(upkeep.maintain(warehouse, OPEN)):
        Path(path).unlink()
    assert upkeep.maintain(warehouse, date(2024, 6, 20)).count() == 2
    assert_rows(spark.read.parquet(warehouse.log_archive.folder.uri), archived_rows)
