"""Test that warehouse table writes are idempotent and can be safely interrupted at any point."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_physical_plan
from tests.rows import make_df
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.schemas import LONG, STRING, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import INITIAL_LOAD_BATCH_ID, BatchLog, KeyedTable, Table

SCHEMA = build_schema(key=STRING, amount=LONG)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, amount long", list(values))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("kind", [Table, BatchLog])
@pytest.mark.parametrize("partition_by", [None, "key"])
def test_append_is_idempotent_on_replay(folder, rows, kind, partition_by):
    table = kind(folder, SCHEMA, partition_by)
    assert_rows(table.read(), [])
    for batch_id in (0, 0, 1, 1):
        table.append(rows(("a", batch_id), ("b", batch_id)), batch_id)
    table.append(rows(), 2)
    assert_rows(table.read(), [("a", 0), ("b", 0), ("a", 1), ("b", 1)])


@pytest.mark.parametrize("kind", [Table, BatchLog])
def test_failed_write_commits_no_rows(spark, folder, rows, kind):
    table = kind(folder, SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id < 7, id, raise_error('lost')) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, 0)
    assert_rows(table.read(), [])
    table.append(rows(("a", 1)), 0)
    assert_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize("kind", [Table, BatchLog])
def test_append_raises_after_checkpoint_loss(folder, rows, kind):
    table = kind(folder, SCHEMA)
    table.append(rows(("a", 1)), 5)
    with pytest.raises(ValueError, match="another progress folder"):
        table.append(rows(("b", 1)), 0)


def test_discard_deletes_only_disposable_folders(folder, rows):
    (folder / "foreign").create()
    folder.add_folder("kept", rows().write.parquet)
    folder.add_folder("temporary", rows().write.parquet, disposable=True)
    for name in folder.names():
        (folder / name).discard()
    assert folder.names() == ["foreign", "kept"]


def test_replay_completes_partially_committed_batch(folder, rows, monkeypatch):
    table = Table(folder, SCHEMA, "key")
    batch_rows = [("a", 1), ("b", 2)]
    original_move = Folder._move_to

    def fail_on_partition_b(source: Folder, target: Folder) -> None:
        if target.name == "key=b":
            raise OSError("killed")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "_move_to", fail_on_partition_b)
        table.append(rows(*batch_rows), 0)
    table.append(rows(*batch_rows), 0)
    assert_rows(table.read(), batch_rows)


def test_partition_overwrite_preserves_other_partitions(folder, rows):
    table = Table(folder, SCHEMA, "key")
    table.append(rows(("a", 1), ("b", 1), ("c", 1)), 0)
    table.replace(rows(("b", 2)))
    table.replace_partition("c", rows())
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert "PartitionFilters: [isnotnull(key" in get_physical_plan(
        table.read().where("key = 'a'")
    )


def test_compaction_preserves_totals_and_replay_state(folder, rows):
    table = KeyedTable(folder, SCHEMA, merge=add_up, fan_in=2)
    for batch_id in range(4):
        table.upsert(rows(("a", 1), ("a", 10)), batch_id)
    superseded_paths = table.superseded()
    assert [Path(path).name for path in superseded_paths] == [
        "batch_id=0",
        "batch_id=1",
        "batch_id=3",
        "batch_id=3.1.2",
    ]
    for path in superseded_paths:
        shutil.rmtree(path)
    table.upsert(rows(("a", 1), ("a", 10)), 3)
    assert_rows(table.read(), [("a", 44)])
    assert_rows(table.current(before=3), [("a", 33)])
    assert table.next_batch_id() == 4


def test_empty_batches_write_no_data_files(folder, rows):
    table = KeyedTable(folder, SCHEMA, merge=add_up, fan_in=2)
    for batch_id in range(3):
        table.upsert(rows(), batch_id)
        Table(folder / "_plain", SCHEMA).append(rows(), batch_id)
    assert not list(Path(folder.uri).rglob("*.parquet"))


def test_compaction_merges_small_batches_without_rewriting_initial_load(folder, rows):
    table = KeyedTable(folder, SCHEMA, merge=add_up, fan_in=3, disposable=True)
    table.append(rows(("a", 100)), INITIAL_LOAD_BATCH_ID)
    for batch_id in range(13):
        table.upsert(rows(("a", 1)), batch_id)
        assert_rows(table.current(before=batch_id), [("a", 100 + batch_id)])
    assert [batch_folder.name[9:] for batch_folder in table.folders()] == [
        "-1",
        "8.2.0",
        "11.1.9",
        "12",
    ]
    assert len(folder.names()) == 5


def test_lookup_pushes_down_key_range_filters(spark, folder):
    table = KeyedTable(
        folder, build_schema(id=LONG), merge=lambda rows: rows.distinct(), sort_by="id"
    )
    for batch_id in range(5):
        table.upsert(spark.range(batch_id * 10_000, (batch_id + 1) * 10_000), batch_id)
    matched_df = table.matching(make_df(spark, "id long", [(7,), (40_007,), (None,)]))
    assert sorted(matched_df.collect()) == [(7,), (40_007,)]
    range_filters = ",".join(
        f"And(GreaterThanOrEqual(id,{key}),LessThanOrEqual(id,{key}))"
        for key in (7, 40_007)
    )
    assert f"Or({range_filters})" in get_physical_plan(matched_df)


@pytest.mark.parametrize(
    "key",
    [
        "xxhash64(id)",
        "date_from_unix_date(int(id * 7 - 99))",
        "timestamp_seconds(id * id)",
    ],
)
def test_key_ranges_cover_all_sparse_keys(spark, key):
    keys_df = spark.range(5000).selectExpr(f"{key} AS key")
    assert keys_df.where(KeyRanges.of(keys_df, "key").hold("key")).count() == 5000
