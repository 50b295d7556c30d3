"""Batch and repair jobs are idempotent and leave unrelated data unchanged."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows, collect_rows
from tests.rows import (
    DAY,
    HOUR,
    make_cdc_message,
    make_df,
    append_input_rows,
    line,
    money,
    order,
    naive_timestamp_at,
    make_input_df,
)
from tillhouse.jobs import batch, repairs, serving
from tillhouse.operators.brands import brand_stats
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.waiting import TEN_MINUTE_JOIN_WINDOW
from tillhouse.plans.settings import USER_LABELS, REPORT_DAY
from tillhouse.sources.inputs import ShopInputs


def list_partition_files(table, partition: str) -> set[Path]:
    return set(Path(table.folder.uri, partition).glob("*.parquet"))


@pytest.mark.parametrize(
    ("job", "arguments", "table"),
    [
        (batch.rebuild_dau_index, [], "dau_index"),
        (batch.rebuild_products, [], "derived_products"),
        (batch.rebuild_user_history, [], "user_history"),
        (batch.rebuild_first_orders, [], "user_status"),
        (batch.rebuild_status_log, [REPORT_DAY], "order_status_log"),
        (batch.rebuild_payments, [REPORT_DAY], "payments"),
        (batch.rebuild_order_wide, [USER_LABELS], "order_wide"),
    ],
)
def test_rebuild_is_idempotent(spark, awkward_dir, warehouse, job, arguments, table):
    job(ShopInputs(spark, awkward_dir), warehouse, *arguments)
    first_run_rows = collect_rows(getattr(warehouse, table).read())
    job(ShopInputs(spark, awkward_dir), warehouse, *arguments)
    assert first_run_rows
    assert_rows(getattr(warehouse, table).read(), first_run_rows)


def test_every_line_is_either_allocated_or_quarantined(spark, awkward_dir, warehouse):
    inputs = ShopInputs(spark, awkward_dir)
    batch.allocate_payments(inputs, warehouse)
    allocated_df = warehouse.allocated_lines.read().select("order_detail_id")
    rejected_df = warehouse.batch_rejects("allocated_lines").read().select("source_id")
    assert_rows(
        allocated_df.union(rejected_df),
        collect_rows(inputs.table("order_detail").select("id").distinct()),
    )
    assert_rows(
        serving.rows_set_aside(warehouse).selectExpr("sum(row_count)"),
        [(rejected_df.count(),)],
    )


def test_rejects_input_with_schema_mismatch(spark, inputs):
    make_df(spark, "tm_id string", [("1",)]).write.parquet(
        f"{inputs.path}/base_trademark.parquet"
    )
    with pytest.raises(
        ValueError, match="tm_id is string, expected bigint.*tm_name is missing"
    ):
        inputs.check("base_trademark")


def test_calendar_rebuild_preserves_other_years(inputs, warehouse):
    append_input_rows(inputs.path, "holiday_year", [])
    batch.rebuild_calendar(inputs, warehouse, [2023, 2024])
    new_year_holiday = {
        "holiday_id": 1,
        "start_date_id": 20231231,
        "end_date_id": 20240101,
    }
    append_input_rows(
        inputs.path,
        "holiday_year",
        [new_year_holiday | {"year_id": year} for year in (2023, 2024)],
    )
    batch.rebuild_calendar(inputs, warehouse, [2024])
    calendar_df = warehouse.calendar.read()
    assert calendar_df.count() == 365 + 366
    assert_rows(calendar_df.where("holiday_id = 1").select("date_id"), [(20240101,)])


def test_replaying_stale_cdc_events_preserves_latest_state(
    spark, inputs, warehouse, tmp_path
):
    stale_inserts = [
        make_cdc_message(
            seq, "order_info", "insert", {"id": seq, "order_status": "1001"}
        )
        for seq in (1, 2)
    ]
    paid_update = make_cdc_message(
        3, "order_info", "update", {"id": 1, "order_status": "1002"}
    )
    replay_inputs = ShopInputs(spark, str(tmp_path / "replay"))
    for source, changes in (
        (inputs, [paid_update, make_cdc_message(4, "order_info", "delete", {"id": 2})]),
        (replay_inputs, stale_inserts),
    ):
        append_input_rows(source.path, "order_info", [order(2), order(9)])
        append_input_rows(source.path, "db_changes", changes)
        batch.mirror_orders(source, warehouse)
    current_df = serving.current_orders(warehouse).select(
        "id", "order_status", "last_seq"
    )
    assert_rows(current_df, [(1, "1002", 3), (9, None, None)])


def test_document_upsert_is_idempotent(inputs, warehouse):
    upserts = [
        {"put_seq": 2, "id": 7},
        {"put_seq": 1, "id": 7, "name": "old"},
        {"put_seq": 3, "id": 8},
    ]
    append_input_rows(inputs.path, "search_docs", upserts)
    for _ in range(2):
        batch.index_documents(inputs, warehouse)
    assert_rows(
        serving.get_documents(warehouse, [7, 7, 99]), [(7, 2, None, None, None)]
    )


def test_backfill_rewrites_only_changed_partitions(inputs, warehouse):
    append_input_rows(
        inputs.path, "order_info", [order(1), order(2, DAY, original=10, created=DAY)]
    )
    append_input_rows(
        inputs.path,
        "order_detail",
        [line(1, arrived=601), line(2), line(3), line(4, 2, DAY)],
    )
    table = warehouse.allocated_lines
    table.append(OrderHistory(inputs).sales_as_streamed(TEN_MINUTE_JOIN_WINDOW), 0)
    unaffected_files = list_partition_files(table, "dt=2024-06-19")

    repaired_df = repairs.backfill_allocated_lines(inputs, warehouse).drop(
        "order_id", "dt"
    )
    share = money("33.33")
    share_with_remainder = money("33.34")
    assert_rows(
        repaired_df,
        [(1, "added", None, share), (3, "changed", share, share_with_remainder)],
    )
    assert list_partition_files(table, "dt=2024-06-19") == unaffected_files
    assert_rows(repairs.backfill_allocated_lines(inputs, warehouse), [])

    # A repair that crashes while replacing a date partition can leave that partition empty.
    for path in list_partition_files(table, "dt=2024-06-18"):
        path.unlink()
    repairs.backfill_allocated_lines(inputs, warehouse)
    stored_df = table.read().select("order_detail_id", "final_detail_amount")
    assert_rows(
        stored_df, [(1, share), (2, share), (3, share_with_remainder), (4, 100)]
    )


def test_compaction_preserves_totals(spark, warehouse):
    def append_brand_stats(batch_id: int, *offsets: float) -> None:
        orders_df = make_input_df(
            spark, "order_info", [order(0, created=offset) for offset in offsets]
        )
        sales_df = orders_df.selectExpr(
            "create_time", "1L tm_id", "'b_c' tm_name", "1 final_detail_amount"
        )
        warehouse.brand_stats.append(brand_stats(sales_df), batch_id)

    def read_brand_stats():
        return warehouse.brand_stats.read().select(
            "stat_time", "window_count", "amount"
        )

    append_brand_stats(0, 0, 4, 5, HOUR, DAY + 5)
    append_brand_stats(1, 5)
    for _ in range(2):
        repairs.compact_brand_stats(warehouse, before=date(2024, 6, 19))
        append_brand_stats(1, 5)
        assert_rows(
            read_brand_stats(),
            [
                (naive_timestamp_at(0), 2, 4),
                (naive_timestamp_at(HOUR), 1, 1),
                (naive_timestamp_at(DAY + 5), None, 1),
            ],
        )
    repairs.compact_brand_stats(warehouse)
    assert_rows(
        read_brand_stats(),
        [
            (naive_timestamp_at(0), 2, 4),
            (naive_timestamp_at(HOUR), 1, 1),
            (naive_timestamp_at(DAY), 1, 1),
        ],
    )
    append_brand_stats(2, 10)
    repairs.compact_brand_stats(warehouse)
    assert_rows(
        read_brand_stats(),
        [
            (naive_timestamp_at(0), 3, 5),
            (naive_timestamp_at(HOUR), 1, 1),
            (naive_timestamp_at(DAY), 1, 1),
        ],
    )
