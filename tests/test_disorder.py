"""No valid row is lost when files arrive out of order, and streaming metrics are up to date after every micro-batch."""

import time
from datetime import date, timedelta
from pathlib import Path

import pyarrow.dataset as ds

from tests.compare import assert_rows, collect_rows
from tests.rows import (
    DAY,
    HOUR,
    START,
    timestamp_at,
    make_cdc_message,
    delete_last_commit,
    make_df,
    append_input_rows,
    make_launch_log,
    line,
    money,
    order,
    naive_timestamp_at,
)
from tillhouse.functions.people import UserLabels
from tillhouse.jobs import live, serving
from tillhouse.operators.dimensions import TRADEMARK
from tillhouse.operators.messages import encode
from tillhouse.operators.waiting import SLIDING_JOIN_WINDOW, TEN_MINUTE_JOIN_WINDOW
from tillhouse.plans.settings import USER_LABELS
from tillhouse.schemas import BRAND_SALE
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming.orders import LINE_TOPIC
from tillhouse.streaming.pairing import WIDE_TOPIC
from tillhouse.warehouse import Warehouse

DELAYS = (15 * 60, 4 * HOUR, 2 * DAY)


def publish_sales(warehouse: Warehouse, batch_id: int, sales: list[tuple]) -> None:
    rows = [
        (line_id, timestamp_at(0), 1, brand_name, money(amount), timestamp_at(arrived))
        for line_id, brand_name, amount, arrived in sales
    ]
    sales_df = make_df(
        warehouse.spark, f"{BRAND_SALE.toDDL()}, arrived_at timestamp", rows
    )
    warehouse.topics(WIDE_TOPIC).publish(
        encode(sales_df, BRAND_SALE, WIDE_TOPIC), batch_id
    )


def test_late_arriving_logs_are_counted(inputs, warehouse, progress):
    early_logs = [
        make_launch_log(1, "a", -2 * DAY - 1800),
        make_launch_log(2, "a", -2 * DAY + 1800),
        make_launch_log(3, "b", -60),
    ]
    late_logs = [
        make_launch_log(10 + delay, f"late{delay}", -delay) for delay in DELAYS
    ]
    for logs in (
        early_logs,
        [make_launch_log(4, "b", 0)],
        [*late_logs, make_launch_log(5, "a", -2 * DAY), make_launch_log(6, "b", -60)],
    ):
        append_input_rows(inputs.path, "app_log", logs)
        live.hourly_devices(inputs, warehouse, progress).catch_up()
        live.device_sessions(inputs, warehouse, progress).catch_up()
    today = START.date()
    two_days_ago = date(2024, 6, 16)
    expected_hourly_counts = [
        (two_days_ago, "09", 1),
        (two_days_ago, "10", 1),
        (today, "06", 1),
        (today, "09", 2),
    ]
    assert_rows(warehouse.hourly_devices.current(), expected_hourly_counts)
    expected_sessions = [
        (
            "a",
            naive_timestamp_at(-2 * DAY - 1800),
            naive_timestamp_at(-2 * DAY + 1800),
            3,
        ),
        ("b", naive_timestamp_at(-60), naive_timestamp_at(0), 2),
    ]
    expected_sessions += [
        (f"late{delay}", naive_timestamp_at(-delay), naive_timestamp_at(-delay), 1)
        for delay in DELAYS
    ]
    assert_rows(serving.device_sessions(warehouse), expected_sessions)


def test_join_matches_out_of_order_rows(shop, warehouse, progress):
    # For each delay, the header, the line or both arrive in the last file.
    def make_rows(row_factory, *cases):
        return [row_factory(delay + case, -delay) for delay in DELAYS for case in cases]

    def make_line(order_id, arrived):
        return line(order_id, order_id, arrived + 1)

    batches = [
        (make_rows(order, 0), make_rows(make_line, 1)),
        ([order(1, 60)], [make_line(1, 60)]),
        (make_rows(order, 1, 2), make_rows(make_line, 0, 2)),
    ]
    for headers, lines in batches:
        append_input_rows(
            shop.path,
            "order_info",
            [*headers, order(len(headers) + 9, 100 + len(headers))],
        )
        append_input_rows(
            shop.path, "order_detail", [*lines, line(len(lines) + 9, None, 100)]
        )
        job = live.buffered_join(
            shop, warehouse, progress, USER_LABELS, SLIDING_JOIN_WINDOW
        )
        job.catch_up()
    job.finish()
    expected = [(1,), *((delay + case,) for delay in DELAYS for case in range(3))]
    assert_rows(warehouse.joined_lines.read().select("order_detail_id"), expected)


def test_join_salts_only_hot_order_keys(
    shop, warehouse, progress, small_hot_keys, written_plans
):
    append_input_rows(
        shop.path, "order_info", [order(order_id) for order_id in range(200)]
    )
    append_input_rows(
        shop.path,
        "order_detail",
        [line(line_id, line_id if line_id < 200 else 0) for line_id in range(300)],
    )
    job = live.buffered_join(
        shop, warehouse, progress, USER_LABELS, SLIDING_JOIN_WINDOW
    )
    job.advance_clock(None)
    job.catch_up()
    assert warehouse.joined_lines.read().count() == 300
    assert any(
        "_salt" in plan and " = 0) THEN 64 ELSE 1" in plan for plan in written_plans
    )


def test_buffered_rows_are_written_once_across_batches(inputs, warehouse, progress):
    for step in range(5):
        append_input_rows(inputs.path, "order_info", [order(step, 10 * step)])
        append_input_rows(
            inputs.path, "order_detail", [line(step, 100 + step, 10 * step)]
        )
        live.payment_allocation(inputs, warehouse, progress).catch_up()
    for table_name in ("waiting_headers", "waiting_lines"):
        assert (
            ds.dataset(
                Path(progress.folder.uri, "allocation", "tables", table_name)
            ).count_rows()
            == 4
        )


def test_open_slot_state_stays_bounded_when_header_stream_stalls(
    inputs, warehouse, progress
):
    append_input_rows(inputs.path, "order_info", [order(1)])
    append_input_rows(
        inputs.path,
        "order_detail",
        [line(line_id, 2, 10 * line_id) for line_id in range(50)],
    )
    live.payment_allocation(inputs, warehouse, progress).catch_up()
    assert (
        ds.dataset(
            Path(progress.folder.uri, "allocation", "carry", "open_slot")
        ).count_rows()
        == 2
    )


def test_at_least_once_delivery_counts_late_and_duplicate_sales_once(
    warehouse, progress, monkeypatch
):
    monkeypatch.setattr(Warehouse, "topics_may_repeat", True)
    late_sales = [(delay, "x", 10, -delay) for delay in DELAYS]
    for batch_id, sales in enumerate(
        [
            [(1, "x", 1, 0)],
            [(2, "x", 1, 5)] * 2,
            [*late_sales, (1, "x", 1, 0)],
            late_sales,
        ]
    ):
        publish_sales(warehouse, batch_id, sales)
        for job in (
            live.brand_revenue(warehouse, progress),
            live.brand_leaders(warehouse, progress),
        ):
            job.catch_up()
    assert_rows(serving.top_brands(warehouse, START, START).select("amount"), [(32,)])
    assert_rows(warehouse.brand_leaders.current().select("amount"), [(32,)])


def test_totals_and_lines_are_up_to_date_without_heartbeat(shop, warehouse, progress):
    for step, ids in enumerate([[1, 2, 3], [3, 4]]):
        append_input_rows(
            shop.path, "order_info", [order(order_id, step) for order_id in ids]
        )
        append_input_rows(
            shop.path, "order_detail", [line(line_id, arrived=step) for line_id in ids]
        )
        for job in (
            live.running_revenue(shop, warehouse, progress),
            live.order_lines(shop, warehouse, progress),
        ):
            delete_last_commit(job)
            job.catch_up()
        expected = [(START.date(), naive_timestamp_at(0), ids[-1], 100 * ids[-1])]
        assert (
            collect_rows(warehouse.day_revenue.current())
            == collect_rows(warehouse.running_revenue.current())
            == expected
        )
        assert warehouse.topics(LINE_TOPIC).read().count() == ids[-1]


def test_top_brands_uses_latest_brand_name(shop, warehouse, progress):
    publish_sales(warehouse, 0, [(1, "Zeta", 5, 0), (2, "Alpha", 6, 1)])
    live.brand_revenue(warehouse, progress).catch_up()
    append_input_rows(
        shop.path,
        "db_changes",
        [
            make_cdc_message(
                1, "base_trademark", "update", {"tm_id": 1, "tm_name": "Alpha"}
            )
        ],
    )
    live.dimension_updates(shop, warehouse, progress, [TRADEMARK]).catch_up()
    assert_rows(serving.top_brands(warehouse, START, START), [(1, 1, "Alpha", 11)])


def test_user_age_group_changes_during_run(shop, warehouse, progress):
    labels = UserLabels()
    append_input_rows(
        shop.path,
        "user_info",
        [{"id": 7, "birthday": START.date() - timedelta(days=20 * 365 - 1)}],
    )
    append_input_rows(
        shop.path,
        "order_info",
        [order(day, day * DAY, created=day * DAY, user_id=7) for day in (0, 1)],
    )
    live.order_headers(shop, warehouse, progress, labels).finish()
    assert_rows(
        warehouse.order_index.read().select("id", "user_age_group"),
        [(0, labels.young), (1, labels.middle)],
    )


def test_advancing_clock_during_backlog_does_not_expire_headers_early(
    spark, shop, warehouse, progress
):
    append_input_rows(shop.path, "order_info", [order(1, original=40), order(2, 10)])
    for line_id in range(4):
        append_input_rows(
            shop.path, "order_detail", [line(line_id, arrived=10 * line_id)]
        )
        time.sleep(0.01)
    job = live.order_wide(
        ShopInputs(spark, shop.path, files_per_batch=1),
        warehouse,
        progress,
        USER_LABELS,
        TEN_MINUTE_JOIN_WINDOW,
    )
    active_queries = job.start("100 milliseconds")
    try:
        job.keep_time(active_queries, max_delay=timedelta(seconds=1), paced=True)
    finally:
        for query in active_queries.values():
            query.stop()
    assert_rows(warehouse.order_wide.read().select("final_detail_amount"), [(25,)] * 4)
