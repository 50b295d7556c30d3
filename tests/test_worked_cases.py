"""Query tests on small synthetic datasets with hand-computed expected results."""

import hashlib
import json
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.rows import (
    DAY,
    START,
    timestamp_at,
    make_cdc_message,
    make_df,
    append_input_rows,
    make_launch_log,
    line,
    order,
    naive_timestamp_at,
    make_raw_cdc_message,
    make_raw_log,
    timestamp_string_at,
    make_input_df,
)
from tillhouse.jobs import live
from tillhouse.operators.dimensions import USER
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.search import search_in_bulk
from tillhouse.plans import brands, devices, dimensions, intake, orders, revenue, search

TODAY = START.date()


@pytest.fixture
def answer(spark, shop):
    def run_query(query, **tables):
        for name, rows in tables.items():
            append_input_rows(shop.path, name, rows)
        return query(spark, shop.path)

    return run_query


def test_rejects_trailing_text_but_accepts_duplicate_json_keys(answer):
    body = make_launch_log(0, "forger", 0)["body"]
    sentinels = ("tillhouse:end-of-body", hashlib.sha1(body.encode()).hexdigest())
    forged_bodies = [f'{body},"{sentinel}"] junk' for sentinel in sentinels]
    duplicate_key_body = body.replace(
        '"mid": "forger"', '"md": "a", "mid": "first", "md": "b", "mid": "last"'
    )
    logs = [
        make_raw_log(id, text)
        for id, text in enumerate([*forged_bodies, duplicate_key_body])
    ]
    topics_df = answer(intake.log_intake_job, app_log=logs).select("log_id", "topic")
    assert_rows(topics_df, [(0, "rejected"), (1, "rejected"), (2, "start")])
    assert_rows(answer(devices.dau_first_visit).select("mid"), [("last",)])


def test_cdc_routing_preserves_numeric_precision(answer):
    row = f'{{"id": 1, "huge": 1e400, "long": [{"1234567890" * 4}123, -0.{"1" * 50}], "text": "\\\\\\" 2e5, $1 岚"}}'
    messages = [
        make_raw_cdc_message(
            1, f'{{"table": "sku_info", "type": "insert", "data": {row}}}'
        ),
        make_raw_cdc_message(
            2,
            f'{{"table": "sku_info", "type": "INSERT", "data": [7, {row}]}}',
            topic="canal",
        ),
    ]
    for routed_df in (
        answer(intake.cdc_maxwell_route, db_changes=messages),
        answer(intake.cdc_canal_route),
    ):
        [(payload,)] = collect_rows(routed_df.select("payload"))
        assert json.loads(payload, parse_float=Decimal) == json.loads(
            row, parse_float=Decimal
        )


def test_dimension_changes_without_data_are_quarantined(shop, warehouse, progress):
    append_input_rows(
        shop.path,
        "db_changes",
        [
            make_cdc_message(seq, "user_info", "update", data)
            for seq, data in enumerate([{}, None])
        ],
    )
    live.dimension_updates(shop, warehouse, progress, [USER]).catch_up()
    assert_rows(
        warehouse.quarantine(USER.name).read().select("source_id", "reason"),
        [(0, "no_data"), (1, "no_data")],
    )


def test_date_filter_uses_first_arrival_when_duplicates_conflict(inputs):
    headers = [order(1), order(1, 9, created=DAY), order(2, created=DAY), order(2, 9)]
    append_input_rows(inputs.path, "order_info", headers)
    append_input_rows(
        inputs.path,
        "order_detail",
        [line(10, 1), line(10, 2, 9), line(20, 2), line(20, 1, 9)],
    )
    assert_rows(
        OrderHistory(inputs)
        .created_on(TODAY)
        .sales()
        .select("order_detail_id", "order_id"),
        [(10, 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        revenue.realtime_total,
        revenue.hourly_dense,
        brands.trademark_topn,
        search.sale_detail_search,
        search.sale_detail_stats,
        orders.payments_from_orders,
    ],
    ids=lambda query: query.__name__,
)
def test_date_range_filters_are_pushed_down_to_every_fact_scan(
    spark, test_data, written_plans, query
):
    plans = "\n".join(
        [get_physical_plan(query(spark, str(test_data / "sf0.001"))), *written_plans]
    )
    filters = re.findall(
        r"order_(?:info|detail)\.parquet\].*PushedFilters: \[(.*)\], ReadSchema", plans
    )
    assert filters and all("GreaterThanOrEqual" in pushed for pushed in filters)


def test_payment_timeouts(answer):
    def make_order_insert(id, expires_at=900):
        return make_cdc_message(
            id,
            "order_info",
            "insert",
            {
                "id": id,
                "order_status": "1001",
                "expire_time": timestamp_string_at(expires_at),
            },
        )

    def make_payment_update(id, paid_at, arrived_at):
        row = {
            "id": id,
            "order_status": "1002",
            "operate_time": timestamp_string_at(paid_at),
        }
        return make_cdc_message(10 + id, "order_info", "update", row, arrived_at)

    # Order 1 is paid at the deadline, 2 is paid after it, 3's update arrives too late, and 5 is not yet due.
    messages = [
        *map(make_order_insert, range(1, 5)),
        make_order_insert(5, 901),
        make_payment_update(1, 900, 1500),
        make_payment_update(2, 901, 901),
        make_payment_update(3, 10, 1501),
    ]
    alerts_df = answer(orders.stream_payment_timeouts, db_changes=messages)
    assert_rows(
        alerts_df, [(id, None, None, naive_timestamp_at(900)) for id in (2, 3, 4)]
    )


def test_sliding_windows(answer):
    lines = [line(1), line(1, arrived=9), line(2, 1, 4.9), line(3, 2, 15)]
    windows_df = answer(orders.stream_sliding_window, order_detail=lines)
    counts_by_start = {
        -15: (2, 1),
        -10: (2, 1),
        -5: (2, 1),
        0: (3, 2),
        5: (1, 1),
        10: (1, 1),
        15: (1, 1),
    }
    assert_rows(
        windows_df,
        [
            (naive_timestamp_at(start), naive_timestamp_at(start + 20), *counts)
            for start, counts in counts_by_start.items()
        ],
    )


def test_funnel_requires_pages_in_order_within_one_session(answer):
    views = {
        "in order": [("home", 0), ("cart", 1), ("search", 1800), ("product", 3600)],
        "tied": [("home", 0), ("search", 0)],
        "paused": [("home", 0), ("search", 1800.001)],
    }
    bodies = [
        json.dumps(
            {
                "common": {"mid": mid},
                "page": {"page_id": page},
                "ts": round(timestamp_at(second).timestamp() * 1000),
            }
        )
        for mid, device_views in views.items()
        for page, second in device_views
    ]
    funnel_df = answer(
        devices.page_funnel,
        app_log=[make_raw_log(id, body) for id, body in enumerate(bodies * 2)],
    )
    steps = [
        ("home", 3, 3, 3, 3),
        ("search", 3, 3, 1, 1),
        ("product", 1, 1, 1, 1),
        ("cart", 1, 1, 0, 0),
    ]
    assert_rows(
        funnel_df,
        [
            (TODAY, step_no, *step)
            for step_no, step in enumerate([*steps, ("checkout", 0, 0, 0, 0)], 1)
        ],
    )


def test_cube_counts_order_once_across_brands(answer):
    skus = [{"id": 1, "tm_id": 5}]
    lines = [line(1, sku_id=1), line(2, sku_num="2")]
    cube_df = answer(
        revenue.revenue_cube, order_info=[order(1)], order_detail=lines, sku_info=skus
    )
    per_brand = [(5, 1, 1, Decimal("33.33")), (None, 1, 2, Decimal("66.67"))]
    expected = [
        (grouping_id, *row)
        for grouping_id in range(16)
        for row in ([(None, 1, 3, 100)] if grouping_id % 2 else per_brand)
    ]
    assert_rows(
        cube_df.select("rolled_up", "tm_id", "order_count", "sku_num", "amount"),
        expected,
    )


def test_holiday_revenue(answer):
    headers = [
        order(1, final=5),
        order(2, final=-1),
        order(3, final=7, created=7 * DAY),
        order(3, 9, final=8),
    ]
    holidays = [
        {
            "year_id": 2024,
            "holiday_id": id,
            "start_date_id": 20240618,
            "end_date_id": 20240615 + id,
        }
        for id in (3, 4)
    ]
    daily_revenue_df = answer(
        revenue.holiday_revenue, order_info=headers, holiday_year=holidays
    )
    zero_revenue_days = [(week_day, 0, 0, 0, None) for week_day in (5, 6, 7, 1, 2)]
    assert_rows(
        daily_revenue_df.drop("dt"),
        [(3, 3, 1, 5, None), (4, 4, 0, 0, None), *zero_revenue_days, (3, 0, 1, 7, 5)],
    )


def test_log_quality_report(answer):
    logs = [
        make_launch_log(1, "a", 0),
        make_launch_log(2, "a", 0, DAY),
        make_launch_log(3, "b", -DAY, 0),
        make_launch_log(4, "c", -DAY - 1, 0),
    ]
    logs += [
        make_launch_log(5, "d", 1, 0),
        make_launch_log(6, "", 0),
        make_raw_log(7, '{"common": {"mid": "e"}}'),
        make_raw_log(8, "[]"),
    ]
    status_counts = {
        "ok": 2,
        "late": 1,
        "ahead": 1,
        "no_device": 1,
        "bad_time": 1,
        "bad_json": 1,
    }
    expected = [
        *((TODAY, *entry) for entry in status_counts.items()),
        (date(2024, 6, 19), "repeat", 1),
    ]
    assert_rows(answer(intake.log_quality_report, app_log=logs), expected)


def test_cdc_feed_reconciliation(answer):
    messages = [
        make_cdc_message(seq, "t", "insert", {"id": id})
        for seq, id in [(1, 1), (1, 1), (2, 2), (3, 3), (4, 3)]
    ]
    messages += [
        make_cdc_message(
            5, "t", "INSERT", [{"id": str(id)} for id in (1, 3, 4)], topic="canal"
        )
    ]
    expected = [
        ("t", 2, 1, 0, "only_maxwell"),
        ("t", 3, 2, 1, "repeated"),
        ("t", 4, 0, 1, "only_canal"),
    ]
    assert_rows(answer(intake.cdc_feed_reconcile, db_changes=messages), expected)


def test_partition_lag(answer):
    # Each change's commit-to-arrival lag in seconds equals its sequence number.
    messages = [
        make_cdc_message(600, "t", "x", {}),
        make_cdc_message(603, "t", "x", {}),
        make_raw_cdc_message(3, None),
    ]
    messages += [make_cdc_message(1, "t", "x", [], topic="canal")]
    expected = [
        ("maxwell", 0, naive_timestamp_at(0), 3, 1, 601_500, 603_000),
        ("canal", 1, naive_timestamp_at(0), 1, 0, 1000, 1000),
    ]
    assert_rows(answer(intake.cdc_partition_lag, db_changes=messages * 2), expected)


def test_revenue_by_order_outcome(answer):
    headers = [
        order(id, final=id, original=10, order_status="1002") for id in (1, 2, 4, 8)
    ]
    messages = [
        make_cdc_message(1, "order_info", "update", {"id": 2, "order_status": "1006"})
    ]
    messages += [make_cdc_message(2, "order_info", "delete", {"id": 4})]
    lines = [line(id, id) for id in (1, 2, 4, 8)]
    outcomes_df = answer(
        revenue.revenue_by_outcome,
        order_info=headers,
        order_detail=lines,
        db_changes=messages,
    )
    assert_rows(
        outcomes_df.drop("dt"), [("paid", 2, 9), ("refunded", 1, 2), ("deleted", 1, 4)]
    )


def test_sku_version_history(answer):
    changes = [(1, "update", 5), (2, "update", 6), (3, "delete", 6), (4, "insert", 6)]
    messages = [
        make_cdc_message(seq, "sku_info", op, {"id": 1, "price": price}, seq)
        for seq, op, price in changes
    ]
    history_df = answer(
        dimensions.dim_sku_history,
        sku_info=[{"id": 1, "price": Decimal(5)}],
        db_changes=messages,
    )
    expected = [(1, 5, None, 2), (2, 6, 2, 3), (3, 6, 4, None)]
    assert_rows(history_df.select("version", "price", "from_seq", "to_seq"), expected)


def test_bulk_search_sorts_and_paginates_per_request(spark):
    scores = [None, float("nan"), 2.0, 1.0, 1.0]
    film = {"name": "Red Sea", "actor_list": [{"name": "Ann"}]}
    documents = [film | {"id": id, "score": score} for id, score in enumerate(scores)]
    request_rows = [
        (1, "red", "Ann", "asc", 2),
        (2, "SEA", "Ann", "desc", 9),
        (3, "blue", "Ann", "asc", 9),
    ]
    requests_df = make_df(
        spark,
        "request_id long, text string, actor string, direction string, page_size int",
        request_rows,
    )
    results_df = search_in_bulk(
        make_input_df(spark, "search_docs", documents), requests_df
    ).sort("request_id", "rank_no")
    expected_asc = [
        (id, 1 + index // 2, "<em>Red</em> Sea")
        for index, id in enumerate([3, 4, 2, 1, 0])
    ]
    expected_desc = [(id, 1, "Red <em>Sea</em>") for id in (1, 2, 3, 4, 0)]
    assert (
        collect_rows(results_df.select("id", "page_no", "highlight"))
        == expected_asc + expected_desc
    )
