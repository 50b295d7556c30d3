"""Test the intermediate state and output of streaming jobs across micro-batches."""

import json
from dataclasses import replace

from tests.compare import assert_matches_sql, assert_rows, collect_rows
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
    make_raw_cdc_message,
    make_raw_log,
)
from tillhouse.jobs import live, serving
from tillhouse.operators.dimensions import USER
from tillhouse.operators.messages import decode, encode
from tillhouse.plans.revenue_sql import DAILY_OVERVIEW
from tillhouse.plans.settings import USER_LABELS
from tillhouse.schemas import BRAND_SALE, ENRICHED_ORDER
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming import devices, pairing
from tillhouse.streaming.arrivals import deduplication_stage, first_arrival_stage
from tillhouse.streaming.orders import ORDER_TOPIC
from tillhouse.streaming.runtime import Job


def make_collecting_sink(collected_rows: list):
    return lambda batch, df: collected_rows.extend(
        collect_rows(df.select("id", "arrived_at"))
    )


def test_latest_slot_is_buffered_until_later_row_or_heartbeat(inputs, progress):
    emitted = []
    append_input_rows(
        inputs.path, "order_info", [order(1, 3), order(1, 2), order(2, 5)]
    )
    job = Job(
        [
            first_arrival_stage(
                progress, [inputs.stream("order_info")], make_collecting_sink(emitted)
            )
        ]
    )
    job.catch_up()
    assert emitted == [(1, naive_timestamp_at(2))]
    append_input_rows(inputs.path, "order_info", [order(1, 6), order(3, -DAY)])
    job.advance_clock(timestamp_at(10))
    job.catch_up()
    assert sorted(emitted) == [
        (1, naive_timestamp_at(2)),
        (2, naive_timestamp_at(5)),
        (3, naive_timestamp_at(-DAY)),
    ]


def test_deduplication_state_persists_when_one_of_two_streams_is_idle(inputs, progress):
    emitted = {"order_info": [], "order_detail": []}

    def process_batch(batch, *arrival_dfs):
        for name, df in zip(emitted, arrival_dfs):
            make_collecting_sink(emitted[name])(batch, df)

    input_batches = [
        {"order_info": [order(1)], "order_detail": [line(1)]},
        {"order_detail": [line(1, arrived=10), line(2, arrived=10)]},
        {"order_info": [order(1, 20), order(2, 20)]},
        {"order_info": [order(2, 30)], "order_detail": [line(2, arrived=30)]},
    ]
    for input_batch in input_batches:
        for name, rows in input_batch.items():
            append_input_rows(inputs.path, name, rows)
        job = Job(
            [
                first_arrival_stage(
                    progress, [inputs.stream(name) for name in emitted], process_batch
                )
            ]
        )
        job.advance_clock(None)
        job.catch_up()
    assert emitted["order_info"] == [
        (1, naive_timestamp_at(0)),
        (2, naive_timestamp_at(20)),
    ]
    assert emitted["order_detail"] == [
        (1, naive_timestamp_at(0)),
        (2, naive_timestamp_at(10)),
    ]


def test_order_lines_are_buffered_while_header_stream_lags(inputs, warehouse, progress):
    append_input_rows(inputs.path, "order_info", [order(9, -HOUR)])
    append_input_rows(inputs.path, "order_detail", [line(1), line(2, 2, arrived=DAY)])
    job = live.unmatched_orders(inputs, warehouse, progress)
    job.catch_up()
    assert_rows(warehouse.unmatched_rows.read(), [])
    append_input_rows(inputs.path, "order_info", [order(1, 600)])
    job.finish()
    assert_rows(
        warehouse.unmatched_rows.read().select("side", "id"),
        [("header", 9), ("line", 2)],
    )


def test_rate_limited_backlog_is_drained_and_old_state_is_pruned(inputs, progress):
    emitted = []
    for step in range(4):
        append_input_rows(inputs.path, "order_info", [order(step, 10 * step)])
    stream = replace(inputs, files_per_batch=1).stream("order_info")
    Job(
        [first_arrival_stage(progress, [stream], make_collecting_sink(emitted))]
    ).finish()
    assert sorted(order_id for order_id, _ in emitted) == [0, 1, 2, 3]
    assert (progress.folder / "carry" / "open_slot").names() == ["2", "3"]


def test_deduplication_drops_duplicates_and_keeps_new_keys_a_month_late(
    inputs, progress
):
    emitted = []
    for order_id, arrived in [
        (1, 0),
        (1, 60),
        (900_000, 30 * DAY),
        (1, 30 * DAY),
        (2, 1),
        (2, 2),
    ]:
        append_input_rows(inputs.path, "order_info", [order(order_id, arrived)] * 2)
        Job(
            [
                deduplication_stage(
                    progress,
                    inputs.stream("order_info"),
                    ["id"],
                    make_collecting_sink(emitted),
                )
            ]
        ).catch_up()
    assert emitted == [
        (1, naive_timestamp_at(0)),
        (900_000, naive_timestamp_at(30 * DAY)),
        (2, naive_timestamp_at(1)),
    ]
    assert not (progress.checkpoint / "state").exists()


def test_invalid_logs_are_archived_and_quarantined(inputs, warehouse, progress):
    # The malformed payloads are synthetic test data.
    malformed_logs = [
        make_raw_log(2, '{"cut'),
        make_raw_log(3, None),
        make_raw_log(4, '{"start":{},"common":{"mid":"a"}}'),
    ]
    append_input_rows(
        inputs.path,
        "app_log",
        [
            make_launch_log(1, "", 0),
            *malformed_logs,
            make_raw_log(5, '{"page":{}}', DAY),
        ],
    )
    live.log_intake(inputs, warehouse, progress).catch_up()
    live.dau_index(inputs, warehouse, progress).only("dau_rejects").catch_up()
    assert warehouse.log_archive.folder.names() == [
        "archive_day=2024-06-18",
        "archive_day=2024-06-19",
    ]
    assert_rows(
        warehouse.log_archive.read().drop("archive_day"),
        collect_rows(inputs.table("app_log")),
    )
    rejected_df = (
        warehouse.quarantine(devices.DAU_INDEX).read().select("source_id", "reason")
    )
    assert_rows(
        rejected_df,
        [(1, "no_device"), (2, "bad_json"), (3, "bad_json"), (4, "bad_time")],
    )


def test_routing_deduplicates_across_batches(inputs, warehouse, progress):
    original, retry = (
        make_cdc_message(seq, "sku_info", "delete", {"id": 5}) for seq in (1, 2)
    )
    for rows in (
        [original, make_raw_cdc_message(3, "heartbeat")],
        [original, retry, make_raw_cdc_message(3, "heartbeat")],
    ):
        append_input_rows(inputs.path, "db_changes", rows)
        job = live.routing(inputs, warehouse, progress, "maxwell")
        delete_last_commit(job)
        job.catch_up()
    assert_rows(warehouse.topics("maxwell_route").read().select("seq"), [(1,), (2,)])
    assert_rows(
        warehouse.quarantine("maxwell_route").read().select("body"), [("heartbeat",)]
    )
    assert_rows(
        serving.rows_set_aside(warehouse),
        [("maxwell_route", START.date(), "bad_json", 1)],
    )


def test_consumers_track_offsets_independently(inputs, warehouse, progress):
    for consumer, offsets, seqs in [("a", {0: 3}, [1, 3, 6]), ("b", {}, [9])]:
        append_input_rows(
            inputs.path, "db_changes", [make_raw_cdc_message(seq, None) for seq in seqs]
        )
        live.feed_consumer(
            inputs, warehouse, progress, "maxwell", consumer, offsets
        ).catch_up()
    assert_rows(warehouse.inbox("a").read().select("seq"), [(1,), (6,)])
    assert_rows(warehouse.inbox("b").read().select("seq"), [(1,), (3,), (6,), (9,)])


def test_quarantined_records_exclude_pii(shop, warehouse, progress):
    # The email address is synthetic test data.
    user = {"id": "x", "gender": "M", "email": "made-up@example.invalid"}
    append_input_rows(
        shop.path, "db_changes", [make_cdc_message(1, "user_info", "insert", user)]
    )
    live.dimension_updates(shop, warehouse, progress, [USER]).catch_up()
    (rejected_row,) = (
        warehouse.quarantine(USER.name).read().select("body", "reason").collect()
    )
    assert (rejected_row.reason, json.loads(rejected_row.body)["gender"]) == (
        "no_id",
        "M",
    )
    assert "example.invalid" not in rejected_row.body


def test_orders_are_enriched_with_dimensions_as_of_their_batch(
    shop, warehouse, progress
):
    append_input_rows(
        shop.path,
        "order_info",
        [order(1, user_id=7), order(2, created=None), order(3, 5, user_id=7)],
    )
    job = live.order_headers(shop, warehouse, progress, USER_LABELS)
    job.catch_up()
    append_input_rows(shop.path, "user_info", [{"id": 7, "gender": "M"}])
    job.finish()
    index_df = warehouse.order_index.read()
    assert_rows(
        index_df.select("id", "if_first_order", "user_gender"),
        [(1, "1", None), (3, "0", "男")],
    )
    published_df = decode(warehouse.topics(ORDER_TOPIC).read(), ENRICHED_ORDER)
    assert_rows(published_df.drop("arrived_at"), collect_rows(index_df))
    assert_rows(warehouse.live_user_status.current(), [(7, "1", False)])
    assert_rows(
        warehouse.quarantine(ORDER_TOPIC).read().select("source_id", "reason"),
        [(2, "no_time")],
    )


def test_payment_is_allocated_incrementally_and_completed_order_is_evicted(
    spark, inputs, warehouse, progress
):
    def run_batch(orders: list[dict], lines: list[dict]) -> list[tuple]:
        append_input_rows(inputs.path, "order_info", orders)
        append_input_rows(inputs.path, "order_detail", lines)
        live.payment_allocation(inputs, warehouse, progress).catch_up()
        allocated_df = warehouse.allocated_lines.read()
        return sorted(
            collect_rows(allocated_df.select("order_detail_id", "final_detail_amount"))
        )

    early_lines = [line(8), line(9), line(4, price=-1), line(20, None, 10)]
    early_allocations = [(8, money("33.33")), (9, money("33.33"))]
    assert run_batch([order(1), order(2, 10)], early_lines) == early_allocations
    late_lines = [line(7, arrived=600), line(21, None, 605)]
    assert run_batch([order(3, 605)], late_lines) == [
        (7, money("33.34")),
        *early_allocations,
    ]
    pending_df = spark.read.parquet(
        f"{progress.folder.uri}/{pairing.ALLOCATION}/tables/waiting_headers/batch_id=1"
    )
    assert_rows(pending_df.select("order_id"), [(2,)])
    rejected_df = warehouse.quarantine(pairing.ALLOCATION).read()
    assert_rows(rejected_df.select("source_id", "reason"), [(4, "bad_price")])


def test_late_launch_reassigns_device_to_earlier_hour(inputs, warehouse, progress):
    def run_batch(*launches: dict) -> list[tuple]:
        append_input_rows(inputs.path, "app_log", list(launches))
        live.hourly_devices(inputs, warehouse, progress).catch_up()
        return collect_rows(
            warehouse.hourly_devices.current().where("dt = '2024-06-18'").drop("dt")
        )

    future_dated_log = make_launch_log(2, "b", 900 * DAY, received=0)
    assert run_batch(make_launch_log(1, "a", 0), future_dated_log) == [("10", 1)]
    assert run_batch(
        make_launch_log(3, "a", HOUR), make_launch_log(4, "c", -DAY, received=HOUR)
    ) == [("10", 1)]
    assert run_batch(make_launch_log(5, "a", -HOUR, received=DAY - HOUR)) == [("09", 1)]
    assert_rows(
        warehouse.late_logs(devices.HOURLY_DEVICES).current(), [(START.date(), 1)]
    )
    assert_rows(
        serving.rows_set_aside(warehouse),
        [("hourly_devices", START.date(), "too_late", 1)],
    )


def test_late_log_merges_two_sessions(inputs, warehouse, progress):
    initial_logs = [make_launch_log(1, "a", 0), make_launch_log(2, "a", HOUR)]
    for logs in (
        initial_logs,
        [
            make_launch_log(3, "a", HOUR / 2, received=DAY),
            make_launch_log(4, "a", 3 * DAY),
        ],
    ):
        append_input_rows(inputs.path, "app_log", logs)
        live.device_sessions(inputs, warehouse, progress).catch_up()
    closed_session = ("a", naive_timestamp_at(0), naive_timestamp_at(HOUR), 3)
    open_session = ("a", naive_timestamp_at(3 * DAY), naive_timestamp_at(3 * DAY), 1)
    assert_rows(serving.device_sessions(warehouse), [closed_session, open_session])


def test_brand_metrics_include_late_sales_and_are_idempotent_on_replay(
    spark, warehouse, progress
):
    def run_batch(batch_id: int, amounts: dict[int, int]) -> list[int]:
        rows = [
            (
                0,
                timestamp_at(1),
                brand_id,
                None,
                money(amount),
                timestamp_at(batch_id * DAY),
            )
            for brand_id, amount in amounts.items()
        ]
        sales_df = make_df(spark, f"{BRAND_SALE.toDDL()}, arrived_at timestamp", rows)
        messages_df = encode(sales_df, BRAND_SALE, pairing.WIDE_TOPIC)
        warehouse.topics(pairing.WIDE_TOPIC).publish(messages_df, batch_id)
        for job in (
            live.brand_revenue(warehouse, progress),
            live.brand_leaders(warehouse, progress),
        ):
            delete_last_commit(job)
            job.catch_up()
        return [
            row.trademark_id
            for row in warehouse.brand_leaders.current().sort("rank_no").collect()
        ]

    assert run_batch(0, {1: 10, 2: 20, 3: 30, 4: 6}) == [3, 2, 1]
    assert run_batch(1, {4: 6}) == [3, 2, 4]
    top_brands_df = serving.top_brands(warehouse, START, START, size=3)
    assert_rows(
        top_brands_df.select("rank_no", "trademark_id", "amount"),
        [(1, 3, 30), (2, 2, 20), (3, 4, 12)],
    )


def test_stage_restarts_while_other_stages_keep_running(
    spark, test_data, warehouse, progress
):
    data_dir = str(test_data / "sf0.001")
    job = live.whole_warehouse(
        ShopInputs(spark, data_dir), warehouse, progress, USER_LABELS
    )
    queries = job.start("1 second")
    try:
        queries[pairing.ALLOCATION].stop()
        queries[ORDER_TOPIC].processAllAvailable()
        assert serving.headline(warehouse, START.date()).count() == 3
        queries[pairing.ALLOCATION] = job.stages[pairing.ALLOCATION].start("1 second")
        for name, stage in job.stages.items():
            queries[name].processAllAvailable()
            stage.progress.advance_clock(None)
            queries[name].processAllAvailable()
        assert_matches_sql(serving.daily_overview(warehouse), DAILY_OVERVIEW, data_dir)
    finally:
        for query in queries.values():
            query.stop()
