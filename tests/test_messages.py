"""Message content is preserved through serialization and topic routing."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.rows import timestamp_at, make_df, naive_timestamp_at
from tillhouse.plans import intake, intake_sql
from tillhouse.plans.shared_sql import ORDERS, build_query
from tillhouse.schemas import MESSAGE
from tillhouse.sources.kafka import (
    Kafka,
    to_raw_input,
    from_kafka_records,
    to_kafka_records,
)
from tillhouse.streaming.runtime import Job, sink_stage


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, awkward_dir) -> str:
    return str(test_data / "sf0.001") if request.param == "sample" else awkward_dir


def parse_json(text: str) -> dict:
    return json.loads(text, parse_float=Decimal)


def make_messages_df(spark, *topics: str):
    rows = [
        (topic, None, "岚\n", timestamp_at(0.000001), seq, None, "insert")
        for seq, topic in enumerate(topics)
    ]
    return make_df(spark, MESSAGE.toDDL(), rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (intake.cdc_maxwell_route, intake_sql.ROUTED_MAXWELL_ROWS),
        (intake.cdc_canal_route, intake_sql.ROUTED_CANAL_ROWS),
    ],
    ids=["maxwell", "canal"],
)
def test_routed_payloads_match_cdc_rows(spark, data_dir, query, sql):
    routed_df = query(spark, data_dir)
    assert_matches_sql(routed_df.drop("payload"), sql, data_dir)
    body_by_seq = dict(
        collect_rows(run_sql("SELECT seq, body FROM db_changes", data_dir))
    )
    for message in routed_df.toArrow().to_pylist():
        data = parse_json(body_by_seq[message["seq"]])["data"]
        assert parse_json(message["payload"]) == (
            data[message["pos"]] if "pos" in message else data
        )


def test_orders_round_trip_through_json(spark, data_dir):
    orders = run_sql(
        build_query("SELECT * EXCLUDE (arrived_at) FROM headers", ORDERS), data_dir
    )
    expected = {
        str(order["id"]): {
            name: f"{value:%Y-%m-%d %H:%M:%S}" if name.endswith("_time") else value
            for name, value in order.items()
            if value is not None
        }
        for order in orders.to_pylist()
    }
    encoded_rows = collect_rows(intake.json_encode(spark, data_dir))
    assert len(encoded_rows) == len(expected)
    for key, topic, field_count, message in encoded_rows:
        assert (topic, field_count, "\n" in message) == (
            "dwd_order_info",
            len(expected[key]),
            False,
        )
        assert parse_json(message) == expected[key]


def test_subscription_matches_exact_topic_names(spark, warehouse, progress):
    topics = warehouse.topics("producer")
    received = []
    topics.publish(make_messages_df(spark, "cart", "Cart", "../购物车=*", "other"), 0)
    stream = topics.subscribe("cart", "../购物车=*").select("topic")
    Job(
        [sink_stage(progress, stream, lambda df, _: received.extend(collect_rows(df)))]
    ).catch_up()
    assert sorted(received) == [("../购物车=*",), ("cart",)]


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = make_messages_df(spark, "a", "b")
    records_df = to_kafka_records(messages_df).withColumns(
        {
            "value": F.col("value").cast("binary"),
            "timestamp": F.lit(timestamp_at(9)),
            "offset": F.lit(77),
        }
    )
    assert_rows(from_kafka_records(records_df), collect_rows(messages_df))
    headerless_df = from_kafka_records(
        records_df.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert_rows(
        headerless_df.select("arrived_at", "seq"), [(naive_timestamp_at(9), 77)] * 2
    )


def test_kafka_records_convert_to_raw_inputs_with_unique_sequence_numbers(spark):
    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    records_df = make_df(
        spark,
        schema,
        [
            ("cdc", 0, 1, timestamp_at(0), "岚".encode()),
            ("cdc", 1, 1, timestamp_at(1), None),
        ],
    )
    changes_df = to_raw_input(records_df, "db_changes", {"cdc": "canal"})
    assert_rows(
        changes_df,
        [
            (65536, "canal", 0, naive_timestamp_at(0), "岚"),
            (65537, "canal", 1, naive_timestamp_at(1), None),
        ],
    )
    logs_df = to_raw_input(records_df, "app_log", {"cdc": "app_log"})
    assert_rows(
        logs_df,
        [(65536, naive_timestamp_at(0), "岚"), (65537, naive_timestamp_at(1), None)],
    )


def test_kafka_consumers_can_start_from_saved_offsets():
    config = Kafka(
        "broker.invalid",
        group="g",
        offsets={"a": {0: 5}, "b": {0: 6}},
        records_per_batch=9,
    )
    options = config.reader_options(["a"])
    assert (
        options["maxOffsetsPerTrigger"],
        config.reader_options(["c"])["startingOffsets"],
    ) == ("9", "earliest")
    assert json.loads(options["startingOffsets"]) == {"a": {"0": 5}}
    assert (options["subscribe"], options["groupIdPrefix"]) == ("a", "g")
