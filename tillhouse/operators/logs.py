"""Parsing, validation and classification of raw app logs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    evaluate_once,
    integer_at,
    is_object,
    may_contain_any,
    text_at,
    with_parsed_body,
)
from tillhouse.functions.times import day_of, hour_label_of
from tillhouse.schemas import DEVICE_DAY, conform_to_schema

START_TOPIC = "start"
EVENT_TOPIC = "event"
REJECTED = "rejected"

LATE_AFTER = timedelta(hours=24)

_MAX_EPOCH_MILLIS_EXCLUSIVE = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp()) * 1000
_DEVICE_DETAIL_COLUMNS = ("uid", "ar", "ch", "vc")


def split_logs(logs: DataFrame) -> DataFrame:
    """Add ``topic``: ``rejected`` if unparseable, ``start`` if there is a start object, else ``event``."""
    topic = F.when(F.col("doc").isNull(), REJECTED).when(
        is_object("doc.start"), START_TOPIC
    )
    return (
        with_parsed_body(logs)
        .withColumn("topic", topic.otherwise(EVENT_TOPIC))
        .drop("doc")
    )


def parse_logs(logs: DataFrame) -> DataFrame:
    """Extract the device id, event time and attributes, adding a rejection ``reason`` for invalid logs.

    ``ts`` is the device timestamp in epoch milliseconds and must fall in the years 1970 to 2099;
    ``event_time`` and ``dt`` are the corresponding timestamp and date.
    """
    parsed = evaluate_once(
        with_parsed_body(logs),
        mid=text_at("doc.common.mid"),
        ts=integer_at("doc.ts"),
        is_start=is_object("doc.start"),
    )
    has_valid_ts = F.coalesce(
        F.col("ts").between(0, _MAX_EPOCH_MILLIS_EXCLUSIVE - 1), F.lit(False)
    )
    reason = (
        F.when(F.col("doc").isNull(), "bad_json")
        .when(F.coalesce("mid", F.lit("")) == "", "no_device")
        .when(~has_valid_ts, "bad_time")
    )
    event_time = F.when(has_valid_ts, F.timestamp_millis("ts"))
    detail_cols = {
        name: text_at(f"doc.common.{name}") for name in _DEVICE_DETAIL_COLUMNS
    }
    detail_cols["page_id"] = text_at("doc.page.page_id")
    derived_cols = {
        "reason": reason,
        "event_time": event_time,
        "dt": day_of(event_time),
        **detail_cols,
    }
    return parsed.withColumns(derived_cols).drop("doc")


def get_valid_logs(logs: DataFrame) -> DataFrame:
    """Return the launch and event logs that have a device id and a valid timestamp."""
    return parse_logs(logs).where(F.col("reason").isNull()).drop("body", "reason")


def get_launches(logs: DataFrame) -> DataFrame:
    """Return the valid app launch logs."""
    return (
        get_valid_logs(logs.where(may_contain_any("start")))
        .where("is_start")
        .drop("is_start")
    )


def get_invalid_launches(logs: DataFrame) -> DataFrame:
    """Return unparseable logs and launches lacking a device id or valid timestamp, each with its ``reason``."""
    reason = F.col("reason")
    return parse_logs(logs).where(
        (reason == "bad_json") | (reason.isNotNull() & F.col("is_start"))
    )


def is_late(late_after: timedelta = LATE_AFTER) -> Column:
    """Return a predicate matching parsed logs received more than ``late_after`` after their event time."""
    return F.col("received_at") > F.col("event_time") + F.lit(late_after)


def to_device_days(first_launches: DataFrame) -> DataFrame:
    """Convert launches to records for the daily active-device index, which has hourly precision."""
    hourly = first_launches.withColumns(
        {"hr": hour_label_of("event_time"), "mi": F.lit("00")}
    )
    return conform_to_schema(hourly, DEVICE_DAY)


def summarize_log_quality(
    logs: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count logs per day by ``verdict``: a rejection reason, ``repeat``, ``late``, ``ahead`` or ``ok``.

    Duplicate bodies are identified by SHA-256 and pre-aggregated per day before the shuffle, so
    a heavily duplicated body costs only one row per day.
    """
    is_valid = F.col("reason").isNull()
    digest_counts = (
        parse_logs(logs)
        .groupBy(
            day_of("received_at").alias("received_day"),
            "reason",
            F.when(is_valid, F.unhex(F.sha2("body", 256))).alias("digest"),
            F.when(is_valid, F.col("event_time")).alias("event_time"),
        )
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
    )
    first_received_at = F.min("received_at").over(Window.partitionBy("digest"))
    original_count = (is_valid & (F.col("received_at") == first_received_at)).cast(
        "long"
    )
    timeliness = F.when(is_late(late_after), "late").when(
        F.expr("event_time > received_at"), "ahead"
    )
    verdict_counts = F.create_map(
        timeliness.otherwise("ok"),
        "originals",
        F.coalesce("reason", F.lit("repeat")),
        F.col("copies") - F.col("originals"),
    )
    return (
        digest_counts.withColumn("originals", original_count)
        .select("received_day", F.explode(verdict_counts).alias("verdict", "logs"))
        .where(F.col("logs") > 0)
        .groupBy("received_day", "verdict")
        .agg(F.sum("logs").alias("log_count"))
    )
