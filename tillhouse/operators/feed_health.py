"""Health reports for the CDC feeds: data loss, schema drift and lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    evaluate_once,
    get_object_fields,
    integer_at,
    with_parsed_body,
)
from tillhouse.functions.times import HOUR_SECONDS, floor_time
from tillhouse.operators.changes import (
    CANAL,
    INSERT_OPS,
    MAXWELL,
    get_inserted_rows,
    parse_envelopes,
    extract_envelope_rows,
    deduplicate_messages,
)


def reconcile_feeds(db_changes: DataFrame) -> DataFrame:
    """Return the inserted rows that are missing or duplicated in either feed."""

    def get_feed_inserts(feed: str) -> DataFrame:
        inserts = get_inserted_rows(db_changes, feed).where(F.col("row_id").isNotNull())
        return inserts.select(
            "table_name", "row_id", "seq", "pos", F.lit(feed).alias("feed")
        )

    counts = (
        get_feed_inserts(MAXWELL)
        .unionByName(get_feed_inserts(CANAL))
        .distinct()
        .groupBy("table_name", "row_id")
        .agg(
            *(
                F.count_if(F.col("feed") == feed).alias(f"{feed}_count")
                for feed in INSERT_OPS
            )
        )
    )
    maxwell_count = F.col("maxwell_count")
    canal_count = F.col("canal_count")
    status = F.when(canal_count == 0, "only_maxwell").when(
        maxwell_count == 0, "only_canal"
    )
    return counts.where((maxwell_count != 1) | (canal_count != 1)).withColumn(
        "verdict", status.otherwise("repeated")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile how often each table's fields appear in Maxwell messages, and when first and last seen.

    Each message also yields one row with a null field name, so the table's total message count
    is computed in the same pass.
    """
    fields = F.array_append(F.map_entries(get_object_fields("data")), F.lit(None))
    field_stats = (
        extract_envelope_rows(parse_envelopes(deduplicate_messages(messages)), MAXWELL)
        .select("table_name", "arrived_at", F.explode(fields).alias("field"))
        .groupBy("table_name", F.col("field.key").alias("field_name"))
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.is_variant_null("field.value")).alias("null_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    message_count = F.max("present_count").over(Window.partitionBy("table_name"))
    absent_count = (message_count - F.col("present_count")).alias("absent_count")
    return field_stats.select(
        "table_name",
        "field_name",
        "present_count",
        "null_count",
        absent_count,
        "first_seen",
        "last_seen",
    ).where(F.col("field_name").isNotNull())


def compute_partition_lag(
    db_changes: DataFrame, stall_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute the database-to-warehouse lag per feed, partition and hour.

    Order headers and lines arrive on different partitions, so sales are dropped if one stalls
    for longer than the order join waits. Maxwell timestamps are in seconds and Canal timestamps
    in milliseconds. Messages without a valid timestamp count only towards ``message_count``.
    """
    millis_per_unit = F.when(F.col("topic") == MAXWELL, 1000).otherwise(1)
    lag_ms = F.try_subtract(
        F.unix_millis("arrived_at"),
        F.try_multiply(integer_at("doc.ts"), millis_per_unit),
    )
    return (
        deduplicate_messages(evaluate_once(with_parsed_body(db_changes), lag=lag_ms))
        .groupBy(
            "topic",
            "partition_no",
            floor_time("arrived_at", HOUR_SECONDS).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(
                F.col("lag") > stall_threshold // timedelta(milliseconds=1)
            ).alias("stalled_count"),
            F.avg("lag").alias("mean_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )
