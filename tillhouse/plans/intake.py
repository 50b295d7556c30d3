"""Queries on raw logs and CDC feeds: ingestion, routing, decoding and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.jobs import batch, live, serving
from tillhouse.operators import changes, feed_health, logs
from tillhouse.operators.changes import CANAL, MAXWELL
from tillhouse.operators.joins import union_all
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.schemas import ORDER
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming.intake import LOG_SPLIT, get_routing_stage_name


def log_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log with its archive date and the output that the ingestion job routed it to."""
    warehouse = run_stream(spark, data_dir, live.log_intake)
    rejected = (
        warehouse.quarantine(LOG_SPLIT).read().withColumn("topic", F.lit(logs.REJECTED))
    )
    outputs = [
        warehouse.topics(LOG_SPLIT).read(),
        rejected.withColumnRenamed("source_id", "seq"),
    ]
    return union_all(outputs).select(
        F.col("seq").alias("log_id"),
        day_of("arrived_at").alias("archive_day"),
        "topic",
        "body",
    )


def sink_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw log from the ingestion job's daily archive."""
    return run_stream(spark, data_dir, live.log_intake).log_archive.read()


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete, duplicate, late, future-dated and valid logs per day."""
    return logs.summarize_log_quality(ShopInputs(spark, data_dir).table("app_log"))


def cdc_maxwell_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the Maxwell (single-row) feed and return the published messages."""
    return _get_routed_rows(spark, data_dir, MAXWELL).drop("pos")


def cdc_canal_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the Canal (multi-row) feed and return the published messages."""
    return _get_routed_rows(spark, data_dir, CANAL).drop("op")


def source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that a Maxwell feed consumer receives after resuming from its saved offsets."""
    feed = changes.filter_feed(ShopInputs(spark, data_dir).table("db_changes"), MAXWELL)
    offsets = changes.get_offsets_at(feed, settings.CONSUMER_STOPPED_AT)
    consumer = "resumed"
    warehouse = run_stream(
        spark, data_dir, live.feed_consumer, MAXWELL, consumer, offsets
    )
    return warehouse.inbox(consumer).read()


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Maxwell order messages into typed rows, returning the rejection reason for invalid ones."""
    warehouse = run_batch(spark, data_dir, batch.decode_orders)
    valid = warehouse.order_changes.read().withColumn("verdict", F.lit("ok"))
    rejected = warehouse.batch_rejects("order_changes").read()
    combined = union_all(
        [valid, rejected.selectExpr("source_id AS seq", "reason AS verdict")]
    )
    return combined.select("seq", "verdict", "op", *ORDER.names)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed JSON message published for each exported order."""
    published = (
        run_batch(spark, data_dir, batch.publish_orders)
        .topics(batch.ORDER_EXPORT)
        .read()
    )
    return published.select(
        F.col("key").alias("msg_key"),
        "topic",
        changes.field_count("body").alias("field_count"),
        F.col("body").alias("message"),
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each order after applying CDC inserts, updates and deletes."""
    return serving.current_orders(run_batch(spark, data_dir, batch.mirror_orders))


def cdc_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts that are missing or duplicated in either CDC feed."""
    return feed_health.reconcile_feeds(ShopInputs(spark, data_dir).table("db_changes"))


def cdc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each table's Maxwell messages to detect schema drift."""
    db_changes = ShopInputs(spark, data_dir).table("db_changes")
    return feed_health.profile_fields(changes.filter_feed(db_changes, MAXWELL))


def cdc_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly replication lag for each CDC feed partition."""
    return feed_health.compute_partition_lag(
        ShopInputs(spark, data_dir).table("db_changes")
    )


def _get_routed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    published = (
        run_stream(spark, data_dir, live.routing, feed)
        .topics(get_routing_stage_name(feed))
        .read()
    )
    return published.select(
        "seq",
        "pos",
        F.col("topic").alias("out_topic"),
        "op",
        F.col("key").cast("long").alias("row_id"),
        changes.field_count("body").alias("field_count"),
        F.col("body").alias("payload"),
    )
