"""Stages that ingest raw logs and CDC feeds and route them to topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators import changes
from tillhouse.operators.logs import REJECTED, split_logs
from tillhouse.operators.messages import to_messages, to_rejects
from tillhouse.streaming.arrivals import deduplication_stage
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Stage, sink_stage
from tillhouse.warehouse import Warehouse

LOG_SPLIT = "log_split"


def log_archive_stage(
    logs: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Archive every log, partitioned by received date, without parsing its body."""
    archive_df = logs.withColumn("archive_day", day_of("received_at"))
    return sink_stage(
        progress / "log_archive", archive_df, warehouse.log_archive.append
    )


def log_split_stage(logs: DataFrame, warehouse: Warehouse, progress: Progress) -> Stage:
    """Publish start logs and event logs to their topics, and quarantine malformed payloads."""

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        messages_df = batch.keep(df)
        is_rejected = F.col("topic") == REJECTED
        flagged_df = messages_df.withColumn("reason", F.when(is_rejected, "bad_json"))
        batch.write(
            (warehouse.topics(LOG_SPLIT).publish, messages_df.where(~is_rejected)),
            (warehouse.quarantine(LOG_SPLIT).append, to_rejects(flagged_df, "seq")),
        )

    routed_df = to_messages(
        split_logs(logs), seq=F.col("log_id"), arrived_at=F.col("received_at")
    )
    return Stage(progress / LOG_SPLIT, routed_df, process_batch)


def read_log_topics(warehouse: Warehouse, *topics: str) -> DataFrame:
    """Stream the logs published by ``log_split_stage`` with their original schema."""
    messages_df = warehouse.topics(LOG_SPLIT).subscribe(*topics)
    return messages_df.selectExpr("seq AS log_id", "arrived_at AS received_at", "body")


def get_routing_stage_name(feed: str) -> str:
    """Return a feed's routing stage name, which also identifies its topics and quarantine table."""
    return f"{feed}_route"


def routing_stage(
    cdc_df: DataFrame, feed: str, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Publish a feed's rows to one topic per source table, and quarantine malformed payloads."""
    stage_name = get_routing_stage_name(feed)

    def process_batch(batch: MicroBatch, messages_df: DataFrame) -> None:
        envelopes_df = batch.keep(changes.parse_envelopes(messages_df))
        batch.write(
            (
                warehouse.topics(stage_name).publish,
                changes.route_changes(envelopes_df, feed),
            ),
            (warehouse.quarantine(stage_name).append, to_rejects(envelopes_df, "seq")),
        )

    return deduplication_stage(
        progress / stage_name, changes.filter_feed(cdc_df, feed), ["seq"], process_batch
    )


def read_routed_changes(warehouse: Warehouse, feed: str, *tables: str) -> DataFrame:
    """Stream the CDC rows published by ``routing_stage`` for the given tables."""
    topics = (changes.ROUTED_PREFIX + table for table in tables)
    return changes.parse_routed_rows(
        warehouse.topics(get_routing_stage_name(feed)).subscribe(*topics)
    )


def consumer_stage(
    cdc_df: DataFrame,
    feed: str,
    consumer: str,
    offsets: Mapping[int, int],
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Deliver each feed message after ``offsets`` to the named consumer's inbox exactly once."""
    unconsumed_df = changes.filter_after_offsets(
        changes.filter_feed(cdc_df, feed), offsets
    )

    def process_batch(batch: MicroBatch, messages_df: DataFrame) -> None:
        warehouse.inbox(consumer).append(messages_df, batch.id)

    return deduplication_stage(
        progress / f"consumer_{consumer}", unconsumed_df, ["seq"], process_batch
    )


def change_archive_stage(
    cdc_df: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Deduplicate and archive messages from all feeds, partitioned by arrival date."""

    def process_batch(batch: MicroBatch, messages_df: DataFrame) -> None:
        warehouse.changes.append(
            messages_df.withColumn("dt", day_of("arrived_at")), batch.id
        )

    return deduplication_stage(
        progress / "change_archive", cdc_df, ["seq", "topic"], process_batch
    )
