"""Kafka source for raw logs and CDC events, and Kafka transport between jobs.

Requires Spark's Kafka connector on the classpath.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import INPUT_TABLES, MESSAGE, conform_to_schema
from tillhouse.sources.inputs import ShopInputs

Offsets = str | Mapping[str, Mapping[int, int]]
"""``earliest``, ``latest``, or the starting offset for each topic and partition."""

_HEADERS = ("arrived_at", "seq", "pos", "op")
_PARTITION_BITS = 16
_SOURCES_BY_TABLE = {"app_log": ("app_log",), "db_changes": ("maxwell", "canal")}


@dataclass(frozen=True)
class Kafka:
    """Kafka connection and consumer settings.

    ``group`` is the consumer group ID prefix. ``offsets`` apply only to a stage with no checkpointed progress,
    and must cover all partitions of its topics or none. ``records_per_batch`` limits the micro-batch size,
    so a backlog is processed incrementally.
    """

    servers: str
    group: str | None = None
    offsets: Offsets = "earliest"
    records_per_batch: int | None = None

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        starting_offsets = self.offsets
        if not isinstance(starting_offsets, str):
            topic_offsets = {
                topic: starting_offsets[topic]
                for topic in topics
                if topic in starting_offsets
            }
            starting_offsets = (
                json.dumps(topic_offsets) if topic_offsets else "earliest"
            )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "groupIdPrefix": self.group,
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return {name: str(value) for name, value in options.items() if value}


@dataclass(frozen=True, kw_only=True)
class KafkaInputs(ShopInputs):
    """Reads raw streams from Kafka and exported tables from the input directory.

    ``topics`` maps any of ``app_log``, ``maxwell`` and ``canal`` to a Kafka topic. The topics
    should use ``LogAppendTime``, because the record timestamp is used as the arrival time.
    """

    kafka: Kafka
    topics: Mapping[str, str] = field(default_factory=dict)

    def stream(self, name: str) -> DataFrame:
        """Stream the table from Kafka if a topic is configured for it, otherwise from files."""
        source_by_topic = {
            self.topics[s]: s
            for s in _SOURCES_BY_TABLE.get(name, ())
            if s in self.topics
        }
        if not source_by_topic:
            return super().stream(name)
        options = self.kafka.reader_options(list(source_by_topic))
        return to_raw_input(
            self.spark.readStream.load(format="kafka", **options), name, source_by_topic
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka transport between jobs. Delivery is at-least-once: a replayed batch is published again."""

    spark: SparkSession
    kafka: Kafka

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.kafka.servers).save()

    def subscribe(self, *topics: str) -> DataFrame:
        """Return a stream of messages from the given topics."""
        options = self.kafka.reader_options(topics)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))


def to_raw_input(
    records: DataFrame, table: str, source_by_topic: Mapping[str, str]
) -> DataFrame:
    """Convert Kafka records to ``app_log`` or ``db_changes`` rows, mapping each topic to its source feed.

    A record's sequence number is unique within its topic and increases within its partition. This orders
    the changes to a given row, provided the producer always sends them to the same partition.
    """
    sequence_number = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    source_map = F.map_from_arrays(
        F.lit(list(source_by_topic)), F.lit(list(source_by_topic.values()))
    )
    columns = {
        **dict.fromkeys(("log_id", "seq"), sequence_number),
        **dict.fromkeys(("received_at", "arrived_at"), F.col("timestamp")),
        "topic": source_map[F.col("topic")],
        "partition_no": F.col("partition"),
        "body": F.col("value"),
    }
    return conform_to_schema(records.withColumns(columns), INPUT_TABLES[table])


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink, storing their metadata in headers."""
    encoded_df = messages.withColumn("arrived_at", F.unix_micros("arrived_at"))
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADERS
    )
    return encoded_df.select(
        "topic", "key", F.col("body").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``MESSAGE`` schema.

    Records from other producers have no headers, so they fall back to the broker timestamp and offset.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matches, 0)["value"].cast("string")

    arrived_at = F.timestamp_micros(get_header("arrived_at").try_cast("long"))
    messages = records.withColumns(
        {
            "body": F.col("value"),
            "arrived_at": F.coalesce(arrived_at, F.col("timestamp")),
            "seq": F.coalesce(get_header("seq").try_cast("long"), F.col("offset")),
            "pos": get_header("pos").try_cast("int"),
            "op": get_header("op"),
        }
    )
    return conform_to_schema(messages, MESSAGE)
