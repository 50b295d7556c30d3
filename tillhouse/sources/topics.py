"""Message topics that pass data between jobs.

Messages follow ``schemas.MESSAGE``. ``arrived_at`` is the time the payload was first ingested into the
warehouse and is preserved across jobs. ``seq`` and ``pos`` give its position in the source feed.
"""

import hashlib
import re
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import instant_literal
from tillhouse.schemas import MESSAGE, STRING, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import BatchLog

_SAFE_TOPIC_PATTERN = "[a-z0-9_]{1,100}"
# A row group is read by a single task. Small row groups let consumers split a hot key's large file across tasks.
_ROW_GROUP_BYTES = 4 << 20


class Topics(Protocol):
    """The publish/subscribe interface that jobs require from a message transport."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish each message to the topic in its ``topic`` column."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Return a stream of messages from the given topics."""


class FileTopics:
    """A single producer's topics, stored as Parquet directories with exactly-once delivery.

    Each batch is committed atomically across its topics, and consumers read only those they subscribe to.
    """

    def __init__(self, folder: Folder) -> None:
        # Skipping the shuffle gives consumers one file per producer task to read in parallel.
        log_schema = build_schema(MESSAGE, channel=STRING)
        self.log = BatchLog(
            folder,
            log_schema,
            "channel",
            rebalance=False,
            row_group_bytes=_ROW_GROUP_BYTES,
        )

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        # Topic names can come from data, so hash any that are unsafe as directory names.
        is_safe_name = F.col("topic").rlike(rf"\A{_SAFE_TOPIC_PATTERN}\z")
        channel = F.when(is_safe_name, F.col("topic")).otherwise(F.sha2("topic", 256))
        self.log.append(messages_df.withColumn("channel", channel), batch_id)

    def subscribe(self, *topics: str) -> DataFrame:
        """Return a stream of messages from the given topics."""
        return self.log.stream([_encode_topic_name(topic) for topic in topics])

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.log.read().drop("channel")

    def batches_before(self, cutoff: datetime) -> list[Folder]:
        """Return the directories of batches whose messages all arrived before ``cutoff``.

        The latest batch is always excluded because it is needed to detect a replay.
        """
        batch_name = F.regexp_extract(F.input_file_name(), ".*/(batch_id=[^/]+)/", 1)
        recent_df = self.log.read().where(
            F.col("arrived_at") >= instant_literal(cutoff)
        )
        retained_batches = {
            name for (name,) in recent_df.select(batch_name).distinct().collect()
        }
        return [
            folder
            for folder in self.log.folders()[:-1]
            if folder.name not in retained_batches
        ]


def _encode_topic_name(topic: str) -> str:
    return (
        topic
        if re.fullmatch(_SAFE_TOPIC_PATTERN, topic)
        else hashlib.sha256(topic.encode()).hexdigest()
    )
