"""Serialization of typed rows to and from the JSON messages passed between layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE, conform_to_schema

MICROSECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_messages(df: DataFrame, **columns: Column) -> DataFrame:
    """Convert rows to the message schema. ``columns`` override those in ``df``; missing fields are null."""
    null_defaults = {
        name: F.lit(None) for name in MESSAGE.names if name not in df.columns
    }
    return conform_to_schema(df.withColumns({**null_defaults, **columns}), MESSAGE)


def json_body(fields: list[str], time_format: str = MICROSECOND_TIME_FORMAT) -> Column:
    """Serialize the non-null fields to a JSON object, with timestamps in UTC."""
    options = {
        "timestampFormat": time_format,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*fields), options)


def encode(
    df: DataFrame,
    schema: StructType,
    topic: str,
    time_format: str = MICROSECOND_TIME_FORMAT,
) -> DataFrame:
    """Serialize each row's ``schema`` fields to a message, using the first field as the message key."""
    body = json_body(schema.names, time_format)
    return to_messages(df, topic=F.lit(topic), key=F.col(schema.names[0]), body=body)


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages produced by ``encode``, preserving ``arrived_at``.

    The first field is read from the message key, so queries that need only that field skip JSON parsing.
    """
    key = F.col("key").cast(schema[0].dataType).alias(schema[0].name)
    payload = F.from_json("body", schema[1:], {"timeZone": "UTC", "mode": "FAILFAST"})
    return messages.withColumn("rest", payload).select(key, "rest.*", "arrived_at")


def to_rejects(
    df: DataFrame, source_id_col: str, arrived_at_col: str = "arrived_at"
) -> DataFrame:
    """Convert rows with a rejection ``reason`` to quarantine records.

    A raw ``body`` is preserved as is. Typed rows are serialized to JSON.
    """
    fields = [name for name in df.columns if name != "reason"]
    body = F.col("body") if "body" in fields else json_body(fields)
    return df.where(F.col("reason").isNotNull()).select(
        F.col(source_id_col).alias("source_id"),
        F.col(arrived_at_col).alias("arrived_at"),
        body.alias("body"),
        "reason",
    )
