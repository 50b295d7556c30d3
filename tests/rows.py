"""Builders for test input rows. All generated data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import INPUT_TABLES
from tillhouse.streaming.runtime import Job

START = datetime(2024, 6, 18, 10, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def naive_timestamp_at(seconds: float) -> datetime:
    """Return ``timestamp_at(seconds)`` without a time zone, as it appears in query results."""
    return timestamp_at(seconds).replace(tzinfo=None)


def timestamp_string_at(seconds: float) -> str:
    """Return ``timestamp_at(seconds)`` in the format used by CDC messages."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def order(id, arrived=0.0, final=100, original=30, created=0.0, **fields) -> dict:
    return {
        "id": id,
        "arrived_at": timestamp_at(arrived),
        "create_time": None if created is None else timestamp_at(created),
        "final_total_amount": money(final),
        "original_total_amount": money(original),
        **fields,
    }


def line(id, order_id=1, arrived=0.0, price=10, sku_num="1", **fields) -> dict:
    return {
        "id": id,
        "order_id": order_id,
        "arrived_at": timestamp_at(arrived),
        "order_price": money(price),
        "sku_num": sku_num,
        **fields,
    }


def make_launch_log(log_id, mid, event_time, received=None, **common) -> dict:
    body = {
        "common": {"mid": mid, **common},
        "start": {},
        "ts": round(timestamp_at(event_time).timestamp() * 1000),
    }
    return make_raw_log(
        log_id, json.dumps(body), event_time if received is None else received
    )


def make_raw_log(log_id, body, received=0.0) -> dict:
    return {"log_id": log_id, "received_at": timestamp_at(received), "body": body}


def make_cdc_message(seq, table, op, data, arrived=0.0, topic="maxwell") -> dict:
    commit_ts = int(timestamp_at(arrived - seq % 900).timestamp()) * (
        1000 if topic == "canal" else 1
    )
    body = json.dumps({"table": table, "type": op, "ts": commit_ts, "data": data})
    return make_raw_cdc_message(seq, body, arrived, topic)


def make_raw_cdc_message(seq, body, arrived=0.0, topic="maxwell") -> dict:
    return {
        "seq": seq,
        "topic": topic,
        "partition_no": seq % 3,
        "arrived_at": timestamp_at(arrived),
        "body": body,
    }


def append_input_rows(input_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Atomically append a Parquet file to an input table, so a running stream never sees a partial write."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_draft"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])),
        staging_path,
    )
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):04}.parquet")


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def delete_last_commit(job: Job) -> None:
    """Simulate a crash after each stage writes its last batch but before it commits to the checkpoint."""
    for stage in job.stages.values():
        batch_id = stage.progress.last_batch_id()
        if batch_id is not None:
            for filename in (str(batch_id), f".{batch_id}.crc"):
                Path(stage.progress.checkpoint.uri, "commits", filename).unlink(
                    missing_ok=True
                )
