"""Catalog of the tables, topics and models that the jobs write."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators import brands, lifecycle
from tillhouse.operators.dimensions import (
    ALL_DIMENSIONS,
    SKU,
    USER,
    Dimension,
    Dimensions,
)
from tillhouse.operators.keyed import latest_per_key, net_rows
from tillhouse.operators.search import current_documents
from tillhouse.schemas import BOOLEAN, LONG, STRING, build_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.kafka import Kafka, KafkaTopics
from tillhouse.sources.tables import BatchLog, KeyedTable, MergeFunction, Table
from tillhouse.sources.topics import FileTopics, Topics

_REBUILD_PREFIX = "rebuild_"


class Warehouse:
    """The tables and topics under one root path. Each is created on first write.

    If ``kafka`` is set, the topics between jobs use Kafka instead of files.
    """

    def __init__(
        self, spark: SparkSession, path: str, kafka: Kafka | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.kafka = kafka
        ods, dim, dwd, dws, ads = (
            self.root / layer for layer in ("ods", "dim", "dwd", "dws", "ads")
        )

        # ODS: raw data as ingested.
        self.log_archive = Table(
            ods / "log_archive", schemas.ARCHIVED_LOG, "archive_day"
        )
        self.changes = Table(ods / "changes", schemas.ARCHIVED_CHANGE, "dt")
        self.read_marks = KeyedTable(
            ods / "read_marks",
            schemas.CONSUMER_WATERMARK,
            merge=_merge_latest("log", "consumer", version="read_before"),
        )
        self.order_changes = Table(ods / "order_changes", schemas.ORDER_CHANGE)
        self.order_mirror = KeyedTable(
            ods / "order_mirror",
            build_schema(schemas.ORDER, last_seq=LONG, op=STRING),
            merge=_merge_latest("id", version="last_seq"),
            sort_by="id",
            looks_back=False,
        )
        self.documents = KeyedTable(
            ods / "documents",
            schemas.SEARCH_DOCS,
            merge=current_documents,
            sort_by="id",
            looks_back=False,
        )

        # DIM: dimensions other than the six that ``dimension`` returns.
        self.calendar = Table(dim / "calendar", schemas.CALENDAR, "year")
        self.derived_products = Table(dim / "derived_products", schemas.DERIVED_PRODUCT)
        self.user_history = Table(dim / "user_history", schemas.USER_VERSION)
        self.sku_history = Table(dim / "sku_history", schemas.SKU_VERSION)

        # DWD: cleaned fact tables.
        self.dau_index = Table(dwd / "dau_index", schemas.DEVICE_DAY, "dt")
        self.device_sessions = KeyedTable(
            dwd / "device_sessions",
            build_schema(schemas.DEVICE_SESSION, weight=LONG),
            merge=net_rows,
            sort_by="session_end",
        )
        self.order_index = Table(
            dwd / "order_index", schemas.ENRICHED_ORDER, "create_date"
        )
        self.flagged_orders = Table(dwd / "flagged_orders", schemas.FLAGGED_ORDER)
        self.first_order_flags = Table(
            dwd / "first_order_flags", schemas.FIRST_ORDER_FLAG
        )
        self.user_status = Table(dwd / "user_status", schemas.USER_STATUS)
        self.live_user_status = KeyedTable(
            dwd / "live_user_status",
            build_schema(schemas.USER_STATUS, in_history=BOOLEAN),
            merge=_merge_latest("user_id", version="in_history"),
            sort_by="user_id",
        )
        self.order_lifecycle = KeyedTable(
            dwd / "order_lifecycle",
            build_schema(schemas.ORDER_LIFECYCLE, seq=LONG),
            merge=lifecycle.combine,
            sort_by="order_id",
            looks_back=False,
        )
        self.order_status_log = Table(
            dwd / "order_status_log", schemas.ORDER_STATUS_LOG, "dt"
        )
        self.payments = Table(dwd / "payments", schemas.PAYMENT, "dt")

        # DWS: order lines joined with their headers.
        self.order_wide = Table(dws / "order_wide", schemas.ORDER_WIDE, "dt")
        self.joined_lines = Table(dws / "joined_lines", schemas.JOINED_LINE, "dt")
        self.allocated_lines = Table(
            dws / "allocated_lines", schemas.ALLOCATED_LINE, "dt"
        )
        self.unmatched_rows = Table(
            dws / "unmatched_rows", schemas.UNMATCHED_ROW, "side"
        )

        # ADS: serving tables for dashboards.
        self.brand_stats = BatchLog(ads / "brand_stats", schemas.BRAND_STAT, "dt")
        self.brand_hours = KeyedTable(
            ads / "brand_hours",
            schemas.BRAND_HOUR,
            merge=lambda rows: brands.aggregate_brand_stats(rows, "hour_start"),
            sort_by="hour_start",
            looks_back=False,
        )
        self.brand_leaders = KeyedTable(
            ads / "brand_leaders", schemas.BRAND_RANKING, merge=_get_latest_leaderboard
        )
        self.running_revenue = KeyedTable(
            ads / "running_revenue",
            schemas.RUNNING_REVENUE,
            merge=_merge_latest("dt", "slot_start", version="orders_so_far"),
            sort_by="dt",
            looks_back=False,
        )
        self.day_revenue = KeyedTable(
            ads / "day_revenue",
            schemas.RUNNING_REVENUE,
            merge=_merge_latest("dt", version="orders_so_far"),
        )
        self.hourly_devices = KeyedTable(
            ads / "hourly_devices",
            schemas.HOURLY_DEVICES,
            merge=_merge_sum("dt", "hr", count="dau"),
        )
        self.device_sketches = Table(
            ads / "device_sketches", schemas.DEVICE_SKETCH, "dt"
        )
        self.line_flow = Table(ads / "line_flow", schemas.LINE_THROUGHPUT)
        self.sku_traffic = KeyedTable(
            ads / "sku_traffic",
            schemas.SKU_TRAFFIC,
            merge=_merge_latest("arrival_day", version="day_rows"),
        )
        self.payment_alerts = Table(ads / "payment_alerts", schemas.PAYMENT_ALERT)

    @property
    def topics_may_repeat(self) -> bool:
        """Whether consumers may receive duplicate messages, as on Kafka after a replay."""
        return self.kafka is not None

    def topics(self, producer: str) -> Topics:
        """Return the topics that a job publishes to."""
        if self.kafka:
            return KafkaTopics(self.spark, self.kafka)
        return FileTopics(self.root / "topics" / producer)

    def quarantine(self, job_name: str) -> Table:
        """Return the table of rows rejected by a streaming stage, partitioned by reason."""
        return Table(
            self.root / "quarantine" / job_name, schemas.REJECTED_ROW, "reason"
        )

    def batch_rejects(self, table_name: str) -> Table:
        """Return the table of rows rejected by the latest rebuild of ``table_name``."""
        return Table(
            self.root / "quarantine" / f"{_REBUILD_PREFIX}{table_name}",
            schemas.REJECTED_ROW,
        )

    def late_logs(self, job_name: str) -> KeyedTable:
        """Return the table of daily counts of logs that a job dropped as late."""
        merge = _merge_sum("received_day", count="log_count")
        return KeyedTable(
            self.root / "late_logs" / job_name, schemas.LATE_LOGS, merge=merge
        )

    def inbox(self, consumer: str) -> Table:
        """Return the table of CDC messages received by the named consumer."""
        return Table(
            self.root / "inbox" / consumer,
            schemas.drop_fields(schemas.DB_CHANGES, "topic"),
        )

    def dimension(self, dimension: Dimension) -> KeyedTable:
        """Return a live dimension table. ``seq`` identifies the change that wrote a row; it is null for snapshot rows."""
        return KeyedTable(
            self.root / "dim" / dimension.name,
            build_schema(dimension.schema, seq=LONG),
            merge=_merge_latest("id", version="seq"),
            sort_by="id",
            looks_back=dimension == SKU,
        )

    def dimensions(self) -> Dimensions:
        """Return lookups backed by the live dimension tables."""
        return Dimensions(
            lambda dimension: self.dimension(dimension).current().drop("seq")
        )

    def tables(self) -> list[Table | BatchLog]:
        """List the existing tables in all layers, plus the inbox, streaming quarantine and late-log tables."""
        quarantine_names = (
            job_name
            for job_name in (self.root / "quarantine").names()
            if not job_name.startswith(_REBUILD_PREFIX)
        )
        candidates = [
            *vars(self).values(),
            *map(self.dimension, ALL_DIMENSIONS),
            *map(self.quarantine, quarantine_names),
            *map(self.late_logs, (self.root / "late_logs").names()),
            *map(self.inbox, (self.root / "inbox").names()),
        ]
        return [
            table
            for table in candidates
            if isinstance(table, Table | BatchLog) and table.folder.exists()
        ]

    def erasable_tables(self) -> list[Table | KeyedTable]:
        """List the tables that support user data erasure."""
        return [self.dimension(USER), self.log_archive, self.dau_index, self.order_wide]

    def sales(self) -> DataFrame:
        """Read order lines with their amounts from ``order_wide`` if it exists, otherwise from ``allocated_lines``."""
        return (
            self.order_wide if self.order_wide.folder.exists() else self.allocated_lines
        ).read()

    def model_versions(self, model_name: str) -> Folder:
        """Return the folder where a trained model's versions are saved by version number."""
        return self.root / "models" / model_name


def _merge_latest(*keys: str, version: str) -> MergeFunction:
    return lambda rows: latest_per_key(rows, keys, version)


def _merge_sum(*keys: str, count: str) -> MergeFunction:
    return (
        lambda rows: rows.groupBy(*keys)
        .agg(F.sum(count).alias(count))
        .where(F.col(count) != 0)
    )


def _get_latest_leaderboard(rows: DataFrame) -> DataFrame:
    """Return only the latest version of each hour's leaderboard, so brands no longer ranked are dropped."""
    latest_version = F.max("version").over(Window.partitionBy("hour_start"))
    return rows.withColumn("newest", latest_version).where("version = newest")
