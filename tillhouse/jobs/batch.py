"""Batch jobs that build tables from the shop's historical data. All are idempotent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.people import UserLabels
from tillhouse.operators import (
    calendar,
    changes,
    devices,
    logs,
    messages,
    orders,
    sketches,
)
from tillhouse.operators.allocation import with_rejection_reason
from tillhouse.operators.brands import brand_stats
from tillhouse.operators.dimensions import (
    ALL_DIMENSIONS,
    Dimensions,
    derive_products_from_skus,
)
from tillhouse.operators.history import build_version_history
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.waiting import TEN_MINUTE_JOIN_WINDOW, Wait
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.inputs import ShopInputs
from tillhouse.sources.tables import INITIAL_LOAD_BATCH_ID, Table
from tillhouse.streaming.orders import ORDER_TOPIC, load_user_status
from tillhouse.streaming.pairing import WIDE_TOPIC, to_wide_messages
from tillhouse.warehouse import Warehouse

ORDER_EXPORT = "order_export"

_ALLOCATION_INPUT_COLUMNS = (
    "order_detail_id",
    "order_id",
    "sku_id",
    "sku_price",
    "sku_num",
    "line_arrived_at",
    "header_arrived_at",
    "create_time",
    "dt",
    "final_total_amount",
    "original_total_amount",
)


def rebuild_dau_index(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Rebuild the DAU index for the dates in the logs, using each device's first launch per day."""
    warehouse.dau_index.replace(
        devices.get_first_daily_launches(logs.get_launches(inputs.table("app_log")))
    )


def sketch_devices(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Write a cardinality sketch of active devices for each date in the logs."""
    launches_df = logs.get_launches(inputs.table("app_log"))
    warehouse.device_sketches.replace(sketches.build_daily_device_sketches(launches_df))


def rebuild_calendar(
    inputs: ShopInputs, warehouse: Warehouse, years: Sequence[int] = ()
) -> None:
    """Rebuild the calendar and its holidays for the given years, leaving other years unchanged.

    ``years`` defaults to every year referenced by an order or a holiday range.
    """
    if years:
        years_df = inputs.spark.range(1).select(
            F.explode(F.lit(sorted(set(years)))).alias("year")
        )
    else:
        years_df = calendar.get_years_in_use(
            OrderHistory(inputs).orders(), inputs.table("holiday_year")
        )
    days_df = calendar.with_calendar_columns(calendar.explode_years_to_days(years_df))
    warehouse.calendar.replace(
        calendar.tag_holidays(days_df, inputs.table("holiday_year"))
    )


def rebuild_products(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Rebuild the product table derived from the SKUs."""
    warehouse.derived_products.replace(
        derive_products_from_skus(inputs.table("sku_info"))
    )


def rebuild_user_history(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Rebuild the SCD Type 2 history of each user's level, birthday and gender."""
    _rebuild_history(inputs, "user_info", warehouse.user_history)


def rebuild_sku_history(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Rebuild the SCD Type 2 history of each SKU's list price, brand and category."""
    _rebuild_history(inputs, "sku_info", warehouse.sku_history)


def rebuild_first_orders(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Flag each user's first order across the full history, and record which users have ordered."""
    dated_orders_df = orders.filter_dated(OrderHistory(inputs).orders())
    warehouse.first_order_flags.replace(
        orders.flag_first_orders(dated_orders_df, orders.creation_order())
    )
    warehouse.user_status.replace(
        orders.build_buyer_status(warehouse.first_order_flags.read())
    )


def rebuild_status_log(
    inputs: ShopInputs, warehouse: Warehouse, day: date | None = None
) -> None:
    """Rebuild the order status log for one date partition or for all dates."""
    status_log_df = orders.build_status_log(OrderHistory(inputs).orders())
    if day:
        warehouse.order_status_log.replace_partition(
            day, status_log_df.where(F.col("dt") == day)
        )
    else:
        warehouse.order_status_log.replace(status_log_df)


def rebuild_payments(inputs: ShopInputs, warehouse: Warehouse, day: date) -> None:
    """Rebuild one date partition of payments from the paid orders created or updated that day."""
    payments_df = orders.payments(
        OrderHistory(inputs).where(orders.is_paid_on(day)).orders()
    )
    warehouse.payments.replace_partition(day, payments_df)


def allocate_payments(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Rebuild the allocated lines from the full history, and quarantine lines that cannot be allocated."""
    history = OrderHistory(inputs)
    with cached(history.pairs("left").select(*_ALLOCATION_INPUT_COLUMNS)) as joined_df:
        _write_sales_and_rejects(
            history.sales(joined_df), joined_df, warehouse.allocated_lines, warehouse
        )


def replay_live_allocation(
    inputs: ShopInputs, warehouse: Warehouse, wait: Wait = TEN_MINUTE_JOIN_WINDOW
) -> None:
    """Rebuild the allocated lines to match the output of a streaming join with the given join window."""
    warehouse.allocated_lines.replace(OrderHistory(inputs).sales_as_streamed(wait))


def rebuild_order_wide(
    inputs: ShopInputs, warehouse: Warehouse, labels: UserLabels
) -> None:
    """Rebuild the wide table from the full history, and quarantine lines that cannot be allocated.

    Unlike the streaming join, this matches rows regardless of the gap between their arrival
    times, and identifies each user's true first order.
    """
    inputs.check(
        "order_info",
        "order_detail",
        *(dimension.source for dimension in ALL_DIMENSIONS)
    )
    dimensions = Dimensions.exported(inputs)

    def enrich_orders(headers_df: DataFrame) -> DataFrame:
        projected_df = headers_df.select(*schemas.ORDER.names, "arrived_at")
        flagged_df = orders.flag_first_orders(projected_df, orders.creation_order())
        return dimensions.with_user(dimensions.with_province(flagged_df), labels)

    history = OrderHistory(inputs).with_orders(enrich_orders)
    with cached(history.pairs("left")) as joined_df:
        wide_df = dimensions.with_product(history.sales(joined_df))
        _write_sales_and_rejects(wide_df, joined_df, warehouse.order_wide, warehouse)


def load_brand_stats(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Backfill the brand table with historical revenue per 5-second window, as a one-time load."""
    sales_df = Dimensions.exported(inputs).with_brand(OrderHistory(inputs).sales())
    warehouse.brand_stats.append(brand_stats(sales_df), INITIAL_LOAD_BATCH_ID)


def load_order_history(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Bootstrap user status with existing buyers before the streaming jobs first run."""
    load_user_status(inputs.table("order_info"), warehouse)


def publish_sales(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Publish all historical sales with their brands once, to bootstrap the brand jobs."""
    sales_df = Dimensions.exported(inputs).with_brand(OrderHistory(inputs).sales())
    warehouse.topics(WIDE_TOPIC).publish(
        to_wide_messages(sales_df, schemas.BRAND_SALE), INITIAL_LOAD_BATCH_ID
    )


def publish_orders(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Publish each exported order once, as a JSON message keyed by order id."""
    schema = schemas.drop_fields(schemas.ORDER_INFO, "arrived_at")
    encoded_df = messages.encode(
        OrderHistory(inputs).orders(), schema, ORDER_TOPIC, messages.SECOND_TIME_FORMAT
    )
    warehouse.topics(ORDER_EXPORT).publish(encoded_df, INITIAL_LOAD_BATCH_ID)


def decode_orders(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Decode order messages from the Maxwell CDC feed, and quarantine invalid ones."""
    cdc_df = changes.deduplicate_messages(
        changes.filter_feed(inputs.table("db_changes"), changes.MAXWELL)
    )
    decoded_df = changes.decode_and_validate(
        cdc_df, "order_info", schemas.ORDER, "create_time"
    )
    with cached(decoded_df):
        warehouse.order_changes.replace(decoded_df.where(F.col("reason").isNull()))
        warehouse.batch_rejects("order_changes").replace(
            messages.to_rejects(decoded_df, "seq")
        )


def mirror_orders(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Merge Maxwell CDC inserts, updates and deletes into a replica of the order table.

    Deletes are stored as tombstones with their ``seq``, so replaying older changes cannot undo them.
    """
    mirror = warehouse.order_mirror
    null_cdc_columns = {"last_seq": F.lit(None), "op": F.lit(None)}
    mirror.append(
        OrderHistory(inputs).orders().withColumns(null_cdc_columns),
        INITIAL_LOAD_BATCH_ID,
    )
    cdc_df = changes.get_changed_rows(
        inputs.table("db_changes"), changes.MAXWELL, "order_info"
    )
    updates_df = changes.parse_keyed_rows(
        cdc_df.where(F.col("op").isin(*changes.ROW_OPS)), "order_info", schemas.ORDER
    )
    mirror.upsert(
        updates_df.withColumnRenamed("seq", "last_seq"), mirror.next_batch_id()
    )


def index_documents(inputs: ShopInputs, warehouse: Warehouse) -> None:
    """Upsert search documents into the document table, keeping the latest version of each id."""
    warehouse.documents.upsert(
        inputs.table("search_docs"), warehouse.documents.next_batch_id()
    )


def _rebuild_history(inputs: ShopInputs, source: str, history_table: Table) -> None:
    tracked_columns = [
        name
        for name in schemas.INPUT_TABLES[source].names[1:]
        if name in history_table.schema.names
    ]
    schema = schemas.select_fields(schemas.INPUT_TABLES[source], "id", *tracked_columns)
    cdc_df = changes.get_changed_rows(
        inputs.table("db_changes"), changes.MAXWELL, source
    )
    with cached(
        changes.deduplicate_messages(changes.parse_keyed_rows(cdc_df, source, schema))
    ) as updates_df:
        history_table.replace(
            build_version_history(inputs.table(source), updates_df, tracked_columns)
        )


def _write_sales_and_rejects(
    sales_df: DataFrame, joined_df: DataFrame, table: Table, warehouse: Warehouse
) -> None:
    rejects_df = messages.to_rejects(
        with_rejection_reason(joined_df), "order_detail_id", "line_arrived_at"
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(sales_df),
        lambda: warehouse.batch_rejects(table.folder.name).replace(rejects_df),
    )
