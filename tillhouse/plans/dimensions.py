"""Dimension queries: current rows, version history and lookup misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.jobs import batch, live
from tillhouse.operators.audits import count_lookup_misses
from tillhouse.operators.changes import (
    MAXWELL,
    get_changed_rows,
    get_first_inserts,
    parse_keyed_rows,
)
from tillhouse.operators.dimensions import (
    CATEGORY,
    PROVINCE,
    SKU,
    SPU,
    TRADEMARK,
    USER,
    Dimension,
    Dimensions,
)
from tillhouse.operators.history import with_sku_as_of
from tillhouse.operators.joins import union_all
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.inputs import ShopInputs


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province dimension with all CDC changes applied."""
    return _run_dimension_updates(spark, data_dir, PROVINCE).read(PROVINCE)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension with all CDC changes applied, plus age group and gender label."""
    return _run_dimension_updates(spark, data_dir, USER).users(settings.USER_LABELS)


def dim_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand dimension with all CDC changes applied."""
    return _run_dimension_updates(spark, data_dir, TRADEMARK).read(TRADEMARK)


def dim_category3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf category dimension with all CDC changes applied."""
    return _run_dimension_updates(spark, data_dir, CATEGORY).read(CATEGORY)


def dim_spu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product (SPU) dimension with all CDC changes applied."""
    return _run_dimension_updates(spark, data_dir, SPU).read(SPU)


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU dimension with all CDC changes applied, plus the latest category, product and brand names."""
    return _run_dimension_updates(spark, data_dir, SKU, CATEGORY, SPU, TRADEMARK).skus()


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension, including holidays."""
    return run_batch(
        spark, data_dir, batch.rebuild_calendar, settings.CALENDAR_YEARS
    ).calendar.read()


def calendar_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension for every year referenced by the orders or the holiday ranges."""
    return run_batch(spark, data_dir, batch.rebuild_calendar).calendar.read()


def spu_from_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive products (SPUs) from their SKUs."""
    return run_batch(spark, data_dir, batch.rebuild_products).derived_products.read()


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's level, birthday and gender, with validity intervals."""
    return run_batch(spark, data_dir, batch.rebuild_user_history).user_history.read()


def dim_sku_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each SKU's list price, brand and category, with validity intervals."""
    return run_batch(spark, data_dir, batch.rebuild_sku_history).sku_history.read()


def detail_sku_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order line to its SKU's list price, brand and category as of the line's insert."""
    inputs = ShopInputs(spark, data_dir)
    feed = inputs.table("db_changes")
    sku_columns = ["price", "tm_id", "category3_id"]
    line_inserts = get_first_inserts(feed, MAXWELL, "order_detail", schemas.LINE)
    sku_updates = parse_keyed_rows(
        get_changed_rows(feed, MAXWELL, SKU.source), SKU.source, SKU.source_schema
    )
    lines, sku_versions = run_concurrently(
        spark,
        lambda: materialize(
            line_inserts.select("id", "sku_id", "order_price", "seq"), "lines"
        ),
        lambda: materialize(
            sku_updates.select("id", "seq", *sku_columns), "sku-changes"
        ),
    )
    return with_sku_as_of(
        lines, SKU.exported(inputs), sku_versions, "seq", sku_columns
    ).selectExpr(
        "id AS order_detail_id",
        "sku_id",
        "order_price",
        "sku_seq",
        "price AS list_price",
        "tm_id",
        "category3_id",
    )


def dimension_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unmatched join keys for each of the six dimension lookups."""
    inputs = ShopInputs(spark, data_dir)
    history = OrderHistory(inputs)
    skus = SKU.exported(inputs)
    lookups = {
        "order_province": (history.orders(), "province_id", PROVINCE),
        "order_user": (history.orders(), "user_id", USER),
        "detail_sku": (history.lines(), "sku_id", SKU),
        "sku_trademark": (skus, "tm_id", TRADEMARK),
        "sku_category": (skus, "category3_id", CATEGORY),
        "sku_spu": (skus, "spu_id", SPU),
    }
    return union_all(
        count_lookup_misses(df, join_key, dimension.exported(inputs)).select(
            F.lit(name).alias("lookup"), "*"
        )
        for name, (df, join_key, dimension) in lookups.items()
    )


def _run_dimension_updates(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> Dimensions:
    return run_stream(spark, data_dir, live.dimension_updates, dimensions).dimensions()
