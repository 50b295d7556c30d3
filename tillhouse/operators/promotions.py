"""Promotions and promotion-order links, extracted from inserts in the multi-row Canal CDC feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_if_negative, zero_if_null
from tillhouse.operators.changes import CANAL, get_first_inserts
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ACTIVITY_INFO, ACTIVITY_ORDER, conform_to_schema

PROMOTIONS_VIEW = "promotions"
LINKS_VIEW = "promotion_orders"


def get_promotions(db_changes: DataFrame) -> DataFrame:
    """Extract all promotions from the CDC feed."""
    return conform_to_schema(
        get_first_inserts(db_changes, CANAL, "activity_info", ACTIVITY_INFO),
        ACTIVITY_INFO,
    )


def get_promotion_links(db_changes: DataFrame) -> DataFrame:
    """Extract all promotion-order links from the CDC feed."""
    inserts = get_first_inserts(db_changes, CANAL, "activity_order", ACTIVITY_ORDER)
    return conform_to_schema(inserts, ACTIVITY_ORDER)


def create_views(db_changes: DataFrame) -> None:
    """Register promotions and their order links as temporary views."""
    get_promotions(db_changes).createOrReplaceTempView(PROMOTIONS_VIEW)
    get_promotion_links(db_changes).createOrReplaceTempView(LINKS_VIEW)


def enrich_promotion_links(order_links: DataFrame, promotions: DataFrame) -> DataFrame:
    """Enrich each link with its promotion's attributes, which are null for unknown promotions."""
    details = promotions.drop("create_time").withColumnRenamed("id", "activity_id")
    return lookup_join(order_links, details, "activity_id").select(
        F.col("id").alias("link_id"),
        "activity_id",
        "order_id",
        "create_time",
        *details.columns[1:]
    )


def compute_promotion_totals(
    promotions: DataFrame, order_links: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute order count, buyer count, amount and discount per promotion, ignoring duplicate links."""
    distinct_links = order_links.select("activity_id", "order_id").distinct()
    totals = (
        lookup_join(
            distinct_links,
            orders.withColumnRenamed("id", "order_id"),
            "order_id",
            "inner",
        )
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            F.sum(null_if_negative("final_total_amount")).alias("amount"),
            F.sum(null_if_negative("benefit_reduce_amount")).alias("discount"),
        )
    )
    return (
        promotions.select(F.col("id").alias("activity_id"), "activity_name")
        .join(totals, "activity_id", "left")
        .fillna(0, ["order_count", "buyer_count"])
        .withColumns({name: zero_if_null(name) for name in ("amount", "discount")})
    )
