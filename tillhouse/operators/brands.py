"""Revenue and repurchase metrics by brand. Sales with an unknown brand are grouped under a null id."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import (
    HOUR_SECONDS,
    day_of,
    floor_time,
    instant_literal,
    slot_start,
)
from tillhouse.operators.keyed import top_per_key, top_rows


def brand_stats(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and line count per brand in 5-second windows of order creation time."""
    return (
        sales.groupBy(
            slot_start("create_time").alias("stat_time"),
            F.col("tm_id").alias("trademark_id"),
        )
        .agg(
            F.max("tm_name").alias("trademark_name"),
            total("final_detail_amount").alias("amount"),
            F.count("*").alias("line_count"),
        )
        .withColumns(
            {"window_count": F.lit(None).cast("long"), "dt": day_of("stat_time")}
        )
    )


def aggregate_brand_stats(stats: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum brand statistics by ``keys`` and brand."""
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("line_count", "window_count")
        if name in stats.columns
    ]
    return stats.groupBy(*keys, "trademark_id").agg(
        F.max("trademark_name").alias("trademark_name"),
        total("amount").alias("amount"),
        *count_aggs
    )


def roll_up_to_hours(stats: DataFrame, cutoff_date: date | None = None) -> DataFrame:
    """Roll windows up to hourly rows, for all days or only those before ``cutoff_date``.

    ``window_count`` is the number of windows in a rolled-up row, and is null for a row that has
    not been rolled up. The operation is idempotent.
    """
    windows = aggregate_brand_stats(
        stats, "dt", "stat_time", F.col("window_count").isNull().alias("is_window")
    )
    should_roll_up = F.col("dt") < F.lit(cutoff_date) if cutoff_date else F.lit(True)
    bucket_start = F.when(
        should_roll_up, floor_time("stat_time", HOUR_SECONDS)
    ).otherwise(F.col("stat_time"))
    with_counts = windows.withColumn(
        "window_count", F.coalesce("window_count", F.when(should_roll_up, 1))
    )
    return aggregate_brand_stats(with_counts, "dt", bucket_start.alias("stat_time"))


def top_brands(
    stats: DataFrame, start: datetime, end: datetime, limit: int
) -> DataFrame:
    """Return the top brands by revenue for the windows from ``start`` to ``end``, inclusive."""
    start_ts = instant_literal(start)
    end_ts = instant_literal(end)
    date_filter = F.col("dt").between(day_of(start_ts), day_of(end_ts))
    totals = aggregate_brand_stats(
        stats.where(date_filter & F.col("stat_time").between(start_ts, end_ts))
    )
    return top_rows(
        totals.select("trademark_id", "trademark_name", "amount"),
        _revenue_sort_order(),
        limit,
    )


def top_brands_per_period(
    totals: DataFrame, period_column: str, limit: int
) -> DataFrame:
    """Return the top brands by revenue in each period, given one total per brand and period."""
    return top_per_key(totals, [period_column], _revenue_sort_order(), limit)


def compute_repurchase_stats(purchases: DataFrame) -> DataFrame:
    """Compute each brand's buyers, repeat buyers (more than one order) and repurchase rate."""
    buyers = (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy(F.col("tm_id").alias("trademark_id"), "user_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("came_back"))
    )
    return (
        buyers.groupBy("trademark_id")
        .agg(
            F.count("*").alias("buyers"), F.count_if("came_back").alias("repeat_buyers")
        )
        .withColumn("rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc("amount"), F.asc_nulls_last("trademark_id")]
