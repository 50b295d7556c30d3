"""Metrics for the live dashboard.

The inputs are the daily active-device index and sales. The warehouse tables are partitioned
by day, so the filters here prune each scan to the requested days.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.times import format_hour, hour_label_of
from tillhouse.operators.joins import union_all

DAU = "dau"
NEW_DEVICES = "new_mid"
ORDER_AMOUNT = "order_amount"
HOURLY_METRICS = (DAU, ORDER_AMOUNT)

# Display labels for the dashboard's KPIs.
CAPTIONS = {DAU: "新增日活", NEW_DEVICES: "新增设备", ORDER_AMOUNT: "新增交易额"}


def compute_daily_kpis(
    device_days: DataFrame, sales: DataFrame, day: date
) -> DataFrame:
    """Compute a day's active devices, new devices and revenue, each defaulting to 0."""
    device_counts = (
        device_days.where(F.col("dt") <= day)
        .groupBy("mid")
        .agg(F.min("dt").alias("first_day"), F.max("dt").alias("last_day"))
        .agg(
            F.count_if(F.col("last_day") == day).alias(DAU),
            F.count_if(F.col("first_day") == day).alias(NEW_DEVICES),
        )
    )
    revenue = sales.where(F.col("dt") == day).agg(
        total("final_detail_amount").alias(ORDER_AMOUNT)
    )
    kpis = [
        df.unpivot([], df.columns, "id", "value") for df in (device_counts, revenue)
    ]
    captions = F.map_from_arrays(F.lit(list(CAPTIONS)), F.lit(list(CAPTIONS.values())))
    return union_all(kpis).select(
        "id", captions[F.col("id")].alias("name"), zero_if_null("value").alias("value")
    )


def compare_hourly_metrics(
    device_days: DataFrame,
    sales: DataFrame,
    day: date,
    metrics: Sequence[str] = HOURLY_METRICS,
) -> DataFrame:
    """Compute metrics for each hour with data on ``day`` (``today``) and the previous day (``yesterday``)."""
    period = F.when(F.col("dt") == day, "today").otherwise("yesterday")
    return (
        _union_metric_rows(device_days, sales, metrics)
        .where(F.col("dt").between(day - timedelta(days=1), day))
        .groupBy("metric", period.alias("period"), "hr")
        .agg(total("value").alias("value"))
    )


def compute_day_metrics(
    device_days: DataFrame,
    sales: DataFrame,
    day: date,
    metrics: Sequence[str] = HOURLY_METRICS,
) -> DataFrame:
    """Compute metrics for each hour with data on ``day``, plus daily totals (null ``hr``) that default to 0."""
    metric_rows = _union_metric_rows(device_days, sales, metrics).where(
        F.col("dt") == day
    )
    rollup_rows = metric_rows.withColumn("hr", F.explode(F.array("hr", F.lit(None))))
    all_metrics = sales.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(metrics))).alias("metric")
    )
    return (
        union_all([rollup_rows, all_metrics])
        .groupBy("metric", "hr")
        .agg(total("value").alias("value"))
    )


def fill_missing_hours(
    comparison: DataFrame, metrics: Sequence[str] = HOURLY_METRICS
) -> DataFrame:
    """Pivot ``compare_hourly_metrics`` output for charting: one column per day, zero-filled to 24 hours."""
    all_hours = comparison.sparkSession.range(24, numPartitions=1).select(
        F.explode(F.lit(list(metrics))).alias("metric"),
        format_hour(F.col("id")).alias("hr"),
    )
    period_totals = [
        total(F.when(F.col("period") == period, F.col("value"))).alias(period)
        for period in ("today", "yesterday")
    ]
    return (
        union_all([comparison, all_hours]).groupBy("metric", "hr").agg(*period_totals)
    )


def _union_metric_rows(
    device_days: DataFrame, sales: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    if not metrics or not set(metrics) <= set(HOURLY_METRICS):
        raise ValueError(f"Expected metrics among {HOURLY_METRICS}, got {metrics!r}")
    sources = {
        DAU: device_days.select("dt", "hr", F.lit(1)),
        ORDER_AMOUNT: sales.select(
            "dt", hour_label_of("create_time"), "final_detail_amount"
        ),
    }
    selected = (name for name in sources if name in metrics)
    return union_all(
        sources[name].toDF("dt", "hr", "value").withColumn("metric", F.lit(name))
        for name in selected
    )
