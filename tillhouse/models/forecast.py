"""Forecast hourly order volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    HOUR_SECONDS,
    day_of,
    floor_time,
    hour_number,
    instant_literal,
)
from tillhouse.operators.orders import filter_dated

# The weighted median requires integer weights. The latest week gets this weight, and the minimum is 1.
_FULL_WEIGHT = 1_000_000


def forecast_hourly_orders(
    orders: DataFrame, start: date, days: int = 7, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual hourly order counts from ``start``, using all earlier orders as history.

    Each forecast is the weekday's typical volume times the hour's typical share of daily orders. The
    volume is a weighted median for that weekday, so outliers such as sale days do not distort it. A
    week's weight halves every ``half_life_weeks``. Days without orders count as 0, but weeks without
    any orders are excluded because the shop is assumed to have been closed.
    """
    calendar_columns = {
        "week_day": F.dayofweek(day_of("hour_start")),
        "hour": hour_number("hour_start"),
    }
    hourly = (
        filter_dated(orders)
        .groupBy(floor_time("create_time", HOUR_SECONDS).alias("hour_start"))
        .agg(F.count("*").alias("actual_orders"))
    )
    history_end = F.lit(start - timedelta(days=1))
    history = hourly.withColumns(
        {**calendar_columns, "dt": day_of("hour_start")}
    ).where(F.col("dt") <= history_end)
    history = history.withColumn(
        "weeks_ago", (F.datediff(history_end, "dt") / 7).cast("int")
    )
    weight = F.greatest(
        F.ceil(_FULL_WEIGHT * F.pow(0.5, F.col("weeks_ago") / half_life_weeks)),
        F.lit(1),
    )
    weighted_orders = F.sum(F.col("actual_orders") * weight.cast("double"))
    shares = history.groupBy("hour").agg(weighted_orders.alias("orders"))
    shares = shares.select(
        "hour", (F.col("orders") / history.agg(weighted_orders).scalar()).alias("share")
    )
    week_end = F.date_sub(history_end, F.col("weeks_ago") * 7)
    daily = (
        history.select("weeks_ago")
        .distinct()
        .select(
            "weeks_ago",
            F.explode(F.sequence(F.date_sub(week_end, 6), week_end)).alias("dt"),
        )
        .join(history, ["weeks_ago", "dt"], "left")
        .groupBy("weeks_ago", "dt")
        .agg(F.coalesce(F.sum("actual_orders"), F.lit(0)).alias("orders"))
        .where(F.col("dt") >= history.agg(F.min("dt")).scalar())
    )
    median = F.percentile("orders", 0.5, weight)
    volumes = daily.groupBy(F.dayofweek("dt").alias("week_day")).agg(
        median.alias("volume")
    )
    volume = F.coalesce("volume", daily.agg(median).scalar())

    hours = orders.sparkSession.range(24 * days, numPartitions=1)
    hour_start = F.timestamp_seconds(
        F.unix_seconds(instant_literal(start)) + F.col("id") * HOUR_SECONDS
    )
    return (
        hours.select(hour_start.alias("hour_start"))
        .withColumns(calendar_columns)
        .join(hourly, "hour_start", "left")
        .join(volumes, "week_day", "left")
        .join(shares, "hour", "left")
        .select(
            "hour_start",
            "actual_orders",
            (volume * F.col("share")).alias("forecast_orders"),
        )
        .fillna(0)
    )
