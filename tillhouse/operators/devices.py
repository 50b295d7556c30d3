"""Active, new and returning devices. A device is active on any day it launches the app."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_if_negative, total
from tillhouse.functions.times import day_of, hour_label_of, utc_offset_seconds
from tillhouse.operators.keyed import first_per_key
from tillhouse.operators.logs import to_device_days
from tillhouse.operators.orders import filter_dated

_LAUNCH_ORDER = ("ts", "log_id")


def get_first_daily_launches(launches: DataFrame) -> DataFrame:
    """Build the daily active-device index from each device's earliest launch per day."""
    return to_device_days(first_per_key(launches, ["dt", "mid"], _LAUNCH_ORDER))


def get_active_device_days(launches: DataFrame) -> DataFrame:
    """Compute only ``dt``, ``mid`` and ``hr`` of ``get_first_daily_launches``, avoiding a sort."""
    return launches.groupBy("dt", "mid").agg(
        hour_label_of(F.min("event_time")).alias("hr")
    )


def count_daily_active_devices(
    launches: DataFrame, utc_offsets: Sequence[str] = ("+00:00",)
) -> DataFrame:
    """Return exact daily active device counts, using the local date at each UTC offset."""
    local_dates = [
        day_of("event_time", utc_offset_seconds(offset)) for offset in utc_offsets
    ]
    date_by_offset = F.map_from_arrays(F.lit(list(utc_offsets)), F.array(*local_dates))
    return (
        launches.select("mid", F.explode(date_by_offset).alias("utc_offset", "dt"))
        .groupBy("utc_offset", "dt")
        .agg(F.count_distinct("mid").alias("dau"))
    )


def count_hourly_active_devices(device_days: DataFrame) -> DataFrame:
    """Count active devices by hour of first launch, so hourly counts sum to the daily total."""
    return device_days.groupBy("dt", "hr").agg(F.count("*").alias("dau"))


def with_cohort(device_days: DataFrame) -> DataFrame:
    """Add ``cohort_day``, the device's first active day, and ``is_new``.

    A device has at most one row per day, which bounds the window size regardless of log volume.
    """
    first_day = F.min("dt").over(Window.partitionBy("mid"))
    return device_days.withColumn("cohort_day", first_day).withColumn(
        "is_new", F.col("dt") == F.col("cohort_day")
    )


def count_new_devices(device_days: DataFrame) -> DataFrame:
    """Count new and cumulative devices for each day with activity.

    The running total covers one row per day, so its unpartitioned window stays small.
    """
    daily_counts = (
        with_cohort(device_days)
        .groupBy("dt")
        .agg(F.count_if("is_new").alias("new_mid"))
    )
    return daily_counts.withColumn(
        "total_mid", F.sum("new_mid").over(Window.orderBy("dt"))
    )


def count_devices_by_facet(
    device_days: DataFrame, facets: Sequence[str] = ("ar", "ch", "vc")
) -> DataFrame:
    """Count daily active and new devices, broken down by each column in ``facets``."""
    return (
        with_cohort(device_days)
        .unpivot(["dt", "is_new"], list(facets), "facet", "name")
        .groupBy("dt", "facet", "name")
        .agg(F.count("*").alias("dau"), F.count_if("is_new").alias("new_mid"))
    )


def compute_retention(device_days: DataFrame) -> DataFrame:
    """Compute the retained device count and retention rate per daily cohort and day offset."""
    retained_counts = (
        with_cohort(device_days)
        .groupBy("cohort_day", F.datediff("dt", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("retained"))
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_day"))
    return retained_counts.select(
        "cohort_day",
        "day_offset",
        cohort_size.alias("cohort_size"),
        "retained",
        (F.col("retained") / cohort_size).alias("rate"),
    )


def compute_conversion(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute active signed-in users, buyers, order amount and conversion rate per day and channel.

    A user is attributed to the channel of their first launch of the day.
    """
    signed_in = launches.where(F.col("uid").rlike(r"\A[0-9]{1,18}\z"))
    user_launches = signed_in.withColumn("user_id", F.col("uid").try_cast("long"))
    active_users = first_per_key(user_launches, ["dt", "user_id"], _LAUNCH_ORDER)
    daily_spend = (
        filter_dated(orders)
        .groupBy(day_of("create_time").alias("dt"), "user_id")
        .agg(total(null_if_negative("final_total_amount")).alias("spent"))
    )
    return (
        active_users.join(daily_spend, ["dt", "user_id"], "left")
        .groupBy("dt", "ch")
        .agg(
            F.count("*").alias("active_users"),
            F.count("spent").alias("buyers"),
            total("spent").alias("amount"),
        )
        .withColumn("rate", F.col("buyers") / F.col("active_users"))
    )
