"""Sessionization of device logs by inactivity gap, and the page funnel over those sessions (visits).

A time bucket as wide as the gap cannot contain a session boundary. Logs are therefore pre-aggregated
to one row per device and bucket, and only those rows are sorted. This limits skew: a device that sends
a third of all logs has a few dozen rows a day, like any other always-on device.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of

SESSION_GAP = timedelta(minutes=30)

# The pages of the purchase funnel, in step order.
FUNNEL = ("home", "search", "product", "cart", "checkout")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each device's sessions that are at most ``gap`` apart.

    ``sessions`` has the columns ``mid``, ``session_start``, ``session_end`` and ``log_count``.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("log_count").alias("log_count"),
    ]
    buckets = sessions.groupBy("mid", _time_bucket("session_start", gap)).agg(
        *agg_exprs
    )
    return (
        _with_visit_start(buckets, gap)
        .groupBy("mid", "visit")
        .agg(*agg_exprs)
        .drop("visit")
    )


def compute_page_funnel(
    logs: DataFrame, pages: Sequence[str] = FUNNEL, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count, per day and page, the visits and devices that viewed it and those that reached it in funnel order.

    ``logs`` must be valid logs with a ``page_id`` column. A visit is attributed to its start date. It reaches
    a page in funnel order if it viewed every page up to and including that one at strictly increasing times.
    """
    step = F.array_position(
        F.lit(list(pages)), F.when(~F.col("is_start"), F.col("page_id"))
    )
    page_bit = F.when(step > 0, F.pow(2, step - 1).cast("long")).otherwise(0)
    page_masks = logs.groupBy("mid", "event_time").agg(F.bit_or(page_bit).alias("seen"))
    buckets = page_masks.groupBy("mid", _time_bucket("event_time", gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.bit_or("seen").alias("seen"),
        F.sort_array(
            F.collect_list(F.when(F.col("seen") > 0, F.struct("event_time", "seen")))
        )["seen"].alias("views"),
    )

    def advance_funnel(completed_steps: Column) -> Column:
        return F.aggregate(
            "views", completed_steps, lambda acc, mask: acc + F.getbit(mask, acc)
        )

    # Transition table per bucket: maps the number of steps completed before it to the number completed after it.
    transitions = F.transform(F.lit(list(range(len(pages) + 1))), advance_funnel)
    sorted_transitions = F.sort_array(
        F.collect_list(F.struct("session_start", "outcomes"))
    )["outcomes"]
    visits = (
        _with_visit_start(
            buckets.withColumn("outcomes", transitions).drop("views"), gap
        )
        .groupBy("mid", "visit")
        .agg(
            F.bit_or("seen").alias("seen"),
            F.aggregate(sorted_transitions, F.lit(0), lambda acc, x: x[acc]).alias(
                "done"
            ),
        )
    )
    per_device = (
        visits.select("*", F.posexplode(F.lit(list(pages))).alias("place", "page_id"))
        .groupBy(
            day_of("visit").alias("dt"),
            (F.col("place") + 1).alias("step_no"),
            "page_id",
            "mid",
        )
        .agg(
            F.sum(F.getbit("seen", "place")).alias("saw"),
            F.count_if(F.col("done") > F.col("place")).alias("got"),
        )
    )
    return per_device.groupBy("dt", "step_no", "page_id").agg(
        F.sum("saw").alias("visits"),
        F.count_if(F.col("saw") > 0).alias("devices"),
        F.sum("got").alias("funnel_visits"),
        F.count_if(F.col("got") > 0).alias("funnel_devices"),
    )


def _time_bucket(timestamp_col: str, gap: timedelta) -> Column:
    return F.expr(
        f"unix_micros({timestamp_col}) div {gap // timedelta(microseconds=1)}"
    ).alias("period")


def _with_visit_start(buckets: DataFrame, gap: timedelta) -> DataFrame:
    """Add a ``visit`` column with the start time of the visit each row belongs to."""
    device_window = Window.partitionBy("mid").orderBy("session_start")
    previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(previous_end)
    visit_start = F.when(
        idle_micros.isNull() | (idle_micros > gap // timedelta(microseconds=1)),
        F.col("session_start"),
    )
    return buckets.withColumn("visit", visit_start).withColumn(
        "visit", F.max("visit").over(device_window)
    )
