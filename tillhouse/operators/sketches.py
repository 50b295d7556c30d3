"""Approximate reports built on mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.operators.keyed import top_per_key

# 2^14 HyperLogLog registers take 16 KB at most and have a standard error of 0.8%.
_HLL_BITS = 14
# The rank error of percentile_approx is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_device_sketches(launches: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active devices per day."""
    return launches.groupBy("dt").agg(
        F.hll_sketch_agg("mid", _HLL_BITS).alias("sketch")
    )


def estimate_rolling_devices(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct devices over rolling windows ending on each day that has a sketch."""
    age = F.col("age")
    exploded_df = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = [
        _estimate_distinct_count(F.when(age < days, F.col("sketch"))).alias(
            f"devices_{days}d"
        )
        for days in window_days
    ]
    return (
        exploded_df.groupBy(F.date_add("dt", age).alias("dt"))
        .agg(F.min(age).alias("age"), *estimates)
        .where(age == 0)
        .drop("age")
    )


def estimate_brand_buyers(purchases: DataFrame) -> DataFrame:
    """Count lines and estimate distinct buyers per brand, both daily and overall (null ``dt``)."""
    daily_sketches = (
        purchases.dropna(subset=["user_id", "dt", "tm_id"])
        .groupBy(F.col("tm_id").alias("trademark_id"), "dt")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["trademark_id", "dt"], ["trademark_id"]], "trademark_id", "dt"
    ).agg(
        F.sum("lines").alias("line_count"),
        _estimate_distinct_count(F.col("sketch")).alias("buyers"),
    )


def estimate_arrival_gap_quantiles(
    pairs: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate daily quantiles of the arrival gap between order lines and their headers, in milliseconds."""
    gap_micros = F.abs(
        F.unix_micros("line_arrived_at") - F.unix_micros("header_arrived_at")
    )
    gap_millis = F.call_function("div", gap_micros, F.lit(1000))
    probabilities = [permille / 1000 for permille in permilles]
    daily_stats = pairs.groupBy(day_of("header_arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("pair_count"),
        F.percentile_approx(gap_millis, probabilities, _QUANTILE_ACCURACY).alias(
            "gaps"
        ),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(permilles)), "gaps"))
    return daily_stats.select("*", quantiles.alias("permille", "gap_ms")).select(
        "arrival_day", "permille", "pair_count", "gap_ms"
    )


def update_sku_summaries(
    summaries: DataFrame, lines: DataFrame, max_counters: int
) -> DataFrame:
    """Merge ``lines`` into the Misra-Gries ``summaries``, returning only the affected days.

    Exact counts from the new lines are added to the existing counters. If more than ``max_counters``
    SKUs remain, all are decremented by the count at rank ``max_counters + 1``. After any number of
    merges, a counter undercounts by at most ``day_rows / (max_counters + 1)`` (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    day_col = "arrival_day"
    new_counts = (
        lines.where(F.col("sku_id").isNotNull())
        .groupBy(day_of("arrived_at").alias(day_col), "sku_id")
        .agg(F.count("*").alias("sku_rows"))
    )
    new_totals = new_counts.groupBy(day_col).agg(F.sum("sku_rows").alias("day_rows"))
    existing_summaries = summaries.join(new_totals, day_col, "left_semi")
    totals = new_totals.unionByName(existing_summaries.select(day_col, "day_rows"))
    merged_counts = (
        new_counts.unionByName(existing_summaries.select(day_col, F.inline("counters")))
        .groupBy(day_col, "sku_id")
        .agg(F.sum("sku_rows").alias("sku_rows"))
    )
    top_counters = (
        top_per_key(
            merged_counts, [day_col], [F.desc("sku_rows"), "sku_id"], max_counters + 1
        )
        .groupBy(day_col)
        .agg(
            F.collect_list(F.struct("sku_id", "sku_rows")).alias("counters"),
            F.max(
                F.when(F.col("rank_no") > max_counters, F.col("sku_rows")).otherwise(0)
            ).alias("floor"),
        )
    )
    decremented_counters = F.transform(
        F.filter("counters", lambda sku: sku["sku_rows"] > F.col("floor")),
        lambda sku: sku.withField("sku_rows", sku["sku_rows"] - F.col("floor")),
    )
    return (
        totals.groupBy(day_col)
        .agg(F.sum("day_rows").alias("day_rows"))
        .join(
            top_counters.select(day_col, decremented_counters.alias("counters")),
            day_col,
        )
    )


def find_heavy_hitter_skus(
    summaries: DataFrame, min_share: float, max_counters: int
) -> DataFrame:
    """Find SKUs that may account for at least ``min_share`` of a day's rows, allowing for undercounting."""
    error_bound = F.col("day_rows") / (max_counters + 1)
    return (
        summaries.select("arrival_day", "day_rows", F.inline("counters"))
        .where(F.col("sku_rows") + error_bound >= F.col("day_rows") * min_share)
        .select("arrival_day", "sku_id", "day_rows", "sku_rows")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
