"""Data quality reports for the order jobs: invalid amounts, missed joins and unmatched lookup keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import list_amount, zero_if_null, total
from tillhouse.functions.times import day_of
from tillhouse.operators.waiting import (
    SLIDING_JOIN_WINDOW,
    TEN_MINUTE_JOIN_WINDOW,
    Wait,
)

_ORDER_AMOUNTS = (
    "final_total_amount",
    "original_total_amount",
    "benefit_reduce_amount",
    "feight_fee",
)


def find_amount_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose amounts do not reconcile, with the first failed check in ``problem``."""
    amount = list_amount("order_price", "sku_num")
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count(amount).alias("valid_lines"),
        F.sum(amount).alias("lines_total"),
    )
    final_total, original_total, discount, freight = (
        F.col(name) for name in _ORDER_AMOUNTS
    )
    amounts_valid = (
        (final_total >= 0) & (original_total >= 0) & (discount >= 0) & (freight >= 0)
    )
    problem = (
        F.when(~amounts_valid.eqNullSafe(True), "bad_amount")
        .when(final_total != original_total - discount + freight, "bad_total")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("valid_lines") < F.col("line_count"), "bad_line")
        .when(F.col("lines_total") != original_total, "lines_differ")
    )
    orders_with_totals = orders.withColumnRenamed("id", "order_id").join(
        line_totals, "order_id", "left"
    )
    return orders_with_totals.select(
        "order_id",
        problem.alias("problem"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        zero_if_null("lines_total").alias("lines_total"),
        original_total,
        final_total,
    ).where(F.col("problem").isNotNull())


def summarize_join_losses(
    joined_lines: DataFrame,
    window: Wait = SLIDING_JOIN_WINDOW,
    buffer: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> DataFrame:
    """Aggregate daily line counts and list amounts by which streaming join would match them, if any.

    ``joined_lines`` must include lines with no matching header.
    """
    outcome = (
        F.when(F.col("header_arrived_at").isNull(), "no_header")
        .when(window.allows(), "in_window")
        .when(buffer.allows(), "in_buffer")
        .otherwise("too_late")
    )
    return joined_lines.groupBy(
        day_of("line_arrived_at").alias("arrival_day"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("line_count"),
        total(list_amount("sku_price", "sku_num")).alias("list_amount"),
    )


def count_lookup_misses(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Return a one-row summary of how often ``key`` is null or has no matching ``id`` in the dimension."""
    key_counts = df.groupBy(F.col(key).alias("key")).count()
    joined = key_counts.join(
        dimension.select("id"), F.col("key") == F.col("id"), "left"
    )
    is_unmatched = F.col("key").isNotNull() & F.col("id").isNull()
    conditions = {
        "row_count": F.lit(True),
        "null_count": F.col("key").isNull(),
        "miss_count": is_unmatched,
    }
    counts = [
        F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return joined.agg(*counts, F.count_if(is_unmatched).alias("missing_keys"))
