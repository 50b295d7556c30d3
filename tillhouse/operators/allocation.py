"""Allocate each order's payment pro rata across its lines.

A line's *weight* is its price times its quantity. Its share is the order's final total multiplied by
the ratio of its weight to the original total, rounded half up to cents. The first line at which the
cumulative weight equals the original total *closes* the order: it receives the remainder of the final
total, so that a complete order reconciles to the cent. If a line is missing, no line closes the order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import list_amount, proportional_share, parse_quantity
from tillhouse.functions.times import day_of
from tillhouse.operators.running import OrderedGroups, sum_before
from tillhouse.schemas import MONEY

BY_LINE_ID = ("order_detail_id",)
BY_ARRIVAL = ("line_arrived_at", "order_detail_id")

_HEADER_RENAMES = {"id": "order_id", "arrived_at": "header_arrived_at"}
_LINE_RENAMES = {
    "id": "order_detail_id",
    "order_price": "sku_price",
    "arrived_at": "line_arrived_at",
}


def with_numeric_quantity(lines: DataFrame) -> DataFrame:
    """Parse ``sku_num``, which the source stores as a string, into a number (null if invalid)."""
    return lines.withColumn("sku_num", parse_quantity("sku_num"))


def prepare_headers(orders: DataFrame) -> DataFrame:
    """Rename order columns to match the wide table, which takes its timestamp and ``dt`` from the header."""
    return orders.withColumnsRenamed(_HEADER_RENAMES).withColumn(
        "dt", day_of("create_time")
    )


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Rename order line columns to match the wide table and drop those that collide with header columns."""
    return lines.withColumnsRenamed(_LINE_RENAMES).drop("create_time", "seq", "pos")


def with_rejection_reason(joined_lines: DataFrame) -> DataFrame:
    """Add ``reason``: why no amount can be allocated to a line, or null if the line is valid."""

    def is_null_or_negative(col_name: str) -> Column:
        return F.col(col_name).isNull() | (F.col(col_name) < 0)

    reason = (
        F.when(F.col("header_arrived_at").isNull(), "no_header")
        .when(F.col("create_time").isNull(), "no_time")
        .when(
            is_null_or_negative("final_total_amount")
            | is_null_or_negative("original_total_amount"),
            "bad_total",
        )
        .when(is_null_or_negative("sku_price"), "bad_price")
        .when(is_null_or_negative("sku_num"), "bad_quantity")
    )
    return joined_lines.withColumn("reason", reason)


def filter_allocatable(joined_lines: DataFrame) -> DataFrame:
    """Keep rows whose header and line fields are valid for allocation."""
    return (
        with_rejection_reason(joined_lines)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def running_total_inputs() -> dict[str, Column]:
    """Return the expressions summed over an order's preceding lines to compute a line's amount."""
    return {
        "earlier_lines": F.lit(1),
        "earlier_weight": F.col("weight"),
        "earlier_share": F.col("share"),
    }


def allocate(
    joined_lines: DataFrame, order_groups: OrderedGroups, resume: bool = False
) -> DataFrame:
    """Add ``final_detail_amount`` and ``closes_order`` to the allocatable pairs.

    With ``resume``, the pairs bring the ``tallies`` of lines that were allocated before, and
    continue from there.
    """
    final_total = F.col("final_total_amount")
    original_total = F.col("original_total_amount")
    weight = F.col("weight")
    weighted_lines = (
        filter_allocatable(joined_lines)
        .withColumn("weight", list_amount("sku_price", "sku_num"))
        .withColumn(
            "share",
            proportional_share("final_total_amount", "weight", "original_total_amount"),
        )
    )
    running_totals = {
        f"_{name}": sum_before(value) for name, value in running_total_inputs().items()
    }

    def get_running_total(name: str) -> Column:
        batch_total = F.coalesce(f"_{name}", F.lit(0))
        return batch_total + F.col(name) if resume else batch_total

    # Weights are never negative, so only a zero-weight line leaves the running total unchanged.
    can_close = (weight > 0) | (get_running_total("earlier_lines") == 0)
    closes_order = can_close & (
        get_running_total("earlier_weight") + weight == original_total
    )
    amount = F.when(
        closes_order, final_total - get_running_total("earlier_share")
    ).otherwise(F.col("share"))
    return (
        order_groups.with_running(weighted_lines, **running_totals)
        .withColumns(
            {"final_detail_amount": amount.cast(MONEY), "closes_order": closes_order}
        )
        .drop(*running_totals)
    )
