"""Order header transforms: first orders, status changes and payments. Inputs must have one row per order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_if_negative, total
from tillhouse.functions.times import day_of, hour_label_of, slot_start, within_days

# The shop's order status codes.
UNPAID = "1001"
PAID = "1002"
CANCELLED = "1003"
DONE = "1004"
REFUNDING = "1005"
REFUNDED = "1006"

YES, NO = "1", "0"


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null creation time."""
    return orders.where(F.col("create_time").isNotNull())


def filter_payable(orders: DataFrame) -> DataFrame:
    """Return orders with a creation time and a non-negative total amount."""
    return filter_dated(orders).where(F.col("final_total_amount") >= 0)


def with_time_parts(orders: DataFrame) -> DataFrame:
    """Add ``create_date`` and the two-digit ``create_hour``."""
    time_parts = {
        "create_date": day_of("create_time"),
        "create_hour": hour_label_of("create_time"),
    }
    return orders.withColumns(time_parts)


def creation_order() -> Column:
    """Return a sort key of creation time, then id."""
    return F.struct("create_time", "id")


def arrival_order() -> Column:
    """Return a sort key matching stream processing order: arrival slot, then creation time and id."""
    return F.struct(slot_start("arrived_at").alias("slot"), "create_time", "id")


def flag_first_orders(
    orders: DataFrame, sort_key: Column, existing_buyers: DataFrame | None = None
) -> DataFrame:
    """Add ``if_first_order``: ``1`` for each user's first dated order by ``sort_key``, else ``0``.

    Users in ``existing_buyers`` have ordered before and are never flagged. Flags are joined back
    on order id to avoid skew from users with many orders.
    """
    first_orders = (
        filter_dated(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(sort_key)["id"].alias("id"))
    )
    if existing_buyers is not None:
        first_orders = first_orders.join(existing_buyers, "user_id", "left_anti")
    flags = first_orders.select("id", F.lit(YES).alias("if_first_order"))
    return orders.join(flags, "id", "left").fillna({"if_first_order": NO})


def build_buyer_status(orders: DataFrame) -> DataFrame:
    """Build one status row per user in ``orders``, marking them as having ordered."""
    users = orders.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.withColumn("if_consumed", F.lit(YES))


def find_misflagged_first_orders(orders: DataFrame) -> DataFrame:
    """Find users whose actual first order arrived after the one flagged by the streaming job."""
    first_orders = (
        filter_dated(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(arrival_order()).alias("flagged"),
            F.min(creation_order()).alias("earliest"),
        )
    )
    return first_orders.where("flagged.id != earliest.id").selectExpr(
        "user_id",
        "flagged.id AS flagged_order_id",
        "flagged.create_time AS flagged_create_time",
        "earliest.id AS true_order_id",
        "earliest.create_time AS true_create_time",
    )


def aggregate_first_and_repeat_orders(orders: DataFrame) -> DataFrame:
    """Aggregate daily order count, buyer count and amount, split by first and repeat orders."""
    return (
        flag_first_orders(filter_dated(orders), creation_order())
        .groupBy(day_of("create_time").alias("dt"), "if_first_order")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            total(null_if_negative("final_total_amount")).alias("amount"),
        )
    )


def filter_unpaid(orders: DataFrame) -> DataFrame:
    """Return orders awaiting payment."""
    return orders.where(F.col("order_status") == UNPAID)


def build_status_log(orders: DataFrame) -> DataFrame:
    """Build a log with the initial status of each created order and the current status of each updated one."""

    def build_entry(kind: str, status: Column, time_col: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            status.alias("order_status"),
            F.col(time_col).alias("operate_time"),
        )

    entries = F.array(
        build_entry("created", F.lit(UNPAID), "create_time"),
        build_entry("changed", F.col("order_status"), "operate_time"),
    )
    return (
        orders.select(F.col("id").alias("order_id"), F.inline(entries))
        .where(F.col("operate_time").isNotNull())
        .withColumn("dt", day_of("operate_time"))
    )


def is_paid_on(day: date) -> Column:
    """Return a predicate matching paid orders created or updated on ``day``."""
    return (F.col("order_status") == PAID) & (
        within_days("create_time", day) | within_days("operate_time", day)
    )


def payments(paid_orders: DataFrame) -> DataFrame:
    """Build a payment record for each order."""
    return paid_orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "out_trade_no",
        F.col("final_total_amount").alias("total_amount"),
        F.coalesce("operate_time", "create_time").alias("payment_time"),
    )
