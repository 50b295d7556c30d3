"""Accumulating snapshot of orders: each order's latest state and when it first reached each status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import orders
from tillhouse.operators.changes import DELETE

_STATUS_BY_TIME_COLUMN = {
    "paid_time": orders.PAID,
    "cancelled_time": orders.CANCELLED,
    "done_time": orders.DONE,
    "refunding_time": orders.REFUNDING,
    "refunded_time": orders.REFUNDED,
}


def extract_milestones(order_states: DataFrame) -> DataFrame:
    """Map each order state to a milestone row. States from an export have null ``seq`` and ``op``."""
    status = F.col("order_status")
    return order_states.select(
        F.col("id").alias("order_id"),
        "seq",
        "create_time",
        status,
        F.col("op").eqNullSafe(DELETE).alias("deleted"),
        *(
            F.when(status == code, F.col("operate_time")).alias(name)
            for name, code in _STATUS_BY_TIME_COLUMN.items()
        ),
    )


def combine(rows: DataFrame) -> DataFrame:
    """Merge ``extract_milestones`` output into one row per order. Row order and duplicates have no effect."""
    latest = F.max(F.struct("seq", "create_time", "order_status", "deleted")).alias(
        "latest"
    )
    first_times = (F.min(name).alias(name) for name in _STATUS_BY_TIME_COLUMN)
    return (
        rows.groupBy("order_id")
        .agg(latest, *first_times)
        .select("order_id", "latest.*", *_STATUS_BY_TIME_COLUMN)
    )
