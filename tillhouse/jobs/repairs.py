"""Backfill and compaction of the tables written by the streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.brands import roll_up_to_hours
from tillhouse.operators.sales import OrderHistory
from tillhouse.schemas import ALLOCATED_LINE, conform_to_schema
from tillhouse.session import materialize
from tillhouse.sources.inputs import ShopInputs
from tillhouse.warehouse import Warehouse


def backfill_allocated_lines(inputs: ShopInputs, warehouse: Warehouse) -> DataFrame:
    """Backfill lines missed by the streaming join, correct the amounts, and return the changes.

    Only affected date partitions are rewritten. Changes are always computed against the stored
    table, so rerunning completes an interrupted backfill. Stop the streaming join first, with
    ``Job.finish``, so that it does not append duplicates of these lines later.
    """
    table = warehouse.allocated_lines
    join_key = "order_detail_id"
    existing_df = table.read()
    old_amounts = existing_df.select(
        join_key, F.struct(F.col("final_detail_amount").alias("amount")).alias("old")
    )
    action = F.when(F.col("old").isNull(), "added").when(
        ~F.col("old.amount").eqNullSafe(F.col("final_detail_amount")), "changed"
    )
    joined_df = conform_to_schema(OrderHistory(inputs).sales(), ALLOCATED_LINE).join(
        old_amounts, join_key, "left"
    )
    repairs = materialize(
        joined_df.withColumn("action", action).dropna(subset="action"), "repairs"
    )
    affected_days = [row.dt for row in repairs.select("dt").distinct().collect()]
    if affected_days:
        unchanged_df = existing_df.where(F.col("dt").isin(affected_days)).join(
            repairs, join_key, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(conform_to_schema(repairs, ALLOCATED_LINE))
        )
    return repairs.selectExpr(
        join_key,
        "order_id",
        "dt",
        "action",
        "old.amount AS old_amount",
        "final_detail_amount AS new_amount",
    )


def compact_brand_stats(warehouse: Warehouse, before: date | None = None) -> None:
    """Roll up 5-second brand stats to hourly rows, for all days or only those earlier than ``before``.

    Compaction is atomic, so the brand job can run concurrently.
    """
    warehouse.brand_stats.compact(lambda stats: roll_up_to_hours(stats, before))
