"""Streaming stages that maintain revenue metrics for the dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import HOUR_SECONDS, day_of, floor_time, slot_start
from tillhouse.operators import brands
from tillhouse.operators.orders import filter_payable
from tillhouse.streaming.arrivals import deduplication_stage
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Stage
from tillhouse.warehouse import Warehouse

_SALE_KEY = ["order_detail_id"]


def brand_stats_stage(
    sales: DataFrame, warehouse: Warehouse, progress: Progress, may_repeat: bool = False
) -> Stage:
    """Append each micro-batch's revenue per brand and 5-second window.

    A late sale adds another row for its window, and readers sum the rows. The stage therefore
    needs no watermark and never drops late data. Set ``may_repeat`` for an at-least-once transport
    to deduplicate sales, keeping the first delivery.
    """

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        warehouse.brand_stats.append(brands.brand_stats(batch_df), batch.id)

    return deduplication_stage(
        progress / "brand_stats", sales, _SALE_KEY, process, may_repeat
    )


def brand_leaders_stage(
    sales: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    may_repeat: bool = False,
    count: int = 3,
) -> Stage:
    """Maintain an hourly leaderboard of top-selling brands, re-ranking only the hours that changed."""

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        hour_start = floor_time("stat_time", HOUR_SECONDS).alias("hour_start")
        increments = batch.keep(
            brands.aggregate_brand_stats(brands.brand_stats(batch_df), hour_start)
        )
        warehouse.brand_hours.upsert(increments, batch.id)
        updated_hours = warehouse.brand_hours.matching(increments)
        leaderboards = brands.top_brands_per_period(
            updated_hours, "hour_start", count
        ).withColumn("version", F.lit(batch.id))
        warehouse.brand_leaders.upsert(leaderboards, batch.id)

    return deduplication_stage(
        progress / "brand_leaders", sales, _SALE_KEY, process, may_repeat
    )


def running_revenue_stage(
    orders: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Maintain the daily order count and amount, and record their running totals per time slot.

    Orders are pre-aggregated by slot, so the daily running total is computed over slots, not orders.
    Results are emitted without waiting for a slot to close, and later batches upsert the slot's row.
    """
    cumulative_window = Window.partitionBy("dt").orderBy("slot_start")

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        slot_totals = (
            filter_payable(batch_df)
            .groupBy(
                day_of("create_time").alias("dt"),
                slot_start("arrived_at").alias("slot_start"),
            )
            .agg(
                F.count("*").alias("orders"),
                F.sum("final_total_amount").alias("amount"),
            )
        )
        prior_totals = warehouse.day_revenue.current(before=batch.id).drop("slot_start")
        total_columns = {
            f"{metric}_so_far": F.coalesce(f"{metric}_so_far", F.lit(0))
            + F.sum(metric).over(cumulative_window)
            for metric in ("orders", "amount")
        }
        running_totals = batch.keep(
            slot_totals.join(prior_totals, "dt", "left").withColumns(total_columns)
        )
        batch.write(
            (warehouse.running_revenue.upsert, running_totals),
            (warehouse.day_revenue.upsert, running_totals),
        )

    order_amounts = orders.select(
        "id", "arrived_at", "create_time", "final_total_amount"
    )
    return deduplication_stage(
        progress / "running_revenue", order_amounts, ["id"], process
    )
