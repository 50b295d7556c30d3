"""Streaming stages that monitor the order streams for throughput, hot SKUs and payment timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import integer_at, money_at, text_at, time_at
from tillhouse.operators import changes
from tillhouse.operators.joins import union_all
from tillhouse.operators.orders import CANCELLED, PAID, UNPAID
from tillhouse.operators.sketches import update_sku_summaries
from tillhouse.streaming.arrivals import WatermarkedBatch, first_arrival_stage
from tillhouse.streaming.deadlines import track_deadlines
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Stage
from tillhouse.warehouse import Warehouse

PAYMENT_GRACE_PERIOD = timedelta(minutes=10)
MAX_SKU_COUNTERS = 200


def line_throughput_stage(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    length: str = "20 seconds",
    slide: str = "5 seconds",
) -> Stage:
    """Count order lines and distinct orders per sliding window, writing each window once it closes."""
    progress /= "line_flow"
    open_windows = progress.carry("open_windows")

    def process(batch: WatermarkedBatch, batch_df: DataFrame) -> None:
        counts = batch_df.groupBy(
            F.window("arrived_at", length, slide), "order_id"
        ).count()
        counts = counts.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "order_id",
            "count",
        )
        counts = open_windows.added_to(counts, batch.id)
        is_closed = F.col("window_end") <= batch.clock
        throughput = (
            counts.where(is_closed)
            .groupBy("window_start", "window_end")
            .agg(
                F.sum("count").alias("line_count"),
                F.count_distinct("order_id").alias("order_count"),
            )
        )
        batch.write(
            (warehouse.line_flow.append, throughput),
            (batch.carrying(open_windows), counts.where(~is_closed)),
        )

    return first_arrival_stage(
        progress, [lines.select("id", "order_id", "arrived_at")], process
    )


def sku_traffic_stage(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    max_counters: int = MAX_SKU_COUNTERS,
) -> Stage:
    """Maintain a daily summary of the most frequent SKUs, with at most ``max_counters`` entries."""

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        prior_summaries = warehouse.sku_traffic.current(before=batch.id)
        warehouse.sku_traffic.upsert(
            update_sku_summaries(prior_summaries, batch.keep(batch_df), max_counters),
            batch.id,
        )

    return Stage(
        progress / "sku_traffic", lines.select("sku_id", "arrived_at"), process
    )


def payment_timeout_stage(
    db_changes: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    grace_period: timedelta = PAYMENT_GRACE_PERIOD,
) -> Stage:
    """Emit an alert for each new order that is neither paid nor cancelled by its expiry time.

    A payment event may arrive up to ``grace_period`` late, or even before the order itself. A state
    table therefore stores each order's insert and earliest settlement, regardless of arrival order.
    Unsettled orders are tracked until the feed's watermark passes their deadline.
    """
    progress /= "payment_timeouts"
    events = _parse_payment_events(db_changes, grace_period)

    def merge_events(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            *(F.min(name).alias(name) for name in df.columns[1:])
        )

    payment_state = progress.table(
        "payments", events.drop("arrived_at").schema, merge_events, "order_id"
    )

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        batch_df = batch.keep(batch_df)
        watermark = F.timestamp_micros(
            F.lit(batch_df.agg(F.unix_micros(F.max("arrived_at"))).first()[0])
        )
        order_events = batch_df.where(F.col("order_id").isNotNull()).drop("arrived_at")
        prior_state = payment_state.matching(order_events, before=batch.id).withColumn(
            "inserted_as", F.col("insert.seq")
        )
        updated_state = batch.keep(merge_events(union_all([order_events, prior_state])))
        is_settled = (F.col("settled_by") <= F.col("insert.expire_time")).eqNullSafe(
            True
        )
        is_new_unpaid = F.col("inserted_as").isNull() & (
            F.col("insert.order_status") == UNPAID
        )
        new_unpaid_orders = updated_state.where(is_new_unpaid).select(
            "order_id", "insert.*"
        )
        is_overdue = F.col("expire_time") < watermark - F.lit(grace_period)
        alert_sink = warehouse.payment_alerts.append
        batch.write(
            (payment_state.upsert, order_events),
            *track_deadlines(
                batch,
                progress,
                new_unpaid_orders,
                updated_state.where(is_settled),
                ["order_id"],
                is_overdue,
                alert_sink,
            ),
        )

    return Stage(progress, events, process)


def _parse_payment_events(db_changes: DataFrame, grace_period: timedelta) -> DataFrame:
    """Parse every Maxwell message into a payment event, with nulls for fields that do not apply.

    An update settles an order if it was made by the expiry time and arrived within ``grace_period``
    of it. ``settled_by`` is the earliest expiry time that satisfies both conditions.
    """
    op = F.col("op")
    is_order_change = F.col("table_name") == "order_info"
    status = text_at("data.order_status")
    insert_struct = F.struct(
        "arrived_at",
        "seq",
        status.alias("order_status"),
        integer_at("data.user_id").alias("user_id"),
        money_at("data.final_total_amount").alias("final_total_amount"),
        time_at("data.expire_time").alias("expire_time"),
    )
    updated_at = time_at("data.operate_time")
    is_settlement = (
        is_order_change
        & (op == changes.UPDATE)
        & status.isin(PAID, CANCELLED)
        & updated_at.isNotNull()
    )
    return changes.parse_envelopes(
        changes.filter_feed(db_changes, changes.MAXWELL)
    ).select(
        "arrived_at",
        F.when(is_order_change, integer_at("data.id")).alias("order_id"),
        F.when(
            is_order_change & (op == changes.INSERT_OPS[changes.MAXWELL]), insert_struct
        ).alias("insert"),
        F.when(
            is_settlement,
            F.greatest(updated_at, F.col("arrived_at") - F.lit(grace_period)),
        ).alias("settled_by"),
    )
