"""Queries that join order lines with their headers and allocate payments to lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import batch, live, repairs
from tillhouse.operators import audits, sketches
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.waiting import SLIDING_JOIN_WINDOW
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.sources.inputs import ShopInputs


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment to its lines over the full order history."""
    warehouse = run_batch(spark, data_dir, batch.allocate_payments)
    return warehouse.allocated_lines.read().drop("create_time")


def order_wide_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table rebuilt from the full order history."""
    return run_batch(
        spark, data_dir, batch.rebuild_order_wide, settings.USER_LABELS
    ).order_wide.read()


def order_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table written by the streaming join with a 20-second window."""
    return run_stream(
        spark, data_dir, live.order_wide, settings.USER_LABELS
    ).order_wide.read()


def order_wide_buffered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide rows, without allocated amounts, from the streaming join with a ten-minute buffer."""
    return run_stream(
        spark, data_dir, live.buffered_join, settings.USER_LABELS
    ).joined_lines.read()


def stream_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide rows, without allocated amounts, from the streaming join with a 20-second window."""
    warehouse = run_stream(
        spark, data_dir, live.buffered_join, settings.USER_LABELS, SLIDING_JOIN_WINDOW
    )
    return warehouse.joined_lines.read()


def stream_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment to its lines using the streaming join with a ten-minute buffer."""
    warehouse = run_stream(spark, data_dir, live.payment_allocation)
    return warehouse.allocated_lines.read().drop("create_time")


def stream_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers and lines that are still unmatched after ten minutes."""
    return run_stream(spark, data_dir, live.unmatched_orders).unmatched_rows.read()


def order_wide_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the output of the ten-minute streaming join and return the added and changed lines."""
    warehouse = run_batch(spark, data_dir, batch.replay_live_allocation)
    return repairs.backfill_allocated_lines(ShopInputs(spark, data_dir), warehouse)


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose amounts do not reconcile."""
    history = _load_order_history(spark, data_dir)
    return audits.find_amount_mismatches(history.orders(), history.lines())


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by day, the lines matched by each streaming join and those dropped by both."""
    return audits.summarize_join_losses(
        _load_order_history(spark, data_dir).pairs("left")
    )


def arrival_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the header-to-line arrival gap, for tuning the join timeout."""
    return sketches.estimate_arrival_gap_quantiles(
        _load_order_history(spark, data_dir).pairs()
    )


def _load_order_history(spark: SparkSession, data_dir: str) -> OrderHistory:
    return OrderHistory(ShopInputs(spark, data_dir))
