"""Queries on order headers and on order lines, before the two are joined."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.jobs import batch, live, serving
from tillhouse.operators import baskets, graphs, messages, orders, promotions, sketches
from tillhouse.operators.changes import CANAL, get_first_inserts
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming.monitors import MAX_SKU_COUNTERS
from tillhouse.streaming.orders import LINE_TOPIC


def order_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming order index, enriched with first-order flag, province and user."""
    return run_stream(
        spark, data_dir, live.order_headers, settings.USER_LABELS
    ).order_index.read()


def order_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines published by the streaming job, with product, brand and category."""
    messages_df = (
        run_stream(spark, data_dir, live.order_lines).topics(LINE_TOPIC).read()
    )
    return messages.decode(messages_df, schemas.ENRICHED_LINE).drop("arrived_at")


def first_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders that have a creation time, flagging each user's earliest order."""
    return run_batch(
        spark, data_dir, batch.rebuild_first_orders
    ).first_order_flags.read()


def user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status table from the first-order rebuild, with one row per user who has ordered."""
    return run_batch(spark, data_dir, batch.rebuild_first_orders).user_status.read()


def order_history_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new CDC orders with streaming first-order flags that account for historical orders."""
    return run_stream(spark, data_dir, live.first_orders).flagged_orders.read()


def first_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose streaming first-order flag is wrong because an earlier order arrived late."""
    return orders.find_misflagged_first_orders(_load_orders(spark, data_dir))


def first_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order count, buyer count and amount, split by first and repeat orders."""
    return orders.aggregate_first_and_repeat_orders(_load_orders(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full header of each unpaid order."""
    return orders.filter_unpaid(_load_orders(spark, data_dir)).drop("arrived_at")


def order_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status log for all dates."""
    return run_batch(spark, data_dir, batch.rebuild_status_log).order_status_log.read()


def payments_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment records for the report day."""
    warehouse = run_batch(spark, data_dir, batch.rebuild_payments, settings.REPORT_DAY)
    return warehouse.payments.read().drop("dt")


def order_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its payment, cancellation, completion and refund timestamps."""
    return serving.order_milestones(run_stream(spark, data_dir, live.order_lifecycle))


def split_order_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to the root order it was split from."""
    return graphs.resolve_order_families(_load_orders(spark, data_dir))


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_pairs(
        OrderHistory(ShopInputs(spark, data_dir)).lines()
    )


def activity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched order-promotion links by joining the link and promotion views."""
    promotions.create_views(ShopInputs(spark, data_dir).table("db_changes"))
    links_df = spark.table(promotions.LINKS_VIEW)
    promotions_df = spark.table(promotions.PROMOTIONS_VIEW)
    return promotions.enrich_promotion_links(links_df, promotions_df)


def promotion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, buyer count, amount and discount per promotion."""
    changes_df = ShopInputs(spark, data_dir).table("db_changes")
    orders_df = get_first_inserts(changes_df, CANAL, "order_info", schemas.ORDER)
    return promotions.compute_promotion_totals(
        promotions.get_promotions(changes_df),
        promotions.get_promotion_links(changes_df),
        orders_df,
    )


def stream_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for new orders that expired without being paid or cancelled."""
    return run_stream(spark, data_dir, live.payment_timeouts).payment_alerts.read()


def stream_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and orders per 20-second sliding window of the order line stream."""
    return run_stream(spark, data_dir, live.line_flow).line_flow.read()


def stream_hot_skus_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily heavy-hitter SKUs in the order line stream, with estimated row counts."""
    sketches_df = run_stream(spark, data_dir, live.sku_traffic).sku_traffic.current()
    return sketches.find_heavy_hitter_skus(
        sketches_df, settings.HOT_KEY_MIN_SHARE, MAX_SKU_COUNTERS
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderHistory(ShopInputs(spark, data_dir)).orders()
