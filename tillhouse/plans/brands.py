"""Brand queries: revenue, rankings and buyers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import batch, live, repairs
from tillhouse.operators import brands, sketches
from tillhouse.operators.dimensions import Dimensions
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.runs import get_progress, run_batch, run_stream, run_single_pass
from tillhouse.sources.inputs import ShopInputs

_BRAND_COLUMNS = ("trademark_id", "trademark_name")


def trademark_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by allocated revenue during the campaign."""
    inputs = ShopInputs(spark, data_dir)
    start = settings.CAMPAIGN_START
    end = settings.CAMPAIGN_END
    sales = OrderHistory(inputs).created_on(start.date(), end.date()).sales()
    stats = brands.brand_stats(Dimensions.exported(inputs).with_brand(sales))
    return brands.top_brands(stats, start, end, settings.TOP_BRANDS)


def trademark_stat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per brand and 5-second window, as written by the job that consumes the sales stream."""
    warehouse = run_batch(spark, data_dir, batch.publish_sales)
    run_single_pass(live.brand_revenue(warehouse, get_progress(warehouse)))
    stats = warehouse.brand_stats.read()
    return brands.aggregate_brand_stats(stats, "stat_time").select(
        "stat_time", *_BRAND_COLUMNS, "amount"
    )


def stream_trademark_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard of each hour's top three brands by revenue."""
    warehouse = run_batch(spark, data_dir, batch.publish_sales)
    run_single_pass(live.brand_leaders(warehouse, get_progress(warehouse)))
    return warehouse.brand_leaders.current().drop("version")


def trademark_stat_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand stats table after compacting its 5-second rows into hourly rows."""
    warehouse = run_batch(spark, data_dir, batch.load_brand_stats)
    repairs.compact_brand_stats(warehouse)
    hourly_stats = warehouse.brand_stats.read()
    return hourly_stats.selectExpr(
        "stat_time AS hour_start", *_BRAND_COLUMNS, "window_count", "amount"
    )


def maxwell_to_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily brand revenue, computed end to end from the raw Maxwell feed."""
    warehouse = run_stream(spark, data_dir, live.brand_revenue_chain)
    daily_stats = brands.aggregate_brand_stats(warehouse.brand_stats.read(), "dt").drop(
        "trademark_name"
    )
    enriched = warehouse.dimensions().with_brand_name(daily_stats, *_BRAND_COLUMNS)
    return enriched.select("dt", *_BRAND_COLUMNS, "line_count", "amount")


def trademark_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, repeat buyer count and repurchase rate for each brand."""
    inputs = ShopInputs(spark, data_dir)
    enriched = Dimensions.exported(inputs).with_brand_name(
        brands.compute_repurchase_stats(_load_purchases(inputs)), *_BRAND_COLUMNS
    )
    return enriched.select(*_BRAND_COLUMNS, "buyers", "repeat_buyers", "rate")


def trademark_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct buyers, per day and overall."""
    return sketches.estimate_brand_buyers(_load_purchases(ShopInputs(spark, data_dir)))


def _load_purchases(inputs: ShopInputs) -> DataFrame:
    return Dimensions.exported(inputs).with_sku_columns(
        OrderHistory(inputs).pairs(), "tm_id"
    )
