"""Queries that train models on past orders. Predictive models train only on data before the holdout period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import instant_literal
from tillhouse.jobs import training
from tillhouse.models import forecast, recommendations, segments
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans.runs import run_batch
from tillhouse.plans.settings import EXPORT_DAY, HOLDOUT_START
from tillhouse.sources.inputs import ShopInputs


def payment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted payment probability and the actual outcome for each holdout order."""
    warehouse = run_batch(spark, data_dir, training.train_payment_model, HOLDOUT_START)
    return training.score_payments(
        ShopInputs(spark, data_dir), warehouse, HOLDOUT_START
    )


def hourly_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly order counts for the first week of the holdout period."""
    return forecast.forecast_hourly_orders(
        _load_order_history(spark, data_dir).orders(), HOLDOUT_START
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) at the export date, and one of five segments."""
    profiles = segments.build_rfm_profiles(
        _load_order_history(spark, data_dir).orders(), EXPORT_DAY
    )
    return segments.segment_buyers(profiles)


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten SKUs per buyer, excluding those they bought before the holdout period."""
    training_history = _load_order_history(spark, data_dir).where(
        F.col("create_time") < instant_literal(HOLDOUT_START)
    )
    return recommendations.recommend(training_history.pairs())


def _load_order_history(spark: SparkSession, data_dir: str) -> OrderHistory:
    return OrderHistory(ShopInputs(spark, data_dir))
