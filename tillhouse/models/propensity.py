"""Predict the probability that a new order is paid, using features available at order time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_if_negative
from tillhouse.functions.times import hour_number
from tillhouse.operators import orders as status
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import cached

_HOURS_PER_PERIOD = 3
_HASHED_FEATURES = 1024
_REGULARISATION = 0.005


def was_paid() -> Column:
    """Return whether an order was paid, or null if its status is inconclusive."""
    status_code = F.col("order_status")
    is_paid = status_code.isin(
        status.PAID, status.DONE, status.REFUNDING, status.REFUNDED
    )
    return F.when(is_paid, True).when(
        status_code.isin(status.UNPAID, status.CANCELLED), False
    )


def train(orders: DataFrame, users: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the orders whose outcome is known.

    One paid and one unpaid example without features act as a prior. They keep the model
    well defined when the training data is empty or contains only one class.
    """
    labelled = _with_features(orders, users).select(
        *_features(), was_paid().cast("double").alias("label")
    )
    prior = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    stages = [
        FeatureHasher(
            inputCols=list(_features()),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=_REGULARISATION, tol=1e-4),
    ]
    with cached(union_all([labelled.dropna(subset="label"), prior])) as training_data:
        return Pipeline(stages=stages).fit(training_data)


def score(model: PipelineModel, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return each order's predicted payment probability and its actual outcome, if known."""
    return model.transform(_with_features(orders, users)).select(
        F.col("id").alias("order_id"),
        was_paid().alias("paid"),
        vector_to_array(F.col("probability"))[1].alias("p_paid"),
    )


def _features() -> dict[str, Column]:
    """Return feature expressions. The hasher uses numbers as is, treats strings as categorical and skips nulls."""
    amount = F.coalesce(
        null_if_negative("final_total_amount"),
        null_if_negative("original_total_amount"),
    )
    discount = null_if_negative("benefit_reduce_amount").cast("double")
    return {
        "log_amount": F.log1p(amount),
        "no_amount": amount.isNull().cast("double"),
        "discounted": (discount > 0).cast("double"),
        "discount_share": F.try_divide(discount, discount + amount),
        "pays_freight": (F.col("feight_fee") > 0).cast("double"),
        "time_of_day": F.floor(hour_number("create_time") / _HOURS_PER_PERIOD).cast(
            "string"
        ),
        "level": F.coalesce("user_level", F.lit("unknown")),
    }


def _with_features(orders: DataFrame, users: DataFrame) -> DataFrame:
    user_levels = users.selectExpr("id AS user_id", "user_level")
    return lookup_join(orders, user_levels, "user_id").withColumns(_features())
