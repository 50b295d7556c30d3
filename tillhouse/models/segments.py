"""Segment buyers by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import day_of
from tillhouse.operators.orders import filter_payable
from tillhouse.session import materialize, run_concurrently


def build_rfm_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since last order, order count and total spend."""
    return (
        filter_payable(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), day_of(F.max("create_time"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            total("final_total_amount").alias("amount"),
        )
    )


def segment_buyers(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` using k-means on standardised recency, log frequency and log amount.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    profiles = materialize(profiles, "buyers")
    features = [F.col("recency_days"), F.log("order_count"), F.log1p("amount")]
    stats = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=1e-2, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
