"""The models beat simple baselines on held-out orders and handle sparse training data and outliers."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows, run_sql
from tests.rows import DAY, make_df, append_input_rows, order, make_input_df
from tillhouse.models.forecast import forecast_hourly_orders
from tillhouse.models.recommendations import fit_user_clusters, recommend
from tillhouse.plans import models
from tillhouse.plans.shared_sql import PAIRS, build_query
from tillhouse.session import session_settings

HOLDOUT_START = datetime(2024, 6, 22)


@pytest.fixture
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


def select(sql: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(build_query(sql, PAIRS), data_dir))


def test_payment_propensity_separates_paid_from_unpaid(spark, sample):
    predictions = collect_rows(models.payment_propensity(spark, sample))
    holdout_ids = select(
        f"SELECT id FROM headers WHERE create_time >= '{HOLDOUT_START}'", sample
    )
    assert sorted(row[:1] for row in predictions) == sorted(holdout_ids)
    paid_scores, unpaid_scores = (
        np.array([p for _, label, p in predictions if label is is_paid])
        for is_paid in (True, False)
    )
    roc_auc = (np.sign(paid_scores[:, None] - unpaid_scores).mean() + 1) / 2
    assert roc_auc >= 0.68
    assert np.r_[paid_scores, unpaid_scores].mean() == pytest.approx(
        len(paid_scores) / (len(paid_scores) + len(unpaid_scores)), abs=0.06
    )


def test_payment_propensity_without_training_data_does_not_leak_labels(spark, inputs):
    statuses = ["1002", "1002", "1001", None]
    orders = [
        order(i, final=None, created=9 * DAY, order_status=s)
        for i, s in enumerate(statuses)
    ]
    append_input_rows(inputs.path, "order_info", orders)
    append_input_rows(inputs.path, "user_info", [])
    expected = [(0, True, 0.5), (1, True, 0.5), (2, False, 0.5), (3, None, 0.5)]
    assert_rows(models.payment_propensity(spark, inputs.path), expected)


def test_forecast_beats_mean_baseline(spark, sample):
    order_hours = select("SELECT date_trunc('hour', create_time) FROM headers", sample)
    hourly_counts = Counter(hour for (hour,) in order_hours if hour)
    training_mean = sum(
        count for hour, count in hourly_counts.items() if hour < HOLDOUT_START
    ) / (21 * 24)
    forecast = collect_rows(models.hourly_orders_forecast(spark, sample))
    assert len({hour for hour, *_ in forecast}) == len(forecast) == 168
    assert all(
        actual == hourly_counts[hour] and predicted >= 0
        for hour, actual, predicted in forecast
    )
    total_abs_error = sum(abs(actual - predicted) for _, actual, predicted in forecast)
    assert total_abs_error <= 0.75 * sum(
        abs(actual - training_mean) for _, actual, _ in forecast
    )


def test_forecast_ignores_one_day_spike_and_future_orders(spark):
    day_offsets = [*range(-17, 4)] * 2 + [0] * 50 + [5] * 30
    orders_df = make_input_df(
        spark,
        "order_info",
        [order(i, created=day * DAY) for i, day in enumerate(day_offsets)],
    )
    forecast = collect_rows(forecast_hourly_orders(orders_df, HOLDOUT_START.date()))
    assert all(
        predicted == (2 if hour.hour == 10 else 0) for hour, _, predicted in forecast
    )
    assert {
        row[1:]
        for row in collect_rows(forecast_hourly_orders(orders_df, date(2020, 1, 1)))
    } == {(0, 0)}


def test_forecast_uses_old_orders_and_tolerates_outlier_timestamp(spark):
    for day_offsets in ([*range(-17, 4)] * 2 + [-19_000], [*range(-199, -171)] * 2):
        orders_df = make_input_df(
            spark,
            "order_info",
            [order(i, created=day * DAY) for i, day in enumerate(day_offsets)],
        )
        forecast = collect_rows(forecast_hourly_orders(orders_df, HOLDOUT_START.date()))
        assert all(
            predicted == (2 if hour.hour == 10 else 0)
            for hour, _, predicted in forecast
        )


def test_segments_explain_most_of_the_variance(spark, sample):
    segments_df = models.buyer_segments(spark, sample)
    rfm_sql = """
        SELECT user_id, DATE '2024-06-29' - max(create_time)::DATE, count(*), sum(final_total_amount)
        FROM headers WHERE user_id IS NOT NULL AND create_time IS NOT NULL AND final_total_amount >= 0
        GROUP BY user_id"""
    assert_rows(segments_df.drop("segment"), select(rfm_sql, sample))
    _, recency, frequency, monetary, segment = np.array(
        collect_rows(segments_df), dtype=float
    ).T
    features = np.c_[recency, np.log(frequency), np.log1p(monetary)]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3, 4}
    within_cluster_sse = sum(
        (segment == s).sum() * features[segment == s].var(axis=0).sum()
        for s in range(5)
    )
    assert within_cluster_sse <= 0.3 * features.size


@pytest.mark.parametrize("amounts", [[], [5, 5], [5, 5, 900]])
def test_identical_buyers_share_segment_in_small_datasets(spark, inputs, amounts):
    append_input_rows(
        inputs.path,
        "order_info",
        [order(i, final=a, user_id=i) for i, a in enumerate(amounts)],
    )
    buyers = collect_rows(
        models.buyer_segments(spark, inputs.path).select("amount", "segment")
    )
    assert (len(buyers), len(set(buyers))) == (len(amounts), len(set(amounts)))


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, sku, create_time in select(
        "SELECT user_id, sku_id, create_time FROM pairs", sample
    ):
        if None not in (user, sku, create_time):
            (train_purchases if create_time < HOLDOUT_START else holdout_purchases)[
                user
            ].add(sku)
    buyer_counts = Counter(sku for skus in train_purchases.values() for sku in skus)
    bestsellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    recommendations = defaultdict(dict)
    for user, rank, sku in collect_rows(models.sku_recommendations(spark, sample)):
        assert sku in buyer_counts and sku not in train_purchases[user]
        recommendations[user][sku] = rank
    assert all(
        sorted(recommendations[user].values()) == [*range(1, 11)]
        for user in train_purchases
    )
    baseline = {
        user: [sku for sku in bestsellers if sku not in purchased][:10]
        for user, purchased in train_purchases.items()
    }

    def count_hits(skus_by_user: dict) -> int:
        return sum(
            sku in holdout_purchases[user]
            for user, skus in skus_by_user.items()
            for sku in skus
        )

    assert count_hits(recommendations) >= 1.2 * count_hits(baseline)


def test_recommends_remaining_skus_when_user_purchased_nearly_all(spark):
    purchases = (
        [(1, sku) for sku in range(28)] + [(2, sku) for sku in range(30)] + [(None, 40)]
    )
    recommendations_df = recommend(
        make_df(spark, "user_id long, sku_id long", purchases), tastes=2, passes=1
    )
    assert_rows(recommendations_df, [(1, 1, 28), (1, 2, 29)])


@pytest.mark.parametrize("block_purchases", [40, 1_000_000])
def test_user_clusters_match_brute_force_for_any_block_size(spark, block_purchases):
    purchase_matrix = np.random.default_rng(4).random((60, 50)) < 0.2
    purchase_matrix[0], purchase_matrix[:, 0] = True, True
    purchases_df = make_df(
        spark, "user_id long, sku_id long", np.argwhere(purchase_matrix).tolist()
    )
    initial_clusters = dict(
        collect_rows(spark.range(60).selectExpr("id", "pmod(xxhash64(id), 3)"))
    )
    weights = np.eye(3)[[initial_clusters[user] for user in range(60)]]
    purchase_counts = purchase_matrix.sum(axis=1)
    for _ in range(3):
        cluster_totals = 1 + purchase_counts @ weights
        leave_one_out_counts = np.maximum(
            purchase_matrix.T @ weights - weights[:, None], 0
        ) / (cluster_totals / cluster_totals.sum())
        damping = np.tanh(purchase_counts / 25) * 25 / purchase_counts
        likelihoods = np.exp(
            (np.log(leave_one_out_counts + 15) * purchase_matrix[..., None]).sum(axis=1)
            * damping[:, None]
        )
        weights = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    expected = list(
        zip(range(60), purchase_counts.tolist(), weights.argmax(axis=1).tolist())
    )
    assert_rows(fit_user_clusters(purchases_df, 3, 3, 25, block_purchases), expected)


def test_fit_does_not_shuffle_cluster_weights_per_purchase(spark, written_plans):
    purchases_df = spark.range(200).selectExpr(
        "id div 10 AS user_id", "id % 30 AS sku_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fit_user_clusters(purchases_df, 2, 2, 25)
    shuffle_inputs = [
        columns
        for plan_line, columns in pairwise(written_plans[-1].splitlines())
        if "Exchange" in plan_line
    ]
    inputs_with_weights = [
        columns for columns in shuffle_inputs if "taste_0" in columns
    ]
    assert inputs_with_weights and not [
        columns
        for columns in inputs_with_weights
        if "user_id" in columns and "sku_id" in columns
    ]
