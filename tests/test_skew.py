"""Test that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.rows import make_df
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.operators.keyed import first_per_key
from tillhouse.operators.running import OrderedGroups, max_before, min_after, sum_before
from tillhouse.session import session_settings


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame with key 0 on every third row and a pseudorandom sort column."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS place"
    )


def test_running_aggregates_match_brute_force(spark, small_hot_keys):
    rng = Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(99)]),
            position,
            rng.choice([None, *range(-9, 99)]),
        )
        for position in rng.sample(range(10_000), 600)
    ]
    df = make_df(spark, "key long, place long, value long", rows)
    groups = OrderedGroups.measure(df, "key", ["place"])
    assert sorted(groups.hot.values) == [0, 1]

    def compute_expected(key: int, position: int) -> tuple:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        return (
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    value_col = F.col("value")
    result_df = groups.with_running(
        df, a=sum_before(value_col), b=max_before(value_col), c=min_after(value_col)
    )
    assert_rows(result_df, [row + compute_expected(*row[:2]) for row in rows])


def test_hot_key_is_distributed_across_tasks(spark):
    df = make_skewed_df(spark, 300_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_counts_df = OrderedGroups.measure(df, "key", ["place"]).with_running(
            df, n=sum_before(F.lit(1))
        )
        by_task = (
            running_counts_df.withColumn("task", F.spark_partition_id())
            .where("key = 0")
            .groupBy("task")
        )
        task_stats = collect_rows(by_task.agg(F.count("*"), F.max("n")))
    assert max(count for _, count, _ in task_stats) < 50_000
    assert max(max_running_count for _, _, max_running_count in task_stats) == 99_999


def test_uniform_keys_use_plain_window(spark):
    df = spark.range(100_000).selectExpr("id % 50 AS key", "id")
    assert not OrderedGroups.measure(df, "key", ["id"]).hot


def test_lookup_join_on_deduplicated_table_uses_aqe_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    lookup_df = first_per_key(
        spark.range(1000).selectExpr("id % 900 AS key", "id"), ["key"], ["id"]
    )
    with session_settings(spark, settings):
        joined_df = lookup_join(make_skewed_df(spark, 30_000), lookup_df, "key")
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_distributes_known_hot_key(spark):
    df = make_skewed_df(spark, 90_000)
    lookup_df = spark.range(2).selectExpr("id AS key", "'found' AS name")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(df, lookup_df, "key", hot=HotKeys.find(df, "key"))
        task_stats = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("name"))
        )
    _, row_counts, match_counts = zip(*task_stats)
    assert (sum(row_counts), sum(match_counts)) == (90_000, 30_001) and max(
        row_counts
    ) < 20_000


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_key(make_skewed_df(spark, 100), ["key"], ["place"])
    )
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_as_of_join_matches_brute_force(spark, small_hot_keys):
    rng = Random(2)
    facts = [
        (rng.choice([1, 1, 1, 2, 3, 4, None]), rng.randrange(40)) for _ in range(200)
    ]
    versions = [
        (rng.choice([1, 1, 2, None]), rng.randrange(40), v) for v in range(1, 60)
    ]
    versions.append((3, None, 0))

    def get_version_as_of(key: int | None, time: int) -> tuple | None:
        prior_versions = [
            (v,) for k, t, v in versions if key and k == key and (t is None or t < time)
        ]
        return max(prior_versions, default=None)

    history_df = make_df(spark, "key long, time long, v long", versions)
    history_df = history_df.select("key", "time", F.struct("v").alias("version"))
    joined_df = as_of_join(
        make_df(spark, "key long, time long", facts), history_df, "key", "time"
    )
    assert_rows(joined_df, [(*fact, get_version_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize(("min_orders", "block_skus"), [(3, 4), (2, 1), (1, 9)])
def test_frequent_pairs_match_brute_force(spark, min_orders, block_skus):
    rng = Random(3)
    basket_sizes = [1, 1, 2, 2, 3, 3, 4, 5, 5, 8] * 3 + [20, 20, 35, 40]
    baskets = [sorted(rng.sample(range(40), size)) for size in basket_sizes]
    lines = [
        (order_id, sku) for order_id, basket in enumerate(baskets) for sku in basket
    ]
    sku_support = Counter(sku for _, sku in lines)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    lines_df = make_df(
        spark, "order_id long, sku_id long", lines + lines[:20] + [(None, 1), (1, None)]
    )
    assert_rows(
        find_frequent_pairs(lines_df, min_orders, block_skus).drop("lift"),
        [
            (a, b, n, sku_support[a], sku_support[b])
            for (a, b), n in pair_support.items()
            if n >= min_orders
        ],
    )


def test_two_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS sku_id"
    )
    lines_df = large_baskets_df.union(
        make_df(spark, "order_id long, sku_id long", [(2, 5), (2, 77), (3, 5)])
    )
    assert_rows(find_frequent_pairs(lines_df), [(5, 77, 3, 4, 3, 1.0)])
