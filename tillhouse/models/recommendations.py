"""Recommend SKUs to each user based on purchases by users in the same cluster.

Clusters (``tastes``) are the components of a mixture model over purchases, fitted by expectation-maximisation.
Every step is linear in the number of purchases: no user-user or SKU-SKU pairs are generated.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import top_per_key
from tillhouse.operators.running import OrderedGroups, sum_before
from tillhouse.session import cached, materialize, session_settings

PURCHASES_PER_BLOCK = 3_000_000

# Pseudo-count of buyers that smooths each SKU's cluster distribution toward the overall distribution.
_PRIOR_BUYERS = 15
# Each user's purchases are split into chunks, sized so that this many fill a block.
_CHUNKS_PER_BLOCK = 100
# Lets DataFrames co-partitioned by block be joined on block and key without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _Blocks:
    """Purchases cached in ``count`` partitions by ``block``, so that joins shuffle only the cluster weights.

    Most users fall in one block, while heavy buyers are salted across several. User and SKU weights
    are therefore shuffled once per block that needs them, rather than once per purchase.
    """

    purchases: DataFrame
    count: int
    of_user: Column

    @classmethod
    @contextmanager
    def hold(
        cls, purchases: DataFrame, users: DataFrame, block_size: int
    ) -> Iterator["_Blocks"]:
        """Partition and cache purchases in one block per core, or more if blocks would exceed ``block_size``."""
        spark = purchases.sparkSession
        num_blocks = max(
            spark.sparkContext.defaultParallelism, ceil(purchases.count() / block_size)
        )
        num_chunks = F.least(
            F.ceil(F.col("purchases") * _CHUNKS_PER_BLOCK / block_size),
            F.lit(num_blocks),
        )

        def get_block_id(chunk: Column) -> Column:
            return F.pmod(F.hash("user_id") + chunk, F.lit(num_blocks)).cast("int")

        block = get_block_id(F.pmod(F.xxhash64("sku_id"), num_chunks)).alias("block")
        partitioned = lookup_join(purchases, users, "user_id").select(
            block, "user_id", "sku_id"
        )
        partitioned = partitioned.repartitionById(
            num_blocks, "block"
        ).sortWithinPartitions("user_id")
        with session_settings(spark, _COPARTITIONED_JOIN_CONF), cached(partitioned):
            # Materialize the cache: the planner only knows its partitioning once it has been computed.
            partitioned.count()
            yield cls(
                partitioned,
                num_blocks,
                F.transform(F.sequence(F.lit(0), num_chunks - 1), get_block_id),
            )

    def join(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join block-partitioned ``df`` to a lookup table with one row per ``block`` and join key."""
        return df.join(
            lookup_df.repartitionById(self.count, "block").hint("shuffle_hash"),
            ["block", key],
        )


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    tastes: int = 16,
    passes: int = 8,
    max_history_weight: float = 25,
) -> DataFrame:
    """Return the ``top_k`` highest-ranked unpurchased SKUs for each user in ``purchases``.

    For a user who has bought *n* SKUs, the first *n* + ``top_k`` in their cluster's ranking are enough
    for an exact result, even for the heaviest buyer. All purchases are used, but the weight of a user's
    history saturates at ``max_history_weight`` purchases, so that the user can still change clusters.
    """
    distinct_purchases = materialize(
        purchases.select("user_id", "sku_id").dropna().distinct(), "purchases"
    )
    users = fit_user_clusters(distinct_purchases, tastes, passes, max_history_weight)
    ranks = F.explode(F.sequence(F.lit(1), F.col("purchases") + top_k)).alias("place")
    # Every user looks up the top ranks of their cluster, so those are hot keys.
    join_key = (F.col("place") * tastes + F.col("taste")).alias("slot")
    user_ranks = users.select("user_id", "taste", ranks).select(
        "user_id", "place", join_key
    )
    ranked_skus = _rank_skus(distinct_purchases, users, tastes).select(
        join_key, "sku_id"
    )
    candidates = lookup_join(
        user_ranks, ranked_skus, "slot", "inner", HotKeys.find(user_ranks, "slot")
    )
    candidates = candidates.join(distinct_purchases, ["user_id", "sku_id"], "left_anti")
    return top_per_key(candidates, ["user_id"], ["place"], top_k).select(
        "user_id", "rank_no", "sku_id"
    )


def fit_user_clusters(
    purchases: DataFrame,
    tastes: int,
    passes: int,
    max_history_weight: float,
    block_size: int = PURCHASES_PER_BLOCK,
) -> DataFrame:
    """Return each user's most likely cluster (``taste``) and purchase count, given distinct purchases.

    ``block_size`` is the approximate maximum number of purchases per task. It trades memory against shuffle volume.
    """
    weight_columns = [f"taste_{cluster}" for cluster in range(tastes)]
    initial_cluster = F.pmod(F.xxhash64("user_id"), F.lit(tastes))
    users = purchases.groupBy("user_id").agg(F.count("*").alias("purchases"))
    users = users.withColumns(
        {
            name: (initial_cluster == i).cast("double")
            for i, name in enumerate(weight_columns)
        }
    )
    with _Blocks.hold(purchases, users, block_size) as blocks:
        for _ in range(passes):
            users = materialize(
                _update_cluster_weights(
                    users, blocks, weight_columns, max_history_weight
                ),
                "tastes",
            )
    best_cluster = (
        F.array_position(
            F.array(*weight_columns), F.array_max(F.array(*weight_columns))
        )
        - 1
    )
    return users.select("user_id", "purchases", best_cluster.alias("taste"))


def _update_cluster_weights(
    users: DataFrame,
    blocks: _Blocks,
    weight_columns: list[str],
    max_history_weight: float,
) -> DataFrame:
    """Run one EM iteration, updating each user's cluster weights from other buyers of the same SKUs."""

    def cluster_exprs(template: str) -> list[Column]:
        return [F.expr(template.format(taste=name)) for name in weight_columns]

    cluster_totals = users.agg(
        *cluster_exprs("1 + coalesce(sum({taste} * purchases), 0)")
    ).first()
    priors = {
        f"overall_{name}": F.lit(total / sum(cluster_totals))
        for name, total in zip(weight_columns, cluster_totals)
    }
    weighted_purchases = blocks.join(
        blocks.purchases,
        users.withColumn("block", F.explode(blocks.of_user)),
        "user_id",
    )
    sku_totals = (
        F.sum(name).over(Window.partitionBy("sku_id")).alias(f"sku_{name}")
        for name in weight_columns
    )
    skus = (
        weighted_purchases.groupBy("block", "sku_id")
        .agg(*cluster_exprs("sum({taste}) AS {taste}"))
        .repartition(blocks.count, "sku_id")
        .select("block", "sku_id", *sku_totals)
    )
    other_buyers = "greatest(sku_{taste} - {taste}, 0) / overall_{taste}"
    damping = (
        f"tanh(count(*) / {max_history_weight}D) * {max_history_weight}D / count(*)"
    )
    scores = cluster_exprs(
        f"sum(ln({other_buyers} + {_PRIOR_BUYERS})) * {damping} AS {{taste}}"
    )
    return (
        blocks.join(weighted_purchases, skus, "sku_id")
        .withColumns(priors)
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), *scores)
        .withColumn("best", F.array_max(F.array(*weight_columns)))
        .select(
            "user_id", "purchases", *cluster_exprs("exp({taste} - best) AS {taste}")
        )
        .withColumn("all_odds", F.expr(" + ".join(weight_columns)))
        .select("user_id", "purchases", *cluster_exprs("{taste} / all_odds AS {taste}"))
    )


def _rank_skus(purchases: DataFrame, users: DataFrame, tastes: int) -> DataFrame:
    """Compute every SKU's rank (``place``) per cluster, by buyers in that cluster, then by total buyers."""
    buyers_per_cluster = F.array(
        *(F.count_if(F.col("taste") == cluster) for cluster in range(tastes))
    )
    skus = (
        lookup_join(purchases, users, "user_id")
        .groupBy("sku_id")
        .agg(buyers_per_cluster.alias("fans"), F.count("*").alias("buyers"))
        .select("sku_id", "buyers", F.posexplode("fans").alias("taste", "fans"))
        .selectExpr("taste", "sku_id", "-fans AS by_fans", "-buyers AS by_buyers")
    )
    groups = OrderedGroups.measure(skus, "taste", ["by_fans", "by_buyers", "sku_id"])
    ranked_skus = groups.with_running(skus, ahead=sum_before(F.lit(1)))
    return ranked_skus.selectExpr("taste", "coalesce(ahead, 0) + 1 AS place", "sku_id")
