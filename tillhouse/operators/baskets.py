"""Market basket analysis of SKUs bought together. A basket is the set of SKUs in one order.

Enumerating the pairs of a huge basket would dominate the runtime, and is unnecessary. Two SKUs that
share *n* baskets still share one after excluding each SKU's *n - 1* largest (the prefix filter
of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Candidate
pairs therefore come only from the remaining baskets, and the excluded baskets are only probed to
complete the counts. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import top_per_key
from tillhouse.session import materialize, get_shuffle_partitions

SKUS_PER_BLOCK = 64

_PAIR_COLUMNS = ("sku_a", "sku_b")


def find_frequent_pairs(
    lines: DataFrame, min_orders: int = 3, block_size: int = SKUS_PER_BLOCK
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least ``min_orders`` baskets, with their lift.

    Baskets with more than ``block_size`` SKUs count as large. This only affects performance.
    """
    items = materialize(
        lines.select("order_id", "sku_id").dropna().distinct(), "baskets"
    )
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    basket_items = lookup_join(
        items, basket_sizes.where("size > 1"), "order_id", "inner"
    )
    basket_items = basket_items.withColumn("basket", F.struct("size", "order_id"))
    large_basket_items = basket_items.where(F.col("size") > block_size)
    excluded_baskets = (
        top_per_key(large_basket_items, ["sku_id"], [F.desc("basket")], min_orders - 1)
        .groupBy("sku_id")
        .agg(
            F.min("basket").alias("smallest"),
            F.collect_list("order_id").alias("order_ids"),
        )
        .select("sku_id", F.struct("smallest", "order_ids").alias("aside"))
    )
    support = items.groupBy("sku_id").agg(F.count("*").alias("orders"))
    frequent_skus = support.where(F.col("orders") >= min_orders)
    skus = materialize(
        frequent_skus.join(excluded_baskets, "sku_id", "left"), "frequent-skus"
    )

    prefix_items = lookup_join(basket_items, skus, "sku_id", "inner").where(
        "aside IS NULL OR basket < aside.smallest"
    )
    pairs = _count_pairs(prefix_items, block_size)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            skus.toDF(f"sku_{side}", f"orders_{side}", f"aside_{side}"),
            f"sku_{side}",
        )
    support_product = F.col("orders_a").cast("double") * F.col("orders_b")
    basket_count = basket_sizes.agg(F.count("*").cast("double")).scalar()
    return _add_large_basket_counts(pairs, large_basket_items, min_orders).select(
        *_PAIR_COLUMNS,
        "pair_orders",
        "orders_a",
        "orders_b",
        (F.col("pair_orders") * basket_count / support_product).alias("lift"),
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets containing each pair, as ``shared``.

    Each basket is hashed into blocks, and each pair of blocks forms its own group. This keeps
    groups small and distributes a large basket across the cluster.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    block, sku = F.col("block"), F.col("sku_id")
    replicated_items = basket_items.select(
        "order_id",
        "sku_id",
        F.pmod(F.xxhash64("sku_id"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    ).withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    # Use a fixed partition count, since Spark would size partitions before the explode multiplies the rows.
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    group_keys = ("order_id", "left", "right")
    return (
        replicated_items.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(
            *(
                F.collect_list(F.when(block == F.col(side), sku)).alias(f"{side}_skus")
                for side in group_keys[1:]
            )
        )
        .withColumn("one", F.explode("left_skus"))
        .withColumn("other", F.explode("right_skus"))
        .where("left != right OR one < other")
        .groupBy(
            F.least("one", "other").alias("sku_a"),
            F.greatest("one", "other").alias("sku_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, min_orders: int
) -> DataFrame:
    """Add co-occurrences in excluded baskets, and keep the pairs that reach ``min_orders``.

    Only one SKU's exclusion list needs probing: the SKU with the lower cutoff (its smallest
    excluded basket) lists every shared basket that has not been counted yet.
    """
    excluded = F.least("aside_a", "aside_b")
    other_sku = F.when(excluded == F.col("aside_a"), F.col("sku_b")).otherwise(
        F.col("sku_a")
    )
    upper_bound = F.col("shared") + F.coalesce(
        F.array_size(excluded["order_ids"]), F.lit(0)
    )
    group_keys = (*_PAIR_COLUMNS, "shared", "orders_a", "orders_b")
    probes = pairs.where(upper_bound >= min_orders).select(
        *group_keys,
        other_sku.alias("sku_id"),
        F.explode_outer(excluded["order_ids"]).alias("order_id"),
    )
    return (
        probes.join(large_basket_items, ["order_id", "sku_id"], "left")
        .groupBy(*group_keys)
        .agg((F.col("shared") + F.count("basket")).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
