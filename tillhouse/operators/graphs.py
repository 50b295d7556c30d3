"""Iterative graph algorithms that link devices through shared users and trace orders to their roots.

Both need a number of iterations roughly logarithmic in the longest path. Each iteration is
materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_if_negative, total
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. Edges are rewired with alternating large-star and small-star steps
    until they form stars (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Each step is an aggregation and a lookup join, so adjacency lists are never collected.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.where("high != low").distinct(), "edges")
    high = F.col("high")
    low = F.col("low")
    smallest = F.col("smallest")

    def with_smallest_neighbour(df: DataFrame, endpoint: str) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy("high").agg(F.min("low")).toDF(endpoint, "smallest"),
            endpoint,
        )

    while True:
        large_star = with_smallest_neighbour(edges, "low").select(
            high,
            F.coalesce(smallest, low).alias("low"),
            smallest.isNotNull().alias("moved"),
        )
        small_star = (
            with_smallest_neighbour(large_star, "high")
            .groupBy(F.when(low == smallest, high).otherwise(low), smallest)
            .agg(F.bool_or(F.col("moved") | (low != smallest)))
        )
        edges = materialize(small_star.toDF("high", "low", "moved"), "edges")
        if edges.where("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def group_linked_devices(parsed_logs: DataFrame) -> DataFrame:
    """Assign each device to a group linked by shared users, with the group's device and user counts."""
    device_logs = parsed_logs.where(F.col("mid") != "")
    links = materialize(
        device_logs.select("mid", F.nullif("uid", F.lit("")).alias("uid")).distinct(),
        "links",
    )
    signed_in = links.where(F.col("uid").isNotNull())
    # Linking a user's devices to one anchor device gives the same components as linking all pairs.
    anchors = signed_in.groupBy("uid").agg(F.min("mid").alias("anchor"))
    roots = connected_components(
        lookup_join(signed_in, anchors, "uid").select("mid", "anchor")
    )
    users_per_anchor = anchors.groupBy(F.col("anchor").alias("mid")).agg(
        F.count("*").alias("users")
    )
    members = (
        links.select("mid")
        .distinct()
        .join(roots.withColumnRenamed("node", "mid"), "mid", "left")
        .select("mid", F.coalesce("root", "mid").alias("group_mid"))
    )
    group_sizes = (
        members.join(users_per_anchor, "mid", "left")
        .groupBy("group_mid")
        .agg(
            F.count("*").alias("device_count"),
            F.sum(F.coalesce("users", F.lit(0))).alias("user_count"),
        )
    )
    return lookup_join(members, group_sizes, "group_mid").select(
        "mid", *group_sizes.columns
    )


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to rows with a unique ``id`` and a ``parent``.

    A root has a null or nonexistent parent. Both columns are null if the parent chain leads
    into a cycle. Uses pointer jumping: each iteration doubles the distance traversed.
    """
    children = nodes.where(F.col("parent").isNotNull()).selectExpr(
        "id", "parent AS ancestor"
    )
    children = lookup_join(
        children, nodes.selectExpr("id AS ancestor"), "ancestor", "left_semi"
    )
    paths = materialize(
        children.selectExpr("id", "ancestor", "1L AS steps", "false AS rooted"), "paths"
    )
    unresolved_count = paths.count()
    while unresolved_count:
        ancestor_paths = paths.toDF(
            "ancestor", "further", "more_steps", "further_rooted"
        )
        extended_paths = lookup_join(
            paths.where("NOT rooted"), ancestor_paths, "ancestor"
        ).selectExpr(
            "id",
            "coalesce(further, ancestor) AS ancestor",
            "steps + coalesce(more_steps, 0) AS steps",
            "coalesce(further_rooted, true) AS rooted",
        )
        paths = materialize(
            paths.where("rooted").union(extended_paths).hint("rebalance"), "paths"
        )
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT rooted").count()
        # Each iteration resolves at least the pending node nearest a root, so no progress means the rest have none.
        if unresolved_count == previous_count:
            break
    is_root = F.col("rooted").isNull()
    has_root = F.col("rooted")
    return nodes.join(paths, "id", "left").select(
        *nodes.columns,
        F.when(is_root, F.col("id")).when(has_root, F.col("ancestor")).alias("root_id"),
        F.when(is_root, 0).when(has_root, F.col("steps")).cast("int").alias("depth"),
    )


def resolve_order_families(orders: DataFrame) -> DataFrame:
    """Return each order with the root order it was split from, and that family's size and total amount."""
    nodes = orders.selectExpr("id", "parent_order_id AS parent", "final_total_amount")
    resolved_orders = resolve_roots(materialize(nodes, "orders"))
    families = resolved_orders.groupBy("root_id").agg(
        F.count("*").alias("family_size"),
        total(null_if_negative("final_total_amount")).alias("family_amount"),
    )
    return lookup_join(resolved_orders, families, "root_id").select(
        "id", "root_id", "depth", "family_size", "family_amount"
    )
