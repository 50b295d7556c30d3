"""Deduplication, top-N ranking and changelog helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based rank in ``rank_no``.

    For counts below 1,000, Spark applies the limit within each input partition before the
    shuffle, so a hot key's task receives at most ``count`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= count)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order_by, 1).drop("rank_no")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key, treating null as the oldest."""
    return first_per_key(df, keys, [F.desc_nulls_last(version_col)])


def deduplicate_by_arrival(df: DataFrame) -> DataFrame:
    """Deduplicate on ``id``, keeping the earliest arrival. Later records are dropped even if they differ."""
    return first_per_key(df, ["id"], ["arrived_at"])


def top_rows(
    df: DataFrame, order_by: SortOrder, count: int, offset: int = 0
) -> DataFrame:
    """Return ``count`` rows after skipping ``offset``, with their 1-based overall rank in ``rank_no``.

    Only the ``offset + count`` rows returned by the distributed top-k are ranked.
    """
    if count < 0 or offset < 0:
        raise ValueError("count and offset must not be negative")
    top_df = df.orderBy(*order_by).limit(offset + count)
    ranked_df = top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )
    return ranked_df.where(F.col("rank_no") > offset)


def net_rows(changes: DataFrame) -> DataFrame:
    """Sum ``weight`` (1 for inserts, -1 for retractions) per distinct row, dropping rows that net to zero."""
    value_cols = [name for name in changes.columns if name != "weight"]
    return (
        changes.groupBy(*value_cols)
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )


def to_changelog(inserts: DataFrame, retractions: DataFrame) -> DataFrame:
    """Combine inserts and retractions into a weighted changelog for ``net_rows``."""
    return inserts.withColumn("weight", F.lit(1)).unionByName(
        retractions.withColumn("weight", F.lit(-1))
    )
