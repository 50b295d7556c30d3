"""Tiling for all-pairs comparisons within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import store


def replicate_into_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    active_col: str,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Replicate rows so that every pair in a group shares a tile if ``active_col`` is true for either row.

    A group whose total weight is at most ``capacity`` is a single tile. Larger groups are hashed into
    shards of about that weight, with active rows in the first shards, and each active shard forms a
    tile with every other shard. Adds the columns ``shard``, ``low`` and ``high``, the last two being
    the tile's shard ids. Pairs within a single shard belong to the tile where ``low = high``.
    """
    is_active = F.col(active_col)

    def count_shards(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

    oversized_df = df.groupBy(*group_cols).agg(
        count_shards(is_active).alias("actives"),
        count_shards(~is_active).alias("others"),
        F.sum(weight).alias("total"),
    )
    oversized_df = store(
        oversized_df.where(F.col("total") > capacity).drop("total"), "heavy-groups"
    )
    n_active = F.coalesce("actives", F.lit(1))
    n_inactive = F.coalesce("others", F.lit(0))
    id_hash = F.xxhash64(id_col)
    shard = F.when(is_active | (n_inactive == 0), F.pmod(id_hash, n_active)).otherwise(
        n_active + F.pmod(id_hash, n_inactive)
    )
    partner_shards = F.sequence(
        F.lit(0), n_active + F.when(is_active, n_inactive).otherwise(0) - 1
    )
    return (
        df.join(oversized_df, list(group_cols), "left")
        .where(n_active > 0)
        .select(
            *df.columns,
            shard.alias("shard"),
            F.explode(partner_shards).alias("partner")
        )
        .withColumns(
            {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
        )
        .drop("partner")
    )
