"""Join and union helpers that handle key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import MAX_HOT_KEYS, HotKeys
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.operators.running import OrderedGroups, max_before
from tillhouse.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 8
_PARTITION_COUNT_UPPER_BOUND = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique join keys.

    Known ``hot`` keys are salted: their rows are spread across all partitions, and the matching
    lookup row is replicated for each salt.

    Otherwise Spark broadcasts the lookup table if it is small enough, or splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not true of a table
    just deduplicated on the join key. ``coalesce`` merges no partitions here; it only makes Spark
    discard the known partitioning.
    """
    if not hot:
        return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), key, how)
    salts_per_hot_key = _SALTS_PER_PARTITION * min(
        get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS
    )
    num_salts = F.when(hot.holds_row(), salts_per_hot_key).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def filter_referenced_rows(
    table: DataFrame,
    key: str,
    referencing_df: DataFrame,
    foreign_key: str | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Filter ``table`` to the rows referenced by ``referencing_df``.

    ``key`` must be an integer, date or timestamp column; ``also`` lists additional join columns.
    The key ranges are pushed down to the scan, enabling data skipping if the table is stored in key
    order. When ``referencing_df`` is small, as in a micro-batch, Spark then broadcasts its keys.
    A direct left or anti join against a large table would shuffle the whole table.
    This triggers a Spark job on ``referencing_df``, and evaluating the result reads it again.
    """
    keys = referencing_df.select(F.col(foreign_key or key).alias(key), *also)
    return table.where(KeyRanges.of(keys, key).hold(key)).join(
        keys.distinct(), keys.columns, "left_semi"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``version``: the latest version of each row's key that took effect before the row's time.

    ``versions`` has the columns ``key``, ``time_col`` and ``version``, a struct that sorts newest
    last. A null time means the version applies from the start. Both inputs are unioned into one
    timeline, so the cost is linear in a key's rows and versions. Both are read more than once.
    """
    has_key = F.col(key).isNotNull()
    probe_rows = df.where(has_key).select(
        key, time_col, F.struct(*df.columns).alias("row")
    )
    timeline = union_all([probe_rows, versions.where(has_key)])
    timeline = timeline.withColumn("is_version", F.col("row").isNull())
    groups = OrderedGroups.measure(timeline, key, [time_col, "is_version"])
    versioned_df = (
        groups.with_running(timeline, in_force=max_before(F.col("version")))
        .where(~F.col("is_version"))
        .select("row.*", F.col("in_force").alias("version"))
    )
    return union_all([versioned_df, df.where(~has_key)])
