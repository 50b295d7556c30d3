"""Hot key detection for skewed shuffles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.tillhouse.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 20_000
MAX_HOT_KEYS = 1024

_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The ``values`` of a key column with at least ``threshold`` rows. Falsy if there are none.

    Hot keys are estimated from a sample. They affect only partitioning, never results.
    """

    key: str
    values: tuple[object, ...]
    threshold: float

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys":
        """Find up to ``MAX_HOT_KEYS`` non-null keys with more rows than an average shuffle partition.

        This triggers a Spark job on the key column, so pass the cheapest DataFrame with the same
        key distribution as the data to be processed.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        num_partitions = min(get_shuffle_partitions(spark), MAX_HOT_KEYS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        counts = df.select(key).dropna().sample(fraction, seed=0).rollup(key).count()
        top_counts = counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
        estimates = {value: count / fraction for value, count in top_counts}
        threshold = max(min_rows, estimates.pop(None, 0) / num_partitions)
        return cls(
            key,
            tuple(value for value, size in estimates.items() if size >= threshold),
            threshold,
        )

    def __bool__(self) -> bool:
        return bool(self.values)

    def holds_row(self) -> Column:
        """Return a predicate matching rows with a hot key."""
        return F.col(self.key).isin(*self.values)
