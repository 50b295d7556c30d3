"""Per-key running aggregates that spread hot keys across tasks.

A window function sorts all rows of a key in one task. Here, a key with more rows than an average
shuffle partition is split into contiguous slices. Each slice is windowed separately, then combined
with the aggregate of the preceding slices. Split points affect only performance, never results.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.hot_keys import MAX_HOT_KEYS, HotKeys

_SLICES_PER_PARTITION = 8
_MAX_SPLIT_POINTS = MAX_HOT_KEYS * _SLICES_PER_PARTITION


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate as a window expression."""
        sort_cols = [
            F.desc_nulls_last(name) if self.backwards else name for name in order_by
        ]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; null if there are no values."""
    return RunningAggregate(value, F.sum, operator.add)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null if there are no values."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the following rows; null if there are no values."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


@dataclass(frozen=True)
class OrderedGroups:
    """A window specification that partitions by ``hot.key``, sorts by ``order`` and slices hot keys."""

    hot: HotKeys
    order: Sequence[str]
    slice_number: Column | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str | HotKeys, order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Sample ``rows`` for split points, first detecting the hot keys if ``key`` is a column name."""
        hot_keys = key if isinstance(key, HotKeys) else HotKeys.find(rows, key)
        if not hot_keys:
            return cls(hot_keys, order_by)
        sort_key = F.struct(hot_keys.key, *order_by)
        candidates = rows.where(hot_keys.holds_row()).select(sort_key.alias("cut"))
        split_points = candidates.sample(
            min(1.0, _SLICES_PER_PARTITION / hot_keys.threshold), seed=1
        )
        return cls(
            hot_keys,
            order_by,
            _count_split_points_up_to(sort_key, split_points.limit(_MAX_SPLIT_POINTS)),
        )

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates to ``rows``."""
        key, is_hot = self.hot.key, self.hot.holds_row()
        if not self.hot:
            return rows.withColumns(self._windows(aggregates, [key]))
        slice_keys = [key, "_slice"]
        sliced_df = rows.withColumn("_slice", F.when(is_hot, self.slice_number))
        slice_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        )
        prefix_aggs = (
            agg.over(F.col(name), [key], ["_slice"]).alias(name)
            for name, agg in aggregates.items()
        )
        prefixes = sliced_df.where(is_hot).groupBy(*slice_keys).agg(*slice_aggs)
        prefixes = prefixes.select(*slice_keys, F.struct(*prefix_aggs).alias("_start"))

        def combine_with_prefix(name: str, agg: RunningAggregate) -> Column:
            prefix = F.col("_start")[name]
            partial = F.col(name)
            return F.coalesce(agg.combine(prefix, partial), prefix, partial).alias(name)

        # The broadcast has one row per slice: at most MAX_HOT_KEYS + _MAX_SPLIT_POINTS.
        return (
            sliced_df.repartition(*slice_keys)
            .withColumns(self._windows(aggregates, slice_keys))
            .join(F.broadcast(prefixes), slice_keys, "left")
            .select(
                *rows.columns,
                *(combine_with_prefix(name, agg) for name, agg in aggregates.items())
            )
        )

    def _windows(
        self, aggregates: dict[str, RunningAggregate], keys: list[str]
    ) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, keys, self.order)
            for name, agg in aggregates.items()
        }


def _count_split_points_up_to(sort_key: Column, split_points: DataFrame) -> Column:
    """Count the split points at or before ``sort_key``, using binary search over a constant array."""
    summary = split_points.agg(F.to_json(F.collect_list("cut")), F.count("*"))
    points_json, num_points = summary.first()
    sorted_points = F.sort_array(
        F.from_json(F.lit(points_json), ArrayType(split_points.schema["cut"].dataType))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_points, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(max(num_points, 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
