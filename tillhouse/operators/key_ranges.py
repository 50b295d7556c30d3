"""Turning the keys of some rows into a filter that a Parquet scan can use."""

from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import DATE, LONG, TIMESTAMP

MAX_RANGES = 16

_MAX_BUCKETS = 1024
_WIDENING_BITS = 10
# For each type of key: how it becomes an integer and back, and how many low bits a bucket first spans.
_INTEGER_CONVERSIONS = {
    LONG: ("bigint", "bigint", 10),
    DATE: ("unix_date", "date_from_unix_date", 0),
    TIMESTAMP: ("unix_micros", "timestamp_micros", 30),
}


@dataclass(frozen=True)
class KeyRanges:
    """At most ``MAX_RANGES`` ranges, each a first and a last key in SQL, that hold some keys and few others.

    The widest gaps between the keys are left out. So one old key in a batch of new ones does not
    make a scan read all that lies between.
    """

    bounds: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeyRanges":
        """The ranges of the rows' non-null keys. This runs a job, or a few if the keys are scattered."""
        encode, decode, first_bits = _INTEGER_CONVERSIONS[rows.schema[key].dataType]
        numbers = rows.selectExpr(f"bigint({encode}(`{key}`)) AS number").where(
            "number IS NOT NULL"
        )
        for bits in count(first_bits, _WIDENING_BITS):
            buckets = numbers.groupBy(F.shiftright("number", bits)).agg(
                F.min("number"), F.max("number")
            )
            spans = sorted(
                bucket[1:] for bucket in buckets.limit(_MAX_BUCKETS + 1).collect()
            )
            if len(spans) <= _MAX_BUCKETS:
                break
        by_gap = sorted(
            range(1, len(spans)),
            key=lambda place: spans[place - 1][1] - spans[place][0],
        )
        cuts = pairwise(sorted({0, *by_gap[: MAX_RANGES - 1], len(spans)}))
        return cls(
            tuple(
                (f"{decode}({spans[first][0]})", f"{decode}({spans[end - 1][1]})")
                for first, end in cuts
            )
        )

    def hold(self, key: str) -> Column:
        """Whether a column's value lies in one of the ranges."""
        return F.expr(
            " OR ".join(
                f"`{key}` >= {low} AND `{key}` <= {high}" for low, high in self.bounds
            )
            or "false"
        )
