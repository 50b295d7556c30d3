"""Slowly changing dimension (SCD Type 2) history and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import DELETE
from tillhouse.operators.joins import as_of_join, union_all
from tillhouse.operators.running import OrderedGroups, max_before, min_after, sum_before


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, tracked_columns: list[str]
) -> DataFrame:
    """Return one version for each interval in which an id's ``tracked_columns`` were unchanged.

    ``snapshot`` holds the initial rows. ``changes`` holds full rows with a unique ``seq``,
    ``arrived_at`` and ``op``. A delete closes a version without opening a new one. A version is
    valid from the change that opened it to the change that closed it; an unbounded end is null.
    """
    not_deleted = ~F.col("op").eqNullSafe(DELETE)
    states = union_all([snapshot, changes]).select(
        "id",
        "seq",
        "arrived_at",
        F.when(not_deleted, F.struct(*tracked_columns)).alias("state"),
    )
    groups = OrderedGroups.measure(states, "id", ["seq"])
    with_previous = groups.with_running(
        states, previous=max_before(F.struct("seq", "state"))
    )
    transitions = with_previous.where(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    intervals = groups.with_running(
        transitions,
        earlier_spans=sum_before(F.col("state").isNotNull().cast("int")),
        ending=min_after(F.struct("seq", "arrived_at")),
    )
    return intervals.where(F.col("state").isNotNull()).select(
        "id",
        (F.coalesce("earlier_spans", F.lit(0)) + 1).cast("int").alias("version"),
        "state.*",
        F.col("seq").alias("from_seq"),
        F.col("ending.seq").alias("to_seq"),
        F.col("arrived_at").alias("valid_from"),
        F.col("ending.arrived_at").alias("valid_to"),
    )


def with_sku_as_of(
    lines: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    time_column: str,
    columns: list[str],
) -> DataFrame:
    """Add ``columns`` and ``sku_seq`` from the SKU version in effect just before each order line.

    ``snapshot`` holds the SKUs before any ``changes``. ``time_column``, present in both lines and
    changes, determines which changes precede a line; of those, the highest ``seq`` applies.
    """
    versions = union_all([snapshot, changes]).select(
        F.col("id").alias("sku_id"),
        time_column,
        F.struct(F.col("seq").alias("sku_seq"), *columns).alias("version"),
    )
    return as_of_join(lines, versions, "sku_id", time_column).select(
        *lines.columns, "version.*"
    )
