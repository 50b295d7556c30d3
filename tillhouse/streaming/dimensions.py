"""Stages that update dimension tables from a change data capture (CDC) stream."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    MAXWELL,
    filter_feed,
    parse_keyed_rows,
    parse_envelopes,
    get_empty_message_rejects,
    extract_envelope_rows,
    parse_typed_rows,
)
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.joins import union_all
from tillhouse.operators.messages import to_rejects
from tillhouse.schemas import LONG
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import ShopInputs
from tillhouse.sources.tables import INITIAL_LOAD_BATCH_ID
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Sink, Stage
from tillhouse.warehouse import Warehouse


def load_dimensions(
    dimensions: Sequence[Dimension], inputs: ShopInputs, warehouse: Warehouse
) -> None:
    """Bootstrap the live dimension tables from the database export, unless already loaded."""

    def load_dimension(dimension: Dimension) -> None:
        export_df = dimension.exported(inputs).withColumn("seq", F.lit(None).cast(LONG))
        warehouse.dimension(dimension).append(export_df, INITIAL_LOAD_BATCH_ID)

    run_concurrently(
        inputs.spark, *(partial(load_dimension, dimension) for dimension in dimensions)
    )


def dimension_stage(
    changes_df: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Upsert a dimension's changes by id.

    Every operation, including a delete, upserts its row, so historical facts can always join to the
    dimension. The row with the highest ``seq`` is kept, so ordering and duplicates do not matter and
    the stage is stateless. For changes without an id, only the declared fields are quarantined,
    which also keeps PII out of the quarantine table.
    """

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        batch.write(*_build_dimension_outputs(batch.keep(df), dimension, warehouse))

    return Stage(progress / dimension.name, changes_df, process_batch)


def feed_dimensions_stage(
    cdc_df: DataFrame,
    dimensions: Sequence[Dimension],
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Upsert several dimensions as in ``dimension_stage``, parsing the Maxwell feed only once.

    Dimension messages that contain no row are also quarantined.
    """

    def process_batch(batch: MicroBatch, envelopes_df: DataFrame) -> None:
        envelopes_df = batch.keep(envelopes_df)
        changes_df = extract_envelope_rows(envelopes_df, MAXWELL)
        outputs = (
            _build_dimension_outputs(
                changes_df,
                dim,
                warehouse,
                get_empty_message_rejects(envelopes_df, dim.source),
            )
            for dim in dimensions
        )
        batch.write(*chain.from_iterable(outputs))

    envelopes_df = parse_envelopes(
        filter_feed(cdc_df, MAXWELL), *(dim.source for dim in dimensions)
    )
    return Stage(
        progress / "-".join(sorted(dim.name for dim in dimensions)),
        envelopes_df.drop("body"),
        process_batch,
    )


def _build_dimension_outputs(
    changes_df: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    *extra_reject_dfs: DataFrame
) -> list[tuple[Sink, DataFrame]]:
    source_args = (dimension.source, dimension.source_schema)
    rejects_df = union_all(
        [
            to_rejects(parse_typed_rows(changes_df, *source_args), "seq"),
            *extra_reject_dfs,
        ]
    )
    return [
        (
            warehouse.dimension(dimension).upsert,
            dimension.with_id(parse_keyed_rows(changes_df, *source_args)),
        ),
        (warehouse.quarantine(dimension.name).append, rejects_df),
    ]
