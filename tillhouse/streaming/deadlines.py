"""Stateful timers that emit rows at their deadline unless they are cancelled first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.operators.keyed import to_changelog, net_rows
from tillhouse.schemas import LONG, build_schema
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Sink


def track_deadlines(
    batch: MicroBatch,
    progress: Progress,
    added_df: DataFrame,
    cancelled_df: DataFrame,
    keys: Sequence[str],
    is_due: Column,
    sink: Sink,
) -> list[tuple[Sink, DataFrame]]:
    """Return the outputs that write due rows to ``sink`` and keep pending rows in state for later batches.

    State is written only when a row is added or removed, however many batches it stays pending.
    The first column in ``keys`` must be an integer.
    """
    state_table = progress.table(
        "deadlines", build_schema(added_df.schema, weight=LONG), net_rows, keys[0]
    )
    active_df = added_df.join(cancelled_df, list(keys), "left_anti")
    expired_df = (
        state_table.current(before=batch.id)
        .where(is_due)
        .drop("weight")
        .join(cancelled_df, list(keys), "left_anti")
    )
    retracted_df = state_table.matching(cancelled_df, *keys[1:], before=batch.id).drop(
        "weight"
    )
    return [
        (sink, active_df.where(is_due).unionByName(expired_df)),
        (
            state_table.upsert,
            to_changelog(
                active_df.where(~is_due), expired_df.unionByName(retracted_df)
            ),
        ),
    ]
