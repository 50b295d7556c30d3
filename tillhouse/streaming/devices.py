"""Stages that track device activity in the live log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of, hour_label_of
from tillhouse.operators import logs as app_logs
from tillhouse.operators.keyed import to_changelog
from tillhouse.operators.logs import LATE_AFTER
from tillhouse.operators.messages import to_rejects
from tillhouse.operators.visits import SESSION_GAP, merge_sessions
from tillhouse.schemas import DEVICE_DAY, DEVICE_SESSION, select_fields
from tillhouse.streaming.arrivals import SeenKeys, first_arrival_stage
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Stage, sink_stage
from tillhouse.warehouse import Warehouse

DAU_INDEX = "dau_index"
HOURLY_DEVICES = "hourly_devices"
SESSIONS = "device_sessions"


def dau_index_stages(
    logs: DataFrame, warehouse: Warehouse, progress: Progress
) -> list[Stage]:
    """Index the earliest-arriving launch per device and day, and quarantine invalid logs."""
    launches_df = app_logs.get_launches(logs).withColumnsRenamed(
        {"received_at": "arrived_at", "log_id": "seq"}
    )
    rejects_df = to_rejects(
        app_logs.get_invalid_launches(logs), "log_id", "received_at"
    )

    def process_batch(batch: MicroBatch, first_launches_df: DataFrame) -> None:
        warehouse.dau_index.append(app_logs.to_device_days(first_launches_df), batch.id)

    return [
        first_arrival_stage(
            progress / DAU_INDEX, [launches_df], process_batch, keys=("dt", "mid")
        ),
        sink_stage(
            progress / "dau_rejects", rejects_df, warehouse.quarantine(DAU_INDEX).append
        ),
    ]


def hourly_devices_stage(
    logs: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    allowed_lateness: timedelta = LATE_AFTER,
) -> Stage:
    """Count devices by the hour of their first launch, correcting for late-arriving launches.

    A state table holds the first launch hour per device and day. Each batch is compared with that
    state to produce count deltas: +1 for the new hour and -1 for the old one. Lateness depends only
    on a launch's own event and receive times, so file arrival order does not affect the result.
    """
    progress /= HOURLY_DEVICES

    def get_first_hours(df: DataFrame) -> DataFrame:
        return df.groupBy("dt", "mid").agg(F.min("hr").alias("hr"))

    first_hours_table = progress.table(
        "first_hours",
        select_fields(DEVICE_DAY, "dt", "mid", "hr"),
        get_first_hours,
        "dt",
    )

    def process_batch(batch: MicroBatch, launches_df: DataFrame) -> None:
        launches_df = batch.keep(launches_df)
        is_late = app_logs.is_late(allowed_lateness)
        hours_df = launches_df.where(~is_late).select(
            "dt", "mid", hour_label_of("event_time").alias("hr")
        )
        state_df = first_hours_table.matching(
            hours_df, "mid", before=batch.id
        ).withColumnRenamed("hr", "old_hr")
        updates_df = batch.keep(
            get_first_hours(hours_df)
            .join(state_df, ["dt", "mid"], "left")
            .where("old_hr IS NULL OR hr < old_hr")
        )
        deltas_df = updates_df.selectExpr(
            "dt", "stack(2, hr, 1, old_hr, -1) AS (hr, dau)"
        ).where("hr IS NOT NULL")
        batch.write(
            (first_hours_table.upsert, updates_df),
            (warehouse.hourly_devices.upsert, deltas_df),
            (
                warehouse.late_logs(HOURLY_DEVICES).upsert,
                _to_late_log_counts(launches_df.where(is_late)),
            ),
        )

    return Stage(
        progress,
        app_logs.get_launches(logs).select("dt", "mid", "event_time", "received_at"),
        process_batch,
    )


def session_stage(
    logs: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    gap: timedelta = SESSION_GAP,
    allowed_lateness: timedelta = LATE_AFTER,
) -> Stage:
    """Incrementally update the device sessions table, including sessions that are still open.

    New logs are merged with stored sessions within ``gap`` of them, which are retracted and rewritten.
    A log therefore extends or bridges sessions regardless of when its file arrives.
    """
    progress /= SESSIONS
    valid_df = app_logs.get_valid_logs(logs).select("event_time", "mid", "received_at")
    seen_keys = SeenKeys(progress, valid_df.schema[:2])
    sessions_table = warehouse.device_sessions

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        def update_sessions(new_df: DataFrame) -> None:
            event_time = F.col("event_time")
            gap_interval = F.lit(gap)
            lower_bound = F.timestamp_micros(
                F.lit(
                    new_df.agg(F.unix_micros(F.min(event_time) - gap_interval)).first()[
                        0
                    ]
                )
            )
            bounds_df = new_df.groupBy("mid").agg(
                (F.min(event_time) - gap_interval).alias("since"),
                (F.max(event_time) + gap_interval).alias("until"),
            )
            overlapping_df = bounds_df.join(
                sessions_table.current(before=batch.id).where(
                    F.col("session_end") >= lower_bound
                ),
                "mid",
            )
            overlapping_df = overlapping_df.where(
                "session_end >= since AND session_start <= until"
            ).select(*DEVICE_SESSION.names)
            merged_df = merge_sessions(
                batch.keep(overlapping_df).union(
                    new_df.select("mid", event_time, event_time, F.lit(1))
                ),
                gap,
            )
            sessions_table.upsert(to_changelog(merged_df, overlapping_df), batch.id)

        df = batch.keep(df)
        is_late = app_logs.is_late(allowed_lateness)
        warehouse.late_logs(SESSIONS).upsert(
            _to_late_log_counts(df.where(is_late)), batch.id
        )
        seen_keys.process_new(
            batch,
            batch.keep(df.where(~is_late).drop("received_at").distinct()),
            update_sessions,
        )

    return Stage(progress, valid_df, process_batch)


def _to_late_log_counts(late_logs_df: DataFrame) -> DataFrame:
    return late_logs_df.select(
        day_of("received_at").alias("received_day"), F.lit(1).alias("log_count")
    )
