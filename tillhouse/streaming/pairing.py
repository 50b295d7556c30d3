"""Streaming stages that join order headers with order lines, buffering rows in state tables.

Unlike Spark's stream-stream join, a ``JoinBuffer`` does not drop late input rows, stores running
totals with each buffered header, and distributes the lines of a skewed order across the cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators import allocation
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import latest_per_key
from tillhouse.operators.messages import to_rejects, encode
from tillhouse.operators.running import OrderedGroups
from tillhouse.operators.waiting import Wait
from tillhouse.schemas import ORDER_WIDE, UNMATCHED_ROW
from tillhouse.sources.tables import KeyedTable
from tillhouse.streaming.arrivals import WatermarkedBatch, first_arrival_stage
from tillhouse.streaming.deadlines import track_deadlines
from tillhouse.streaming.progress import END_OF_INPUT, Progress
from tillhouse.streaming.runtime import Sink, Stage
from tillhouse.warehouse import Warehouse

ALLOCATION = "allocation"
WIDE_TOPIC = "dws_order_wide"

_RUNNING_TOTAL_TYPE = "decimal(38,2)"

OutputBuilder = Callable[[DataFrame], Sequence[tuple[Sink, DataFrame]]]
"""Maps a batch of allocated lines to the (sink, DataFrame) pairs to write."""


def to_wide_messages(sales: DataFrame, schema: StructType = ORDER_WIDE) -> DataFrame:
    """Encode allocated lines as messages, using the later of the header and line arrival times."""
    timestamped_df = sales.withColumn(
        "arrived_at", F.greatest("header_arrived_at", "line_arrived_at")
    )
    return encode(timestamped_df, schema, WIDE_TOPIC)


@dataclass(frozen=True)
class JoinCandidates:
    """A micro-batch's new rows, combined with the buffered rows of the same orders.

    ``headers`` and ``lone_lines`` (the unmatched lines) include an ``is_new`` column.
    """

    headers: DataFrame
    pairs: DataFrame
    lone_lines: DataFrame
    huge_orders: HotKeys


class JoinBuffer:
    """Buffers headers and unmatched lines in two state tables sorted by order id.

    A batch writes its new rows once and reads only the state for its own orders, so its cost does
    not depend on the join window length. Each header stores ``tallies``, running totals over its
    matched lines, the first of which is the line count. The header is rewritten when they change.

    With ``release``, rows are evicted once the stage's watermark passes their join window. Otherwise
    they are retained, so a match is found no matter how far out of order either row is delivered.
    """

    def __init__(
        self,
        progress: Progress,
        wait: Wait,
        tallies: Mapping[str, Column],
        release: bool,
    ) -> None:
        self._progress = progress
        self._wait = wait
        self._tallies = tallies
        self._release = release

    def meet(
        self, batch: WatermarkedBatch, orders: DataFrame, lines: DataFrame
    ) -> JoinCandidates:
        """Join the new and buffered rows. Matched pairs carry the running totals from before this batch."""
        initial_totals = {
            name: F.lit(0).cast(_RUNNING_TOTAL_TYPE) for name in self._tallies
        }
        new_headers = self._admitted(
            batch,
            allocation.prepare_headers(orders).withColumns(initial_totals),
            "header",
        )
        new_lines = self._admitted(batch, allocation.prepare_lines(lines), "line")
        # A header is new only once, so no buffered line is fetched twice.
        headers = self._with_waiting(batch, new_headers, "header", new_lines)
        candidate_lines = self._with_waiting(batch, new_lines, "line", new_headers)
        hot_orders = HotKeys.find(candidate_lines, "order_id")
        joined_df = batch.keep(
            lookup_join(
                candidate_lines, headers.drop("is_new"), "order_id", hot=hot_orders
            )
        )
        is_matched = self._wait.allows().eqNullSafe(True)
        return JoinCandidates(
            headers,
            joined_df.where(is_matched),
            joined_df.where(~is_matched).select(*candidate_lines.columns),
            hot_orders,
        )

    def staying(
        self,
        batch: WatermarkedBatch,
        candidates: JoinCandidates,
        counted_pairs: DataFrame | None = None,
    ) -> list[tuple[Sink, DataFrame]]:
        """Return the state writes that buffer new rows and add ``counted_pairs`` to the running totals."""
        if self._release and batch.clock_micros >= END_OF_INPUT:
            return []
        headers = (
            candidates.headers.where("is_new")
            if counted_pairs is None
            else self._tallied(candidates.headers, counted_pairs)
        )
        lines = candidates.lone_lines.where("is_new AND order_id IS NOT NULL")
        updates_by_side = {
            "header": headers.drop("is_new"),
            "line": lines.drop("is_new"),
        }
        return [
            (self._table(side, df, batch.clock).upsert, df)
            for side, df in updates_by_side.items()
        ]

    def _admitted(self, batch: WatermarkedBatch, df: DataFrame, side: str) -> DataFrame:
        """Add the start of each row's join window. For a late row, it starts at the previous watermark."""
        return df.withColumn(
            f"{side}_waits_from", F.greatest(f"{side}_arrived_at", batch.previous_clock)
        )

    def _with_waiting(
        self,
        batch: WatermarkedBatch,
        new_df: DataFrame,
        side: str,
        other_side_df: DataFrame,
    ) -> DataFrame:
        state_table = self._table(side, new_df, batch.previous_clock)
        flagged_df = new_df.withColumn("is_new", F.lit(True))
        if state_table.is_blank(before=batch.id):
            return flagged_df
        buffered_df = state_table.matching(other_side_df, before=batch.id).where(
            self._stays(side, batch.previous_clock)
        )
        return batch.keep(
            flagged_df.unionByName(buffered_df.withColumn("is_new", F.lit(False)))
        )

    def _tallied(self, headers: DataFrame, counted_pairs: DataFrame) -> DataFrame:
        increments = F.struct(
            *(F.sum(value).alias(name) for name, value in self._tallies.items())
        ).alias("more")
        totals = {
            name: (F.col(name) + F.coalesce(f"more.{name}", F.lit(0))).cast(
                _RUNNING_TOTAL_TYPE
            )
            for name in self._tallies
        }
        joined_df = headers.join(
            counted_pairs.groupBy("order_id").agg(increments), "order_id", "left"
        )
        return (
            joined_df.where("is_new OR more IS NOT NULL")
            .withColumns(totals)
            .select(*headers.columns)
        )

    def _table(self, side: str, df: DataFrame, watermark: Column) -> KeyedTable:
        def merge_state(state_df: DataFrame) -> DataFrame:
            state_df = state_df.where(self._stays(side, watermark))
            needs_dedup = side == "header" and self._tallies
            return (
                latest_per_key(state_df, ["order_id"], next(iter(self._tallies)))
                if needs_dedup
                else state_df
            )

        return self._progress.table(
            f"waiting_{side}s", df.schema, merge_state, "order_id"
        )

    def _stays(self, side: str, watermark: Column) -> Column:
        return (
            ~self._wait.is_over(f"{side}_waits_from", watermark)
            if self._release
            else F.lit(True)
        )


def join_stage(
    orders: DataFrame,
    lines: DataFrame,
    wait: Wait,
    warehouse: Warehouse,
    progress: Progress,
    may_repeat: bool = True,
) -> Stage:
    """Join lines to their headers within the join window and store the wide rows, without validating amounts."""
    progress /= "joined_lines"
    join_buffer = JoinBuffer(progress, wait, tallies={}, release=False)

    def process(
        batch: WatermarkedBatch, new_orders: DataFrame, new_lines: DataFrame
    ) -> None:
        candidates = join_buffer.meet(batch, new_orders, new_lines)
        batch.write(
            (warehouse.joined_lines.append, candidates.pairs),
            *join_buffer.staying(batch, candidates),
        )

    return first_arrival_stage(
        progress, [orders, lines], process, may_repeat=may_repeat
    )


def allocation_stage(
    orders: DataFrame,
    lines: DataFrame,
    wait: Wait,
    build_outputs: OutputBuilder,
    warehouse: Warehouse,
    progress: Progress,
    may_repeat: bool = True,
) -> Stage:
    """Join the streams and allocate each order's payment across its lines in arrival order.

    Pairs that cannot be allocated are quarantined. An order's running totals are evicted with its header.
    """
    join_buffer = JoinBuffer(
        progress / ALLOCATION, wait, allocation.running_total_inputs(), release=True
    )

    def process(
        batch: WatermarkedBatch, new_orders: DataFrame, new_lines: DataFrame
    ) -> None:
        candidates = join_buffer.meet(batch, new_orders, new_lines)
        groups = OrderedGroups.measure(
            candidates.pairs, candidates.huge_orders, allocation.BY_ARRIVAL
        )
        allocated_df = batch.keep(
            allocation.allocate(candidates.pairs, groups, resume=True)
        )
        validated_df = allocation.with_rejection_reason(
            candidates.pairs.drop(*allocation.running_total_inputs())
        )
        rejects = to_rejects(validated_df, "order_detail_id", "line_arrived_at")
        batch.write(
            *build_outputs(allocated_df),
            (warehouse.quarantine(ALLOCATION).append, rejects),
            *join_buffer.staying(batch, candidates, allocated_df),
        )

    return first_arrival_stage(
        progress / ALLOCATION, [orders, lines], process, may_repeat=may_repeat
    )


def unmatched_stage(
    orders: DataFrame,
    lines: DataFrame,
    wait: Wait,
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Store headers and lines that are still unmatched when their join window expires, for later repair."""
    progress /= "unmatched_rows"
    join_buffer = JoinBuffer(progress, wait, tallies={}, release=True)

    def union_sides(headers: DataFrame, lines: DataFrame) -> DataFrame:
        headers = headers.selectExpr(
            "'header'", "order_id AS id", "order_id", "header_arrived_at"
        )
        lines = lines.selectExpr(
            "'line'", "order_detail_id", "order_id", "line_arrived_at"
        )
        return headers.union(lines).toDF(*UNMATCHED_ROW.names)

    def process(
        batch: WatermarkedBatch, new_orders: DataFrame, new_lines: DataFrame
    ) -> None:
        candidates = join_buffer.meet(batch, new_orders, new_lines)
        new_df = union_sides(
            candidates.headers.where("is_new"), candidates.lone_lines.where("is_new")
        )
        matched_df = union_sides(candidates.pairs, candidates.pairs)
        is_expired = wait.is_over("arrived_at", batch.clock)
        batch.write(
            *track_deadlines(
                batch,
                progress,
                new_df,
                matched_df,
                ["id", "side"],
                is_expired,
                warehouse.unmatched_rows.append,
            ),
            *join_buffer.staying(batch, candidates),
        )

    headers = orders.select("id", "create_time", "arrived_at")
    return first_arrival_stage(
        progress, [headers, lines.select("id", "order_id", "arrived_at")], process
    )
