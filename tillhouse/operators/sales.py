"""Order history for batch jobs and reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame

from tillhouse.functions.times import within_days
from tillhouse.operators import allocation
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.operators.keyed import deduplicate_by_arrival
from tillhouse.operators.running import OrderedGroups
from tillhouse.operators.waiting import Wait
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import ShopInputs


@dataclass(frozen=True)
class OrderHistory:
    """Deduplicated orders and order lines, and the sales derived from them."""

    inputs: ShopInputs
    chosen_orders: DataFrame | None = None
    candidates: DataFrame | None = None
    candidate_ids: KeyRanges | None = None

    def orders(self) -> DataFrame:
        """Return the deduplicated orders."""
        if self.chosen_orders is not None:
            return self.chosen_orders
        return deduplicate_by_arrival(self.inputs.table("order_info"))

    def lines(self) -> DataFrame:
        """Return the deduplicated order lines with a numeric quantity.

        For a filtered history, this includes all lines of the selected orders and possibly others.
        """
        return allocation.with_numeric_quantity(
            deduplicate_by_arrival(self._line_deliveries)
        )

    def with_orders(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "OrderHistory":
        """Return a copy with ``transform`` applied to the orders before they are joined to their lines."""
        return replace(self, chosen_orders=transform(self.orders()))

    def where(self, condition: Column) -> "OrderHistory":
        """Filter the history to orders matching ``condition``, without shuffling the rest.

        Deduplication keeps the first record per id, and later duplicates may differ from it. So first
        find the ids with any matching record, then deduplicate all records for only those ids.
        """
        raw_orders = self.inputs.table("order_info")
        candidates = raw_orders.where(condition).select("id")
        id_ranges = KeyRanges.of(candidates, "id")
        orders = deduplicate_by_arrival(
            raw_orders.where(id_ranges.hold("id")).join(candidates, "id", "left_semi")
        )
        return OrderHistory(self.inputs, orders.where(condition), candidates, id_ranges)

    def created_on(
        self, start_date: date, end_date: date | None = None
    ) -> "OrderHistory":
        """Filter the history to orders created on one date or within an inclusive date range."""
        return self.where(within_days("create_time", start_date, end_date))

    def pairs(self, how: str = "inner") -> DataFrame:
        """Join order lines to their headers; ``left`` also keeps unmatched lines."""
        lines, hot_keys = run_concurrently(
            self.inputs.spark, self.lines, lambda: self._huge_orders
        )
        return lookup_join(
            allocation.prepare_lines(lines),
            allocation.prepare_headers(self.orders()),
            "order_id",
            how,
            hot_keys,
        )

    def sales(self, pairs: DataFrame | None = None) -> DataFrame:
        """Return the allocatable lines with their amounts, allocated in line id order.

        Pass ``pairs`` to reuse an existing result of ``self.pairs()``.
        """
        pairs = self.pairs() if pairs is None else pairs
        return allocation.allocate(pairs, self._lines_of_orders(allocation.BY_LINE_ID))

    def sales_as_streamed(self, join_window: Wait) -> DataFrame:
        """Reproduce a streaming join's sales: only pairs within ``join_window``, allocated in arrival order."""
        pairs = self.pairs().where(join_window.allows())
        return allocation.allocate(pairs, self._lines_of_orders(allocation.BY_ARRIVAL))

    @cached_property
    def _nearby_lines(self) -> DataFrame:
        """Raw order lines whose order id falls within the candidate id ranges."""
        raw_lines = self.inputs.table("order_detail")
        return (
            raw_lines.where(self.candidate_ids.hold("order_id"))
            if self.candidate_ids
            else raw_lines
        )

    @cached_property
    def _line_deliveries(self) -> DataFrame:
        """All raw records for line ids with at least one record referencing a candidate order."""
        raw_lines = self.inputs.table("order_detail")
        if not self.candidate_ids:
            return raw_lines
        line_ids = self._nearby_lines.join(
            self.candidates.toDF("order_id"), "order_id", "left_semi"
        ).select("id")
        return raw_lines.where(KeyRanges.of(self._nearby_lines, "id").hold("id")).join(
            line_ids, "id", "left_semi"
        )

    @cached_property
    def _huge_orders(self) -> HotKeys:
        return HotKeys.find(self._nearby_lines, "order_id")

    def _lines_of_orders(self, order_by: tuple[str, ...]) -> OrderedGroups:
        return OrderedGroups.measure(
            allocation.prepare_lines(self._nearby_lines), self._huge_orders, order_by
        )
