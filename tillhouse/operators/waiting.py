"""Time bounds for the stream-stream joins of order headers and lines."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import SLOT_SECONDS, slot_start

_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Wait:
    """A join window that matches rows arriving at most ``seconds`` apart, in either order.

    With ``whole_slots``, arrival times are truncated to the start of their 5-second slot.
    """

    seconds: int
    whole_slots: bool = False

    def allows(self) -> Column:
        """Return whether the header and the line arrived within the join window of each other."""
        gap = self._start("header_arrived_at") - self._start("line_arrived_at")
        return F.abs(gap) <= self.seconds * _MICROS_PER_SECOND

    def is_over(self, arrival_col: str, watermark: Column) -> Column:
        """Return whether the row has expired: no row arriving at or after ``watermark`` can match it."""
        return self._start(
            arrival_col
        ) + self.seconds * _MICROS_PER_SECOND < F.unix_micros(watermark)

    def _start(self, arrival_col: str) -> Column:
        return F.unix_micros(
            slot_start(arrival_col) if self.whole_slots else arrival_col
        )


# A 20-second window that slides by one slot contains rows up to three slots apart.
SLIDING_JOIN_WINDOW = Wait(3 * SLOT_SECONDS, whole_slots=True)
TEN_MINUTE_JOIN_WINDOW = Wait(600)
