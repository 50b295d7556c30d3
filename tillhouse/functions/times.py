"""Date, hour and time slot expressions. All use UTC regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 5
HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def slot_start(timestamp: Column | str) -> Column:
    """Return the start of a timestamp's 5-second slot, the time granularity of the streaming jobs."""
    return floor_time(timestamp, SLOT_SECONDS)


def day_of(timestamp: Column | str, offset_seconds: int = 0) -> Column:
    """Return the date of a timestamp at a fixed UTC offset."""
    epoch_days = F.floor((F.unix_seconds(timestamp) + offset_seconds) / DAY_SECONDS)
    return F.date_from_unix_date(epoch_days.cast("int"))


def hour_number(timestamp: Column | str) -> Column:
    """Return the hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS)) / HOUR_SECONDS)


def format_hour(hour: Column) -> Column:
    """Zero-pad an hour to two digits."""
    return F.lpad(hour.cast("string"), 2, "0")


def hour_label_of(timestamp: Column | str) -> Column:
    """Return the hour of a timestamp as a two-digit string."""
    return format_hour(hour_number(timestamp))


def instant_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def within_days(
    timestamp: str, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a timestamp falls on a single date or within an inclusive date range."""
    exclusive_end = (end_date or start_date) + timedelta(days=1)
    return (F.col(timestamp) >= instant_literal(start_date)) & (
        F.col(timestamp) < instant_literal(exclusive_end)
    )


def utc_offset_seconds(offset: str) -> int:
    """Parse an offset such as ``+08:00`` into seconds east of UTC."""
    match = re.fullmatch(r"([+-])([01][0-9]):([0-5][0-9])", offset)
    if not match:
        raise ValueError(f"Expected a UTC offset such as +08:00, got {offset!r}")
    sign, hours, minutes = match.groups()
    return (-1 if sign == "-" else 1) * (int(hours) * HOUR_SECONDS + int(minutes) * 60)
