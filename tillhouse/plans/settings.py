"""Dates, ranges and search terms used by the predefined queries."""

from datetime import UTC, date, datetime

from tillhouse.functions.people import UserLabels

REPORT_DAY = date(2024, 6, 18)
REPORT_OFFSETS = ("+00:00", "+08:00")
CAMPAIGN_START = datetime(2024, 6, 15, 10, tzinfo=UTC)
CAMPAIGN_END = datetime(2024, 6, 18, 20, tzinfo=UTC)
CALENDAR_YEARS = range(2021, 2026)

HOLDOUT_START = date(2024, 6, 22)
EXPORT_DAY = date(2024, 6, 29)
CONSUMER_STOPPED_AT = datetime(2024, 6, 30, tzinfo=UTC)
USER_LABELS = UserLabels(as_of=date(2024, 7, 1))

TOP_BRANDS = 10
TOP_PRODUCTS = 3
HOT_KEY_MIN_SHARE = 0.02

SALE_KEYWORD = "max"
SALE_PAGE = 2
SALE_PAGE_SIZE = 10

TITLE_QUERY = "Vreluna 岚砚"
ACTOR = "Odrin Skavu"
DOCUMENT_PAGE_SIZES = {"desc": 20, "asc": 10}
