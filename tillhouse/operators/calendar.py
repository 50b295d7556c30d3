"""The shop's date dimension and holidays."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of

# Days of the week that the shop's calendar flags as workdays (Sunday = 1).
FRIDAY_AND_SATURDAY = (6, 7)

PLAUSIBLE_YEARS = (1970, 2099)


def get_years_in_use(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each distinct ``year`` within ``PLAUSIBLE_YEARS`` that has an order or a holiday range."""
    years = orders.select(F.year(day_of("create_time")).alias("year")).union(
        holidays.select("year_id")
    )
    return years.where(F.col("year").between(*PLAUSIBLE_YEARS)).distinct()


def explode_years_to_days(years: DataFrame) -> DataFrame:
    """Explode each ``year`` into one row per day, as ``dt``."""
    first_day = F.make_date("year", F.lit(1), F.lit(1))
    last_day = F.make_date("year", F.lit(12), F.lit(31))
    return years.select(F.explode(F.sequence(first_day, last_day)).alias("dt"))


def with_calendar_columns(
    days: DataFrame, workdays: Collection[int] = FRIDAY_AND_SATURDAY
) -> DataFrame:
    """Add calendar columns derived from ``dt``. Weeks are ISO weeks."""
    return days.withColumns(
        {
            "date_id": F.year("dt") * 10000 + F.month("dt") * 100 + F.dayofmonth("dt"),
            "week_id": F.weekofyear("dt"),
            "week_day": F.dayofweek("dt"),
            "day": F.dayofmonth("dt"),
            "month": F.month("dt"),
            "quarter": F.quarter("dt"),
            "year": F.year("dt"),
            "is_workday": F.dayofweek("dt").isin(*workdays).cast("int"),
        }
    )


def tag_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_id``: the lowest id among that year's holiday ranges containing the date, or 0."""
    join_condition = (F.col("year") == F.col("year_id")) & F.col("date_id").between(
        F.col("start_date_id"), F.col("end_date_id")
    )
    return (
        calendar.join(holidays, join_condition, "left")
        .groupBy(*calendar.columns)
        .agg(F.coalesce(F.min("holiday_id"), F.lit(0)).alias("holiday_id"))
    )
