"""Age calculation and demographic labels used to group users in reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class UserLabels:
    """Age group and gender labels, with ages computed at ``as_of`` or, if unset, each order's date.

    The default thresholds and labels match the shop's dashboards. Age 20 falls in the middle
    group, and every gender code other than ``M`` maps to the female label.
    """

    as_of: date | None = None
    young_below: int = 20
    senior_above: int = 30
    young: str = "20岁及以下"
    middle: str = "21岁到30岁"
    senior: str = "30岁以上"
    male: str = "男"
    female: str = "女"

    def age(self, birthday: str = "birthday", day: Column | None = None) -> Column:
        """Compute age in 365-day years, truncated towards zero, at ``as_of``, else ``day``, else today."""
        if self.as_of:
            day = F.lit(self.as_of)
        elif day is None:
            day = day_of(F.current_timestamp())
        return (F.datediff(day, birthday) / DAYS_PER_YEAR).cast("int")

    def age_group(
        self, birthday: str = "birthday", day: Column | None = None
    ) -> Column:
        """Return the age group label, or null if the birthday is null."""
        age = self.age(birthday, day)
        return (
            F.when(age < self.young_below, self.young)
            .when(age > self.senior_above, self.senior)
            .when(age.isNotNull(), self.middle)
        )

    def gender_name(self, gender: str = "gender") -> Column:
        """Map a gender code to its label."""
        return F.when(F.col(gender) == "M", self.male).otherwise(self.female)
