"""Exact arithmetic on prices, quantities and totals. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY, MONEY_TOTAL

MAX_QUANTITY_DIGITS = 6


def parse_quantity(text: Column | str) -> Column:
    """Parse a string of one to six digits, ignoring surrounding spaces. Return null if invalid."""
    digits = F.regexp_extract(F.trim(text), rf"\A[0-9]{{1,{MAX_QUANTITY_DIGITS}}}\z", 0)
    return digits.try_cast("long")


def null_if_negative(amount: str) -> Column:
    """Replace negative amounts with null."""
    return F.when(F.col(amount) >= 0, F.col(amount))


def list_amount(price: str, quantity: str) -> Column:
    """Return price times quantity, or null if either is null or the price is negative."""
    return null_if_negative(price) * F.col(quantity).cast(
        f"decimal({MAX_QUANTITY_DIGITS},0)"
    )


def total(amount: Column | str) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace null amounts with 0 and cast to ``MONEY_TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def proportional_share(amount: str, weight: str, total_weight: str) -> Column:
    """Compute ``amount * weight / total_weight`` rounded half up to cents, for non-negative columns.

    A weight of 0 yields 0. Otherwise the share is null if ``total_weight`` is 0 or the result
    overflows ``MONEY``. The division uses integer cents, because decimal division would round twice.
    It uses 64-bit integers where the values fit, which is many times faster than wide decimals.
    """

    def build_division_operands(data_type: str) -> tuple[str, str]:
        amount_cents, weight_cents, total_cents = (
            f"try_cast({name} * 100 AS {data_type})"
            for name in (amount, weight, total_weight)
        )
        return (
            f"try_add(try_multiply({amount_cents}, {weight_cents}), {total_cents} div 2)",
            total_cents,
        )

    bigint_numerator, bigint_denominator = build_division_operands("bigint")
    decimal_numerator, decimal_denominator = build_division_operands("decimal(38,0)")
    cents_sql = f"""
        CASE WHEN {weight} = 0 THEN 0 WHEN {total_weight} > 0 THEN coalesce(
            {bigint_numerator} div {bigint_denominator},
            CASE WHEN {decimal_numerator} < {decimal_denominator} * {10**MONEY.precision} THEN {decimal_numerator} div {decimal_denominator} END)
        END"""
    return F.expr(f"try_cast({cents_sql} * 0.01BD AS {MONEY.simpleString()})")
