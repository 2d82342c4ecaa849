"""Numeric helpers. Money is stored as integer cents, so sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Prices of this magnitude or more are treated as data entry errors.
IMPLAUSIBLE_PRICE = 1e9


def to_cents(price_column: str) -> Column:
    """Convert a price to cents, rounding half away from zero; null if NaN or implausible."""
    value = col(price_column)
    # trunc(2x) - trunc(x) rounds to the nearest integer and avoids F.round's BigDecimal allocation.
    rounded_cents = (value * 200).cast("long") - (value * 100).cast("long")
    return when(F.abs(value) < IMPLAUSIBLE_PRICE, rounded_cents)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a group's values, optionally filtered by ``where``; return 0 if there are none."""
    if where is not None:
        value = when(where, _to_column(value))
    return coalesce(F.sum(value), lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double; null unless the divisor is positive and finite."""
    divisor = _to_column(divisor)
    return when((divisor > 0) & is_finite(divisor), _to_column(dividend) / divisor)


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def widen_integer(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid 64-bit overflow in multiplication."""
    return _to_column(value).cast("decimal(38,0)")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
