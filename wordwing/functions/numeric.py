"""Arithmetic and null-handling helpers shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide using integer arithmetic, truncating toward zero; null when ``divisor`` is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this pushes down to the scan."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in names))


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return zero_if_null(F.sum(value))


def sums(*names: str) -> list[Column]:
    """Return the sum of each named column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]
