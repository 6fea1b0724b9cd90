"""Exact monetary sums and exactly rounded ratios.

The feeds store money as doubles with at most two decimal places. Floating-point sums depend on row order, so
amounts are summed as integer cents, which is exact and deterministic. Sums use 38-digit decimals because a single
extreme amount or latency would overflow 64 bits. Totals up to 1e28 are supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, rint, signum, try_divide, when

from matinee.functions.columns import as_column

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"
# Below this limit, double and bigint arithmetic gives the same integers as decimal arithmetic and is much faster.
_FAST_PATH_LIMIT = 10**15


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    amount = as_column(amount)
    fast_path_cents = (
        rint(amount.cast("double") * 100).cast("bigint").cast(_INTEGRAL_DECIMAL_TYPE)
    )
    use_fast_path = amount.between(-_FAST_PATH_LIMIT // 100, _FAST_PATH_LIMIT // 100)
    return when(use_fast_path, fast_path_cents).otherwise(
        (amount.cast("decimal(34,2)") * 100).cast(_INTEGRAL_DECIMAL_TYPE)
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    cents = as_column(cents)
    exact_amount = (cents.cast(_INTEGRAL_DECIMAL_TYPE) / 100).cast("double")
    return when(
        cents.between(-_FAST_PATH_LIMIT, _FAST_PATH_LIMIT), cents.cast("bigint") / 100
    ).otherwise(exact_amount)


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of an amount in cents, or null if there are no non-null values."""
    return F.sum(to_cents(amount))


def sum_money(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of an amount, or null if there are no non-null values."""
    return from_cents(sum_cents(amount))


def sum_integers(column: Column | str) -> Column:
    """Aggregate: return the exact sum of unbounded integers, or null if there are no non-null values."""
    return F.sum(as_column(column).cast(_INTEGRAL_DECIMAL_TYPE))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact quotient of two integers, rounded half up to two decimal places.

    A denominator that is null or below 1 is treated as 1. The same applies to ``rounded_percentage`` and
    ``rounded_mean_from_cents``.
    """
    return _divide_and_round_cents(numerator, 100, denominator)


def rounded_percentage(part: Column | str, whole: Column | str) -> Column:
    """Return one integer as an exact percentage of another, rounded half up to two decimal places."""
    return _divide_and_round_cents(part, 10_000, whole)


def rounded_mean_from_cents(cents: Column | str, count: Column | str) -> Column:
    """Return ``cents / count`` converted from hundredths to units, rounded half up to two decimal places."""
    return _divide_and_round_cents(cents, 1, count)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient of two numbers of any type, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100.0, whole)


def _divide_and_round_cents(
    numerator: Column | str, factor: int, denominator: Column | str
) -> Column:
    """Round ``numerator * factor / denominator`` half away from zero to an integer, then divide by 100."""
    numerator, denominator = as_column(numerator), greatest(
        as_column(denominator), lit(1)
    )

    def round_magnitude(dtype: str) -> Column:
        dividend = 2 * factor * F.abs(numerator.cast(dtype)) + denominator.cast(dtype)
        divisor = 2 * denominator.cast(dtype)
        return (dividend - dividend % divisor) / divisor / 100

    use_fast_path = numerator.between(
        -_FAST_PATH_LIMIT // factor, _FAST_PATH_LIMIT // factor
    ) & (denominator < _FAST_PATH_LIMIT)
    magnitude = when(use_fast_path, round_magnitude("bigint")).otherwise(
        round_magnitude(_INTEGRAL_DECIMAL_TYPE).cast("double")
    )
    # Adding zero normalizes -0.0 to 0.0.
    return signum(numerator) * magnitude + 0.0
