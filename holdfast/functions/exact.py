"""Exact fixed-point arithmetic on values with two decimal places.

Money, latencies and scores are stored as doubles but processed as integer hundredths. This makes
sums independent of partitioning and rounding ties exact. The guarantee holds up to 9e13, beyond
which a double loses cent precision. Larger monetary amounts do not raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    rint,
    signum,
    try_divide,
    try_multiply,
    zeroifnull,
)

_MAX_EXACT_INTEGER = float(2**53)
_MAX_DECIMAL_CENTS = 1e30


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a two-decimal amount to whole hundredths for summing. The type remains double."""
    return rint(as_column(amount) * 100)


def hundredths(value: Column | str) -> Column:
    """Like ``to_cents``, but cast to long. Used for scores, counts and latencies."""
    return to_cents(value).cast("long")


def capped_hundredths(amount: Column | str) -> Column:
    """Like ``hundredths``, but clamps amounts beyond 9e13. Used to compare or rank money."""
    return _clamp(to_cents(amount), _MAX_EXACT_INTEGER).cast("long")


def to_decimal_cents(amount: Column | str) -> Column:
    """Like ``to_cents``, but cast to decimal so totals are exact after subtracting a huge amount.

    Amounts beyond 1e28 are clamped.
    """
    return _clamp(to_cents(amount), _MAX_DECIMAL_CENTS).cast("decimal(38,0)")


def _clamp(value: Column, limit: float) -> Column:
    return signum(value) * least(F.abs(value), lit(limit))


def from_hundredths(scaled_value: Column | str) -> Column:
    return as_column(scaled_value) / 100.0


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to decimal so that products can exceed 64 bits without overflow."""
    return as_column(value).cast("decimal(19,0)")


def amount_sum(scaled_value: Column | str) -> Column:
    """Sum hundredths and convert to an amount. Returns null if all inputs are null."""
    return from_hundredths(F.sum(scaled_value))


def amount_sum_or_zero(scaled_value: Column | str) -> Column:
    return zeroifnull(amount_sum(scaled_value))


def amount_mean(scaled_value: Column | str) -> Column:
    """Return the unrounded mean of non-null hundredths as an amount, or null if there are none."""
    return try_divide(amount_sum(scaled_value), count(scaled_value))


def rounded_mean(scaled_value: Column | str) -> Column:
    """Like ``amount_mean``, rounded to two decimals."""
    return from_hundredths(F.round(avg(scaled_value)))


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide by a positive divisor, rounding towards negative infinity."""
    return div(dividend - pmod(dividend, lit(divisor)), divisor)


def scale_rounded(value: Column, factor: int, divisor: Column | int) -> Column:
    """Round ``value * factor / divisor`` to the nearest integer, with ties away from zero.

    Falls back to slower decimal arithmetic only when the product overflows 64 bits.
    """
    tenths = coalesce(
        div(try_multiply(value, lit(10 * factor)), divisor),
        div(to_wide_decimal(value) * (10 * factor), divisor),
    )
    return div(F.round(tenths, -1), 10)
