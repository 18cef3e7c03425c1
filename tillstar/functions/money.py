"""Exact arithmetic on monetary amounts stored as doubles.

Doubles are interpreted by their shortest decimal representation, so 1.005 rounds to 1.01 and sums are
independent of row order. Nearly all amounts are a small whole number of cents. These take an integer
fast path that is about three times faster than decimals, and the rest fall back to decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MAX_AMOUNT = 1e15

# One digit below Spark's maximum precision, so adding two values preserves the scale.
DECIMAL_TYPE = "decimal(37,18)"

# Below this threshold, about 10^12 rows can be summed in cents without overflowing 64 bits.
_MAX_FAST_PATH_AMOUNT = 5e4
_CENT = Decimal("0.01")


def is_valid_amount(amount: Column) -> Column:
    """Check that an amount is not NaN, infinite or greater than `MAX_AMOUNT` in magnitude."""
    return F.abs(amount) <= MAX_AMOUNT


def valid_amount_or_null(column: str = "sale_total_price") -> Column:
    """Return the amount in `column`, or null if it is invalid."""
    amount = col(column)
    return when(is_valid_amount(amount), amount)


def _fast_path_cents(amount: Column) -> Column:
    """Convert an amount to cents, or return null if it has fractional cents or is too large for the fast path."""
    cents = rint(amount * 100)
    return when(
        (F.abs(amount) < _MAX_FAST_PATH_AMOUNT) & (cents / 100 == amount),
        cents.cast("bigint"),
    )


def _decimal_to_cents(value: Column) -> Column:
    return (F.round(value, 2) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return (cents * _CENT).cast(DECIMAL_TYPE)


def to_decimal(amount: Column) -> Column:
    """Convert a valid amount to a decimal."""
    return coalesce(from_cents(_fast_path_cents(amount)), amount.cast(DECIMAL_TYPE))


def to_cents(amount: Column) -> Column:
    """Convert a valid amount to integer cents, rounding half away from zero."""
    return coalesce(
        _fast_path_cents(amount), _decimal_to_cents(amount.cast(DECIMAL_TYPE))
    )


def extended_cents(price: Column, quantity: Column) -> Column:
    """Return price times quantity in integer cents, or null if the product is not a valid amount."""
    # Multiplication preserves scale only up to 38 digits of precision; large doubles need fewer decimal places.
    fallback_cents = when(
        F.abs(price) < 1e9, _decimal_to_cents(price.cast("decimal(27,18)") * quantity)
    )
    fallback_cents = fallback_cents.when(quantity == 0, 0).otherwise(
        _decimal_to_cents(price.cast("decimal(26,10)") * quantity)
    )
    return when(
        is_valid_amount(price * quantity),
        coalesce(_fast_path_cents(price) * quantity, fallback_cents),
    )


def exact_sum(amount: Column) -> Column:
    """Aggregate valid amounts into an exact decimal sum, or null if there are none."""
    cents = _fast_path_cents(amount)
    fast_path_sum = from_cents(F.sum(cents))
    fallback_sum = F.sum(when(cents.isNull(), amount).cast(DECIMAL_TYPE)).cast(
        DECIMAL_TYPE
    )
    return coalesce(fast_path_sum + fallback_sum, fast_path_sum, fallback_sum)


def or_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_to_cents(value: Column) -> Column:
    """Round a decimal amount half up to cents, keeping it a decimal."""
    return F.round(value, 2)


def to_report_amount(value: Column) -> Column:
    """Round a decimal amount half up to cents and cast it to double for reporting."""
    return round_to_cents(value).cast("double")


def cents_to_report_amount(cents: Column) -> Column:
    """Convert integer cents to an amount of type double for reporting."""
    return (cents * _CENT).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
