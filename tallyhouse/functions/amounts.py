"""Exact arithmetic and formatting for money and litres. Always rounds half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
LITRES = "decimal(18,3)"
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def sum_litres(litres: ColumnOrName) -> Column:
    """Sum quantities in litres, returning 0 if there are none."""
    return F.coalesce(F.sum(litres), F.lit(0)).cast(LITRES)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a float is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < float("inf")


def to_cents(price: ColumnOrName) -> Column:
    """Convert a finite floating-point price to integer cents for fast, exact sums.

    Rounding by the decimal representation, so that 2.675 gives 268, requires a slow decimal
    cast. That path is used only when the nearest cent is ambiguous.
    """
    scaled = as_column(price) * 100
    is_unambiguous = (F.abs(scaled - F.rint(scaled)) < 0.25) & (F.abs(scaled) < 1e14)
    exact_cents = (as_column(price).cast(MONEY) * 100).cast("bigint")
    return F.when(is_unambiguous, F.rint(scaled).cast("bigint")).otherwise(exact_cents)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal monetary amount."""
    return (as_column(cents) * Decimal("0.01")).cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two decimals without double rounding; null if the denominator is 0.

    Spark rounds wide decimal division to six places, and rounding that again can be off by one
    in the last digit. Truncating the quotient one digit past `decimals` resolves ties exactly.
    """
    scaled = numerator * 10 ** (decimals + 1)
    truncated = F.call_function("div", scaled, F.when(denominator != 0, denominator))
    return F.round(truncated * F.lit(Decimal(1).scaleb(-decimals - 1)), decimals)


def format_with_thousands(amount: ColumnOrName, decimals: int) -> Column:
    """Format an amount like '1,234.50'. Rounds first, as `format_number` rounds half to even."""
    return F.format_number(F.round(amount, decimals), decimals)


def format_percent(part: Column, total: Column) -> Column:
    """Format `part / total` as a percentage like '0.1250 %'; null if `total` is 0."""
    return F.concat(rounded_ratio(part * 100, total, 4).cast("string"), F.lit(" %"))


def format_size(size_in_bytes: ColumnOrName) -> Column:
    """Format a byte count like '575 MB', using the largest unit with a value of at least 10."""
    size = as_column(size_in_bytes)
    formatted_sizes = [
        F.when(
            size >= (10 * 1024**power if power else 0),
            F.format_string(f"%d {unit}", F.round(size / 1024**power).cast("bigint")),
        )
        for power, unit in enumerate(SIZE_UNITS)
    ]
    return F.coalesce(*reversed(formatted_sizes))
