"""Strict parsing of typed values from strings. Invalid values return null and never raise.

Spark's casts alone are too lenient for manually entered corrections: they accept '1e3' as a
number and '2026' as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET = r"[+-][0-9]{2}(:[0-9]{2})?"


def is_number(text: Column) -> Column:
    """Check whether `text` is digits with an optional sign, fraction and surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse `text` as `decimal_type`, rounding half up; null on invalid input or overflow."""
    return F.when(is_number(text), F.trim(text).try_cast(decimal_type))


def parse_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' with an optional +/-HH or +/-HH:MM offset, defaulting to UTC."""
    trimmed = F.trim(text)
    with_offset = F.when(
        trimmed.rlike(rf"\A{_TIMESTAMP}{_UTC_OFFSET}\z"), trimmed
    ).when(trimmed.rlike(rf"\A{_TIMESTAMP}\z"), F.concat(trimmed, F.lit("Z")))
    return with_offset.try_cast("timestamp")
