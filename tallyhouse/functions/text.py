"""String column helpers for names, labels and word tokenisation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def lowercase_columns(*columns: ColumnOrName) -> list[Column]:
    """Lowercase the columns for use as case-insensitive keys."""
    return [F.lower(column) for column in columns]


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", as_column(text))


def code_to_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label; null for unmapped codes."""
    return F.coalesce(
        *(F.when(as_column(code) == key, label) for key, label in labels.items())
    )


def ordinal_position(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in `levels`; 0 if not found, null for null input."""
    return F.array_position(F.lit(list(levels)), as_column(value)).cast("int")


def split_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words (runs of letters and decimal digits), preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def extract_search_terms(text: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Return the distinct words in `text`, excluding stop words, sorted by code point."""
    return F.sort_array(F.array_except(split_words(text), F.lit(list(stop_words))))
