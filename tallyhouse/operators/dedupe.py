"""Deduplicate rows by key.

These use aggregations rather than window functions: partial aggregation runs before the shuffle,
so even a key with a billion rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def deduplicate_feed(feed: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate feed records, keeping one row per `id_column` value."""
    return feed.dropDuplicates([id_column])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in ascending `order`. Null is treated as a regular key value."""
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def most_common_spellings(
    df: DataFrame, name_column: ColumnOrName, key: str, into: str
) -> DataFrame:
    """Deduplicate non-null names case-insensitively.

    Returns the lowercase name as `key` and its most common spelling as `into`.
    """
    spellings = df.select(as_column(name_column).alias(into)).dropna()
    most_common = F.mode(into, deterministic=True)
    return spellings.groupBy(F.lower(into).alias(key)).agg(most_common.alias(into))
