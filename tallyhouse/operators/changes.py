"""Inserts, updates and deletes as transforms of immutable tables.

Inserts return the rows to append. Updates and deletes return the new table together with the
affected rows, like SQL's RETURNING clause.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.lookup import Keys, lookup


class ChangeResult(NamedTuple):
    """The table after an update or delete, and the affected rows."""

    table: DataFrame
    affected: DataFrame


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Keys) -> DataFrame:
    """Return the source rows whose key is not in `target`, without deduplicating them."""
    join_keys = {f"_key_{i}": as_column(key) for i, key in enumerate(keys)}
    existing_keys = target.select(*(key.alias(name) for name, key in join_keys.items()))
    return lookup(source, existing_keys, join_keys, "anti")


def insert_ignore(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first source row for each key not in `target`, keeping non-null keys unique."""
    return insert_if_absent(target, first_per_key(source, keys, order), keys)


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> ChangeResult:
    """Update the rows matching `condition`. All assignments are evaluated on the original row."""
    updated_columns = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return ChangeResult(
        target.withColumns(updated_columns),
        target.filter(condition).withColumns(dict(assignments)),
    )


def update_from(target: DataFrame, updates: DataFrame, key: str) -> ChangeResult:
    """Overwrite columns with the non-null values of `updates`, which must have one row per key."""
    aliases = {name: f"_new_{name}" for name in updates.columns if name != key}
    flagged_df = updates.withColumnsRenamed(aliases).withColumn("_patched", F.lit(True))
    assignments = {name: F.coalesce(alias, name) for name, alias in aliases.items()}
    result = update_where(
        lookup(target, flagged_df, key), F.col("_patched"), assignments
    )
    return ChangeResult(*(df.select(*target.columns) for df in result))


def delete_where(target: DataFrame, condition: Column) -> ChangeResult:
    """Delete the rows matching `condition`. Rows where it evaluates to null are kept."""
    return ChangeResult(
        target.filter(~condition | condition.isNull()), target.filter(condition)
    )


def delete_by_key(target: DataFrame, deletes: DataFrame, key: str) -> ChangeResult:
    """Delete the rows whose `key` appears in `deletes`."""
    keys = deletes.select(key).distinct()
    return ChangeResult(
        lookup(target, keys, key, "anti"), lookup(target, keys, key, "semi")
    )


def apply_defaults(df: DataFrame, **defaults: object) -> DataFrame:
    """Fill null values and missing columns with a default value or expression."""

    def fill_default(name: str, default: Column) -> Column:
        if name not in df.columns:
            return default
        return F.coalesce(name, default.cast(df.schema[name].dataType))

    return df.withColumns(
        {name: fill_default(name, F.lit(value)) for name, value in defaults.items()}
    )


def apply_generated(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add generated columns, raising `ValueError` if `df` already contains any of them."""
    if supplied_columns := sorted(set(expressions) & set(df.columns)):
        raise ValueError(f"generated columns cannot be supplied: {supplied_columns}")
    return df.withColumns(expressions)


def add_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column if it does not already exist."""
    return table if name in table.columns else table.withColumn(name, value)
