"""Skew-tolerant lookup joins and id resolution by natural key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.session import broadcast_bytes
from tallyhouse.sources.literals import create_literal_df

JoinKeys = str | Sequence[str] | Mapping[str, ColumnOrName]
Keys = Sequence[ColumnOrName]

_TINY_ROWS = 1000
_ROW_OVERHEAD_BYTES = 48


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join `table` to `df` in a way that lets Spark split the skewed partitions of `df`.

    `on` names the join keys shared by both sides, or maps each key column of `table` to an
    expression over `df`. Null keys never match, and the table's key columns are dropped from the
    result. `how` is 'left', 'inner', 'semi' or 'anti'.

    No broadcast hint is applied, because these tables grow with the data: Spark broadcasts the
    table if it is small enough and uses a shuffle join otherwise.

    A shuffle sends all null keys to one partition. For a nullable key, pass an id column of `df`
    as `spread_by` to salt those rows and distribute them across partitions.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    aliases = {name: f"_lookup_{name}" for name in on}
    keys, not_null_conditions = {name: as_column(key) for name, key in on.items()}, []
    if spread_by:
        # The id replaces a null key for partitioning only; it must not produce a match.
        not_null_conditions = [key.isNotNull() for key in keys.values()]
        keys = {
            name: F.coalesce(
                key, F.col(spread_by).try_cast(table.schema[name].dataType)
            )
            for name, key in keys.items()
        }
    # AQE splits a skewed partition only if both join sides come directly from a shuffle. A table
    # just grouped by the join key needs no shuffle, which silently disables skew join handling.
    # least(key, key) equals the key, but Spark cannot infer that and adds the shuffle.
    join_conditions = [
        keys[name] == F.least(alias, alias) for name, alias in aliases.items()
    ]
    joined_df = df.join(
        table.withColumnsRenamed(aliases), join_conditions + not_null_conditions, how
    )
    return joined_df.drop(*aliases.values())


def filter_to_matching_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose keys appear in `df`.

    Spark cannot broadcast the left side of a left outer or anti join, so looking up a small batch
    would shuffle the entire large table. With this pre-filter, the large table is only scanned.
    """
    return lookup(table, df.select(*on).distinct(), on, "semi")


def broadcast_if_small(table: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a staged table if its estimated size is within the session threshold.

    Broadcasting avoids shuffling the other side of the join; larger tables use a shuffle join.
    `variable_bytes` is the per-row size of variable-width fields, such as strings and arrays.
    """
    row_bytes = F.lit(variable_bytes) + _ROW_OVERHEAD_BYTES + 8 * len(table.columns)
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(table)
        if total_bytes <= broadcast_bytes(table.sparkSession)
        else table
    )


def inline_if_small(table: DataFrame) -> DataFrame:
    """Return `table` as a literal DataFrame if it has few rows, otherwise unchanged.

    Spark overestimates the size of a small result derived from a large table. AQE would switch to
    a broadcast join at runtime, but only after shuffling the other side of the join.
    """
    head = table.take(_TINY_ROWS + 1)
    return (
        table
        if len(head) > _TINY_ROWS
        else create_literal_df(table.sparkSession, head, table.schema)
    )


def _lookup_grouped(
    df: DataFrame,
    table: DataFrame,
    keys: Keys,
    table_keys: Keys | None,
    agg_expr: Column,
    spread_by: str | None = None,
) -> DataFrame:
    key_names = [f"_key_{i}" for i in range(len(keys))]
    group_keys = zip(key_names, table_keys or keys, strict=True)
    lookup_df = table.groupBy(
        *(as_column(key).alias(name) for name, key in group_keys)
    ).agg(agg_expr)
    return lookup(df, lookup_df, dict(zip(key_names, keys)), spread_by=spread_by)


def resolve_id(
    df: DataFrame,
    table: DataFrame,
    id_column: str,
    keys: Keys,
    table_keys: Keys | None = None,
    into: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Add the smallest id in `table` with a matching natural key, or null if there is no match.

    `keys` are expressions over `df`; pass `table_keys` if the keys differ on the table side.
    `spread_by` salts null keys, as in `lookup`.
    """
    min_id = F.min(id_column).alias(into or id_column)
    return _lookup_grouped(df, table, keys, table_keys, min_id, spread_by)


def flag_key_exists(
    df: DataFrame,
    table: DataFrame,
    into: str,
    keys: Keys,
    table_keys: Keys | None = None,
) -> DataFrame:
    """Add a boolean column `into` indicating whether each row's key exists in `table`."""
    flagged_df = _lookup_grouped(df, table, keys, table_keys, F.lit(True).alias(into))
    return flagged_df.withColumn(into, F.col(into).isNotNull())


def flag_parent_exists(
    df: DataFrame,
    parents: DataFrame,
    into: str,
    id_column: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Like `flag_key_exists`, but skips the aggregation. `id_column` must be unique in `parents`."""
    parent_ids = parents.select(id_column, F.lit(True).alias(into))
    flagged_df = lookup(df, parent_ids, id_column, spread_by=spread_by)
    return flagged_df.withColumn(into, F.col(into).isNotNull())


def is_unresolved_reference(reference_column: str, resolved_id_column: str) -> Column:
    """Return whether an optional reference is non-null but did not resolve to an id."""
    return F.col(reference_column).isNotNull() & F.col(resolved_id_column).isNull()
