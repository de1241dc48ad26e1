"""Assign ordered, gapless ids and row numbers without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.lookup import inline_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

# monotonically_increasing_id() stores the row index in this many low bits, the partition id above.
_PARTITION_BIT = 33


def max_id(table: DataFrame, id_column: str) -> Column:
    """Return the maximum id as a scalar subquery, defaulting to 0 for an empty table."""
    return table.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("bigint")).scalar()


def assign_ids(
    rows: DataFrame,
    after: Mapping[str, Column | int],
    order: Sequence[ColumnOrName],
    where: Column | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add sequential id columns in `order`, each continuing from its value in `after`.

    Rows that do not match `where` get null. `order` must uniquely identify each row.

    Rows are range-partitioned, sorted and staged once with their index within the partition. Each
    id is that index plus the sizes of the preceding partitions, so only one count per partition is
    collected and ids are stable across task retries. The result is cheap to read repeatedly; if
    `scratch` is given, it is valid only for that object's lifetime.
    """
    needs_id = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    staged_df = (scratch.stage if scratch else stage)(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(needs_id.desc(), *order)
        .withColumn("_place", F.when(needs_id, F.monotonically_increasing_id()))
        .withColumns(
            {name: F.lit(last_id).cast("bigint") for name, last_id in after.items()}
        )
    )
    partition_id = F.shiftright("_place", _PARTITION_BIT).cast("int")
    row_counts = dict(
        staged_df.filter(F.col("_place").isNotNull())
        .groupBy(partition_id)
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_number = partition_offset + F.col("_place") % (1 << _PARTITION_BIT) + 1
    return staged_df.withColumns(
        {name: F.col(name) + row_number for name in after}
    ).drop("_place")


def add_group_row_number(
    rows: DataFrame, into: str, group_key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a `row_number` per non-null `group_key`, for groups too large for a single task."""
    numbered_df = assign_ids(rows, {into: 0}, [group_key, *order])
    group_starts = inline_if_small(
        numbered_df.groupBy(group_key).agg(F.min(into).alias("_start"))
    )
    row_number = F.col(into) - F.col("_start") + 1
    return (
        lookup(numbered_df, group_starts, group_key)
        .withColumn(into, row_number)
        .drop("_start")
    )
