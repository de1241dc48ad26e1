"""Incrementally maintain stored aggregates as rows are appended or changed."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.warehouse import Replace, Warehouse


def compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum `sign` for each distinct row and drop rows whose net change is 0."""
    net_df = changes_df.groupBy(changes_df.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_df.filter(F.col("sign") != 0)


class TableVersions:
    """Current snapshots of an aggregate's source tables, and those from its last refresh.

    `columns` maps each table to the schema of the columns the aggregate depends on. If no snapshot
    is recorded under `checkpoint_key`, or one of its files has since been deleted, the previous
    snapshot is treated as empty and `is_first` signals that a full refresh is needed.
    """

    def __init__(
        self, warehouse: Warehouse, checkpoint_key: str, columns: Mapping[str, str]
    ):
        self._house, self._columns = warehouse, columns
        self._now = {table: warehouse.files(table) for table in columns}
        checkpoint = warehouse.mark(checkpoint_key)
        self.are_equal = checkpoint == self._now
        self.is_first = checkpoint is None or not all(
            files.exists(warehouse.spark, path)
            for table in columns
            for path in set(checkpoint[table]) - set(self._now[table])
        )
        self._then = dict.fromkeys(columns, ()) if self.is_first else checkpoint
        self.marks = {checkpoint_key: self._now}

    def now(self, table: str) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(table, self._now[table])

    def then(self, table: str) -> DataFrame:
        """Read the table as of the aggregate's last refresh."""
        return self._read(table, self._then[table])

    def differ_in(self, *tables: str) -> bool:
        """Return whether files were added to or removed from any of the tables."""
        return any(set(self._now[table]) != set(self._then[table]) for table in tables)

    def are_mostly_rewritten(self) -> bool:
        """Return whether removed files hold more rows than retained files.

        If so, a full refresh reads less data than an incremental one.
        """
        removed = {
            name: set(self._then[name]) - set(paths)
            for name, paths in self._now.items()
        }
        retained = {
            name: set(self._then[name]) & set(paths)
            for name, paths in self._now.items()
        }
        return any(removed.values()) and self._count(removed) > self._count(retained)

    def exchanged_rows(self, table: str) -> DataFrame:
        """Return rows from added files with `sign` 1 and from removed files with `sign` -1."""
        current = set(self._now[table])
        previous = set(self._then[table])
        added_df = self._read(table, current - previous).withColumn("sign", F.lit(1))
        return added_df.union(
            self._read(table, previous - current).withColumn("sign", F.lit(-1))
        )

    def changed(self, table: str) -> DataFrame:
        """Return rows that differ between snapshots, ignoring those only moved between files."""
        return compute_net_changes(self.exchanged_rows(table)).drop("sign")

    def _count(self, paths: Mapping[str, Collection[str]]) -> int:
        return union_all(
            self._read(name, paths[name]).select(F.lit(1)) for name in paths
        ).count()

    def _read(self, table: str, paths: Collection[str]) -> DataFrame:
        empty_df = create_empty_df(self._house.spark, self._columns[table])
        return (
            self._house.read(table, paths).select(empty_df.columns)
            if paths
            else empty_df
        )


def upsert_totals(
    warehouse: Warehouse,
    table: str,
    batch_totals_df: DataFrame,
    keys: Sequence[str],
    merge_exprs: Mapping[str, Column],
    period: str | None = None,
) -> Replace:
    """Build the `Replace` change that upserts `batch_totals_df` into `table`.

    `merge_exprs` holds the aggregate expressions that merge a key's partial totals. If the table is
    partitioned by a calendar `period`, only the partitions in the batch are read and overwritten.
    """
    existing_df = warehouse.read_or_empty(table, batch_totals_df.schema)
    affected_periods = None
    if period:
        affected_periods = [
            row[0] for row in batch_totals_df.select(period).distinct().collect()
        ]
        existing_df = existing_df.filter(F.col(period).isin(affected_periods))
    agg_exprs = (expr.alias(name) for name, expr in merge_exprs.items())
    merged_df = batch_totals_df.unionByName(existing_df).groupBy(*keys).agg(*agg_exprs)
    return Replace(merged_df, partition_by=period, only=affected_periods)
