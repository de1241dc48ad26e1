"""Incremental aggregation of a table that receives input files and is also modified by jobs.

A file stream sees every input file, but not the inserts, updates or deletes made by jobs. A table
consists of its input files, plus files written by jobs, minus input files superseded by rewrites.
Each batch therefore adds the streamed input and applies the other two kinds as signed deltas.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.summaries import upsert_totals
from tallyhouse.sources import files, schemas
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Replace, Warehouse
from tallyhouse.streaming.batches import read_stream, run_stream


class JobChangeSet:
    """Changes that jobs made to `tables` since the state recorded under `marker_key`.

    If a recorded file has since been deleted, its rows cannot be retracted. In that case
    `starts_over` is true and all changes made by jobs are treated as new.
    """

    def __init__(self, warehouse: Warehouse, marker_key: str, tables: Sequence[str]):
        self._house = warehouse
        self._now = {table: _get_file_signs(warehouse, table) for table in tables}
        empty_state = {table: {} for table in tables}
        recorded_state = warehouse.mark(marker_key, empty_state)
        self.are_new = recorded_state != self._now
        self.starts_over = not all(
            files.exists(warehouse.spark, path)
            for table in tables
            for path in recorded_state[table].keys() - self._now[table].keys()
        )
        self._then = empty_state if self.starts_over else recorded_state
        self.marks = {marker_key: self._now}

    def signed_rows(self, table: str) -> DataFrame:
        """Return the changed rows, with `sign` 1 for additions and -1 for retractions."""
        current = self._now[table]
        previous = self._then[table]
        deltas = {
            path: current.get(path, 0) - previous.get(path, 0)
            for path in current | previous
        }
        return union_all(
            self._read(table, deltas, sign).withColumn("sign", F.lit(sign))
            for sign in (1, -1)
        )

    def with_removed(self, table: str) -> DataFrame:
        """Return the table plus rows removed since the recorded state. May contain duplicates."""
        written_df = self._read(table, self._now[table] | self._then[table], 1)
        return self._house.read_input(table).unionByName(written_df)

    def _read(self, table: str, signs: Mapping[str, int], sign: int) -> DataFrame:
        empty_df = create_empty_df(self._house.spark, schemas.INPUT_SCHEMAS[table])
        paths = [path for path in signs if signs[path] == sign]
        return (
            self._house.read(table, paths).select(empty_df.columns)
            if paths
            else empty_df
        )


def _get_file_signs(warehouse: Warehouse, table: str) -> dict[str, int]:
    """Map each file that jobs wrote to a table to 1, and each superseded input file to -1."""
    superseded = warehouse.absorbed_inputs(table)
    is_standalone = superseded is None and table in schemas.INPUT_SCHEMAS
    if not warehouse.holds(table) or is_standalone:
        return {}
    return dict.fromkeys(warehouse.published_files(table), 1) | dict.fromkeys(
        superseded or (), -1
    )


@dataclass(frozen=True)
class RunningTotals:
    """Maintain sums over `source` in `table`, partitioned by the period column `keys[0]`.

    `contributions` maps source rows with a `sign` to rows of keys and measures, and `combine`
    aggregates each measure. `derive` publishes downstream tables in the same commit.
    Writes to the `linked` tables are also tracked.
    """

    table: str
    source: str
    keys: Sequence[str]
    combine: Mapping[str, Column]
    contributions: Callable[[Warehouse, JobChangeSet, DataFrame], DataFrame]
    linked: Sequence[str] = ()
    derive: Callable[[Warehouse], None] | None = None

    def follow(self, warehouse: Warehouse, job: str, every: str | None) -> Warehouse:
        """Run the stream, applying changes made by jobs with each batch and once it stops."""
        warehouse = run_stream(
            read_stream(warehouse, self.source), warehouse, job, self._merge, every
        )
        if self._writes(warehouse).are_new:
            self._merge(
                warehouse,
                create_empty_df(warehouse.spark, schemas.INPUT_SCHEMAS[self.source]),
            )
        return warehouse

    def _writes(self, warehouse: Warehouse) -> JobChangeSet:
        return JobChangeSet(
            warehouse, f"{self.table}.job_writes", [self.source, *self.linked]
        )

    def _merge(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        writes, changes = self._writes(warehouse), {}
        delta = self.contributions(
            warehouse, writes, batch_df.withColumn("sign", F.lit(1))
        )
        with Scratch(warehouse.spark) as scratch, warehouse.all_or_nothing():
            if writes.are_new:
                # Also store the jobs' contribution separately so it can be retracted in full.
                job_table = f"{self.table}_by_jobs"
                job_delta = self.contributions(
                    warehouse, writes, writes.signed_rows(self.source)
                )
                if writes.starts_over:
                    negated = {name: -F.col(name) for name in self.combine}
                    job_delta = job_delta.unionByName(
                        warehouse.read(job_table).withColumns(negated)
                    )
                job_delta = scratch.stage(self._summed(job_delta))
                changes[job_table], delta = self._added(
                    warehouse, job_table, job_delta
                ), delta.unionByName(job_delta)
            changes[self.table] = self._added(
                warehouse, self.table, scratch.stage(self._summed(delta))
            )
            warehouse.publish(changes, marks=writes.marks)
            if self.derive:
                self.derive(warehouse)

    def _summed(self, df: DataFrame) -> DataFrame:
        aggregations = (expr.alias(name) for name, expr in self.combine.items())
        return df.groupBy(*self.keys).agg(*aggregations).filter(self._is_not_zero())

    def _added(self, warehouse: Warehouse, table: str, delta: DataFrame) -> Replace:
        merged = upsert_totals(
            warehouse, table, delta, self.keys, self.combine, period=self.keys[0]
        )
        return Replace(
            merged.rows.filter(self._is_not_zero()), merged.partition_by, merged.only
        )

    def _is_not_zero(self) -> Column:
        return reduce(or_, (F.col(name) != 0 for name in self.combine))
