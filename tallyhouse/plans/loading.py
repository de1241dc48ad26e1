"""Shared load helpers for selecting requests, logging outcomes and quarantining rejected rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.changes import insert_if_absent
from tallyhouse.operators.dedupe import deduplicate_feed
from tallyhouse.operators.lookup import filter_to_matching_keys
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.rules import Rule, failed_rules
from tallyhouse.sources.files import from_uri
from tallyhouse.sources.warehouse import (
    FILE_COLUMN,
    Append,
    Changes,
    Rewrite,
    Warehouse,
)

QUARANTINE = "quarantine"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def select_requests(
    app_requests: DataFrame, kind: str, *columns: ColumnOrName
) -> DataFrame:
    """Select `request_id` and `columns` from requests of the given kind, without deduplicating."""
    return app_requests.filter(F.col("kind") == kind).select("request_id", *columns)


def latest_non_null_values(
    fields: Sequence[str], id_column: str = "request_id"
) -> list[Column]:
    """Return aggregate expressions for each field's latest non-null value by `id_column`."""
    return [
        F.max_by(name, F.when(F.isnotnull(name), F.col(id_column))).alias(name)
        for name in fields
    ]


def to_quarantine_entries(
    df: DataFrame,
    target_table: str,
    id_column: str,
    rules: Sequence[Rule] = (),
    reason: str | None = None,
) -> DataFrame:
    """Build quarantine entries for rows rejected from `target_table`.

    `reason` defaults to each row's `outcome`. Each entry also lists the failed `rules` and stores
    the row as JSON, excluding helper columns (those prefixed with '_').
    """
    record_columns = [name for name in df.columns if not name.startswith("_")]
    return df.select(
        F.lit(target_table).alias("target_table"),
        F.col(id_column).alias("record_id"),
        (F.lit(reason) if reason else F.col("outcome")).alias("reason"),
        failed_rules(rules, lambda rule: rule.label)
        .cast("array<string>")
        .alias("broken_rules"),
        F.to_json(F.struct(*record_columns), _LOSSLESS_JSON_OPTIONS).alias("record"),
    )


def rewrite_matching_files(
    warehouse: Warehouse,
    table: str,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Changes:
    """Build a rewrite that applies `transform` only to the table's files containing any of `keys`.

    Returns no changes if no file matches. `transform` receives all rows and columns of those files.
    """
    if keys.isEmpty():
        return {}
    file_uris = filter_to_matching_keys(
        keys, warehouse.read_with_file(table), keys.columns
    ).select(FILE_COLUMN)
    paths = [from_uri(row[0]) for row in file_uris.distinct().collect()]
    return (
        {table: Rewrite(paths, transform(warehouse.read_whole(table, paths)))}
        if paths
        else {}
    )


class Load:
    """Track a load job's state in the warehouse: its log table and quarantine entries.

    Both are published in the same commit as the job's tables. After an interruption, a request
    is in the log if and only if its changes were committed, so the next run can process the rest.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.house = warehouse
        self.job = job
        self.log_table = f"{job}_log"
        self._id_column: str | None = None

    def log(self) -> DataFrame:
        """Return the job's log rows from all runs in this warehouse."""
        return self.house.read(self.log_table)

    def pending(
        self,
        feed: DataFrame,
        id_column: str = "request_id",
        rivals: Sequence["Load"] = (),
    ) -> DataFrame:
        """Return deduplicated feed records not yet logged by this job or any job in `rivals`.

        Only log files whose id range overlaps the feed are read.
        """
        self._id_column, records = id_column, deduplicate_feed(feed, id_column)
        for table in (load.log_table for load in (self, *rivals)):
            if self.house.holds(table):
                pruned_log = self.house.read(
                    table, self.house.files_near(table, feed.select(id_column))
                )
                logged = filter_to_matching_keys(feed, pruned_log, [id_column])
                records = insert_if_absent(logged, records, [id_column])
        return records

    def with_history(self, validated: DataFrame, key: str) -> DataFrame:
        """Union newly validated requests with previously logged requests that share their `key`."""
        logged = self.house.read_or_empty(self.log_table, validated.schema)
        return validated.unionByName(filter_to_matching_keys(validated, logged, [key]))

    def publish(
        self,
        changes: Changes,
        log: DataFrame | None = None,
        refused: Sequence[DataFrame] = (),
    ) -> None:
        """Atomically publish the changes, new `log` rows and quarantine entries in `refused`."""
        changes = dict(changes)
        if log is not None:
            changes[self.log_table] = Append(log, key=self._id_column)
        if refused:
            entries = union_all(refused).select(F.lit(self.job).alias("job"), "*")
            # Records from pending() cannot already be quarantined, so they skip this check.
            if self.house.holds(QUARANTINE) and self._id_column is None:
                existing = self.house.read(QUARANTINE).filter(F.col("job") == self.job)
                key = ["target_table", "record_id"]
                entries = insert_if_absent(
                    filter_to_matching_keys(entries, existing, key), entries, key
                )
            changes[QUARANTINE] = Append(entries)
        self.house.publish(changes)
