"""A directory of Parquet tables with atomic multi-table commits.

Parquet cannot update rows or commit several tables at once, so every write goes to a new
directory, `<table>/run=<id>`. A small manifest, `_commits/<version>.json`, is written last and
lists the paths that make up each table. Readers use the latest manifest and never see a partial
write. Committed data is never overwritten or deleted. Only one writer may run at a time.

Input tables are never copied. Each consists of its input files, including late arrivals, minus
those superseded ("absorbed") by a rewrite, plus the files written to the warehouse.
"""

import copy
import json
import logging
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files, schemas
from tallyhouse.sources.inputs import InputConflictError, InputTable
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

AUDIT_COLUMN = "record_ts"
FILE_COLUMN = "_file"

_ID_BLOCK_BITS = 16

# Callbacks invoked with the warehouse after each commit made by this process.
commit_listeners: list[Callable[["Warehouse"], None]] = []


@dataclass(frozen=True)
class Append:
    """Append rows to a table. Missing columns are null; the audit column defaults to the run date.

    A new table may set `key` to an id column, which `Warehouse.files_near` uses for file pruning.
    """

    rows: DataFrame
    key: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a table. A new table may be partitioned by the `partition_by` column.

    If `only` is set, just those partitions are overwritten and the others are left untouched.
    A `standalone` table shares its name with an input table but includes none of its files.
    """

    rows: DataFrame
    partition_by: str | None = None
    only: Collection[object] | None = None
    standalone: bool = False


@dataclass(frozen=True)
class Rewrite:
    """Replace the given `files` of a table with `rows`, leaving its other files untouched."""

    files: Collection[str]
    rows: DataFrame


Change = Append | Replace | Rewrite
Changes = Mapping[str, Change]


class Warehouse:
    """A snapshot of the tables in `folder` when opened, plus changes this instance publishes.

    Input tables are read from `inputs`, a plain directory of `<name>.parquet` tables whose path
    is stored in the manifest. A plain directory can also be opened as a warehouse with no
    commits, which lets reports read both layouts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: str | None = None,
        run_at: datetime | None = None,
        known_version: int = 0,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.run_at = (run_at or datetime.now()).astimezone(timezone.utc)
        self._in_transaction = False
        self._input_tables: dict[str, InputTable] = {}
        self._without_clashes: set[str] = set()
        self._manifest = {
            "version": 0,
            "inputs": self.folder,
            "tables": {},
            "marks": {},
        }
        if latest_commit := self._newest_commit(known_version):
            self._manifest = json.loads(files.read_text(spark, latest_commit))
        if (
            inputs is not None
            and (source := files.qualify_path(spark, str(inputs))) != self.folder
        ):
            self._manifest["inputs"] = source

    def reopened(self) -> "Warehouse":
        """Return a fresh snapshot with the latest commits and input files, for a new run."""
        version = self._manifest["version"]
        return Warehouse(self.spark, self.folder, self.inputs, known_version=version)

    @property
    def inputs(self) -> str:
        """The directory containing the input tables."""
        return self._manifest["inputs"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables published to this warehouse."""
        return sorted(self._manifest["tables"])

    def holds(self, name: str) -> bool:
        """Return whether the table has been published to this warehouse."""
        return name in self._manifest["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed together with its tables."""
        return self._manifest["marks"].get(name, default)

    def input_table(self, name: str) -> InputTable:
        """Return the raw input table, ignoring any changes published under its name."""
        if name not in schemas.INPUT_SCHEMAS:
            raise KeyError(f"no table {name!r} in {self.folder}")
        return self._input_tables.setdefault(
            name, InputTable(self.spark, self.inputs, name)
        )

    def schema(self, name: str) -> StructType:
        """Return a table's published schema, falling back to its declared input schema."""
        if self.holds(name):
            return StructType.fromJson(self._table(name)["schema"])
        return self.input_table(name).schema

    def absorbed_inputs(self, name: str) -> list[str] | None:
        """Return the superseded input files, or None if the table is not backed by an input."""
        if (absorbed := self._table(name).get("absorbed")) is None:
            return None
        source = self.input_table(name)
        return (
            sorted(source.files.keys() - source.other_than(absorbed))
            if absorbed
            else []
        )

    def published_paths(self, name: str) -> list[str]:
        """Return a table's files or directories that were written to this warehouse."""
        return [f"{self.folder}/{name}/{part}" for part in self._table(name)["folders"]]

    def paths(self, name: str) -> list[str]:
        """Return the files or directories that currently make up a table."""
        if not self.holds(name):
            return [self.input_table(name).path]
        return self.published_paths(name) + self._live_inputs(name)

    def published_files(self, name: str) -> list[str]:
        """Return a table's individual data files that were written to this warehouse."""
        paths = self.published_paths(name)
        file_uris = self.read(name, paths).inputFiles() if paths else []
        return sorted(map(files.from_uri, file_uris))

    def files(self, name: str) -> list[str]:
        """Return a table's current data files, or an empty list for an unknown table."""
        return self.published_files(name) + self._live_inputs(name)

    def files_near(self, name: str, ids_df: DataFrame) -> list[str]:
        """Return the files whose key range may contain any id in a single-column DataFrame.

        Ids are bucketed into a bounded number of blocks, and none of the table's files is opened.
        """
        if not (ranges := self._table(name).get("ranges")):
            return self.files(name)
        min_id = min(map(min, ranges.values()))
        max_id = max(map(max, ranges.values()))
        shift = max((max_id - min_id).bit_length() - _ID_BLOCK_BITS, 0)
        in_range_df = ids_df.toDF("id").filter(F.col("id").between(min_id, max_id))
        blocks = sorted(
            row[0]
            for row in in_range_df.select(F.shiftright("id", shift))
            .distinct()
            .collect()
        )

        def overlaps(low: int, high: int) -> bool:
            return bisect_left(blocks, low >> shift) < bisect_right(
                blocks, high >> shift
            )

        return [
            f"{self.folder}/{name}/{part}"
            for part, bounds in ranges.items()
            if overlaps(*bounds)
        ]

    def read_input(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.input_table(name).read()

    def read(self, name: str, paths: Collection[str] | None = None) -> DataFrame:
        """Read a table's current contents, or only the given current or former `paths`."""
        if paths is None and not self.holds(name):
            return self.read_input(name)
        return self._scan(
            name, self.paths(name) if paths is None else paths, self.schema(name)
        )

    def read_whole(self, name: str, paths: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include undeclared columns. Rewrites must use this to preserve them."""
        schema = self._whole_schema(name)
        return self._scan(name, self.files(name) if paths is None else paths, schema)

    def read_with_file(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, or the columns in `schema`, with each row's file URI in `FILE_COLUMN`."""
        paths = self.published_paths(name) + self._live_inputs(name)
        return self._scan(name, paths, schema or self.schema(name), with_file=True)

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a published table, or return an empty DataFrame with `schema` if there is none."""
        return (
            self.read(name) if self.holds(name) else create_empty_df(self.spark, schema)
        )

    def publish(
        self, changes: Changes, marks: Mapping[str, object] | None = None
    ) -> None:
        """Write all `changes`, then commit them atomically with the progress markers in `marks`."""
        with self.all_or_nothing():
            writes = {
                name: partial(self._apply, name, change)
                for name, change in changes.items()
            }
            self._manifest["tables"].update(run_concurrently(self.spark, writes))
            self._manifest["marks"].update(marks or {})

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Run the block as a transaction that commits only if it exits without an error.

        Inside the block this instance reads its own uncommitted writes, so a job can validate
        its output before other readers see it.
        """
        if self._in_transaction:
            yield
            return
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if self._manifest == previous_manifest:
                return
            self._manifest["version"] += 1
            commit_path = self._commit_path(self._manifest["version"])
            files.create_text(self.spark, commit_path, json.dumps(self._manifest))
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False
        for listener in commit_listeners:
            listener(self)

    def unused_paths(self) -> list[str]:
        """List paths orphaned by earlier versions or failed runs, for a retention job to delete."""
        log_dir = f"{self.folder}/_commits"
        unused = [
            f"{log_dir}/{commit}"
            for commit in files.list_names(self.spark, log_dir)[:-1]
        ]
        latest = self.reopened()
        for name in files.list_names(self.spark, self.folder):
            used = latest._table(name)["folders"]
            for run in files.list_names(self.spark, f"{self.folder}/{name}"):
                if not run.startswith("run="):
                    continue
                is_partially_used = any(folder.startswith(f"{run}/") for folder in used)
                folders = self._parts_of(name, run) if is_partially_used else [run]
                unused += [
                    f"{self.folder}/{name}/{part}"
                    for part in folders
                    if part not in used
                ]
        return unused

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012}.json"

    def _newest_commit(self, version: int) -> str | None:
        """Find the latest commit, probing from `version` so long-running streams avoid listings."""
        if not (version and files.exists(self.spark, self._commit_path(version))):
            return files.find_last_match(
                self.spark, f"{self.folder}/_commits/[0-9]*.json"
            )
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        return self._commit_path(version)

    def _table(self, name: str) -> dict:
        """Return a table's manifest entry. `seen` and `absorbed` hold input file labels, if any."""
        if self.holds(name):
            return self._manifest["tables"][name]
        input_state = (
            {"seen": [], "absorbed": []} if name in schemas.INPUT_SCHEMAS else {}
        )
        return {"partition_by": None, "folders": []} | input_state

    def _whole_schema(self, name: str) -> StructType:
        schema = self.schema(name)
        input_paths = self._live_inputs(name)
        return (
            self.input_table(name).widened(schema, input_paths)
            if input_paths
            else schema
        )

    def _live_inputs(self, name: str) -> list[str]:
        """Return a table's active input files. Late-arriving files must not reuse existing ids."""
        entry = self._table(name)
        if "absorbed" not in entry:
            return []
        source = self.input_table(name)
        active = source.other_than(entry["absorbed"])
        seen = set(entry["seen"])
        late = {path for path in active if source.files[path] not in seen}
        if (
            late
            and self.holds(name)
            and name in schemas.STORED_SCHEMAS.keys() - self._without_clashes
        ):
            key = schemas.id_column(name)
            existing_df = self.read(
                name, [*self.published_paths(name), *(set(active) - late)]
            )
            if (
                duplicate := self.read(name, late)
                .select(key)
                .join(existing_df, key, "semi")
                .first()
            ):
                raise InputConflictError(
                    f"a new file in {source.path} brings {key} {duplicate[0]} again"
                )
            self._without_clashes.add(name)
        return active

    def _scan(
        self,
        name: str,
        paths: Collection[str],
        schema: StructType,
        with_file: bool = False,
    ) -> DataFrame:
        table_dir, scans = f"{self.folder}/{name}", []
        if written_paths := [
            path for path in paths if path.startswith(f"{table_dir}/")
        ]:
            reader = self.spark.read.schema(schema)
            if self._table(name)["partition_by"]:
                schema_with_run = StructType(list(schema)).add("run", "string")
                reader = reader.schema(schema_with_run).option("basePath", table_dir)
            scans.append(reader.parquet(*written_paths))
        if input_paths := [
            path for path in paths if not path.startswith(f"{table_dir}/")
        ]:
            scans.append(self.input_table(name).scan(input_paths, schema))
        columns = [F.col(f"`{column}`") for column in schema.names]
        if with_file:
            file_col = F.col("_metadata.file_path") if scans else F.lit("")
            columns.append(file_col.alias(FILE_COLUMN))
        dfs = (
            scan.select(columns)
            for scan in scans or [create_empty_df(self.spark, schema)]
        )
        return reduce(lambda acc, df: acc.union(df), dfs)

    def _apply(self, name: str, change: Change) -> dict:
        if isinstance(change, Replace):
            return self._replace(name, change)
        if isinstance(change, Rewrite):
            return self._exchange(name, change.rows, set(change.files))
        if self.holds(name) or name in schemas.STORED_SCHEMAS:
            return self._exchange(name, self._fitted(name, change.rows), set())
        return self._write(name, change.rows, {"partition_by": None, "key": change.key})

    def _replace(self, name: str, change: Replace) -> dict:
        old = self._table(name)
        partition_by = old["partition_by"] if self.holds(name) else change.partition_by
        entry = self._write(
            name, change.rows, {"partition_by": partition_by, "key": old.get("key")}
        )
        if "absorbed" in old and not change.standalone:
            labels = sorted({*old["absorbed"], *self.input_table(name).files.values()})
            entry |= {"seen": [], "absorbed": labels}
        if change.only is None:
            return entry
        suffixes = tuple(f"/{partition_by}={value}" for value in change.only)
        if unexpected := [
            part for part in entry["folders"] if not part.endswith(suffixes)
        ]:
            raise ValueError(
                f"rows of {name} lie outside the partitions to replace: {unexpected}"
            )
        retained = [part for part in old["folders"] if not part.endswith(suffixes)]
        return entry | {"folders": retained + entry["folders"]}

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.schema(name)
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ValueError(f"{name} has no columns {unknown_columns}")
        if AUDIT_COLUMN in schema.names and AUDIT_COLUMN not in df.columns:
            df = df.withColumn(AUDIT_COLUMN, F.lit(self.run_at.date()))
        missing_fields = [field for field in schema if field.name not in df.columns]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_columns).to(schema)

    def _exchange(self, name: str, df: DataFrame, removed: set[str]) -> dict:
        """Write `df` and return the manifest entry with its files added and `removed` dropped."""
        old = self._table(name)
        table_dir = f"{self.folder}/{name}/"
        entry = self._write(name, df, old, keep_empty=False)
        if not (entry["folders"] or removed) and self.holds(name):
            return old
        retained = old["folders"]
        if any(path.startswith(table_dir) for path in removed):
            written = (path for path in self.files(name) if path.startswith(table_dir))
            retained = [
                path.removeprefix(table_dir) for path in written if path not in removed
            ]
        entry["folders"] = retained + entry["folders"]
        if "ranges" in old:
            entry["ranges"] |= {
                p: bounds
                for p, bounds in old["ranges"].items()
                if table_dir + p not in removed
            }
        if "absorbed" in old:
            labels = self.input_table(name).files
            active = self._live_inputs(name)
            entry["seen"] = [labels[path] for path in active if path not in removed]
            entry["absorbed"] = old["absorbed"] + [
                labels[path] for path in active if path in removed
            ]
        return entry

    def _write(
        self, name: str, df: DataFrame, table: dict, keep_empty: bool = True
    ) -> dict:
        """Write `df` as a new run and return a copy of the `table` entry listing only that run."""
        run = f"run={uuid.uuid4().hex}"
        path = f"{self.folder}/{name}/{run}"
        df.write.parquet(path, partitionBy=table["partition_by"])
        table = table | {"schema": df.schema.toNullable().jsonValue(), "folders": [run]}
        if table["partition_by"]:
            return table | {"folders": self._parts_of(name, run)}
        if keep_empty and not table.get("key"):
            return table
        written_df = self.spark.read.schema(df.schema).parquet(path)
        if key := table.get("key"):
            stats = (
                written_df.groupBy("_metadata.file_name")
                .agg(F.min(key), F.max(key))
                .dropna()
            )
            table["ranges"] = {
                f"{run}/{file}": [low, high] for file, low, high in stats.collect()
            }
        if not (keep_empty or table.get("ranges")) and written_df.isEmpty():
            file_system, hadoop_path = files.get_fs_and_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            table["folders"] = []
        return table

    def _parts_of(self, name: str, run: str) -> list[str]:
        parts = files.list_names(self.spark, f"{self.folder}/{name}/{run}")
        return [f"{run}/{part}" for part in parts]


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Open a job's output warehouse. Without `out_dir`, use scratch space for a dry run."""
    if out_dir is None:
        out_dir = new_scratch_path(spark)
        logger.info(
            "trial run: tables go to %s and last as long as the application", out_dir
        )
    target = Warehouse(spark, out_dir, inputs=data_dir)
    source = Warehouse(spark, data_dir)
    if source.tables and source.folder != target.folder:
        # With another target, the job would see the tables but not their logs and load duplicates.
        raise ValueError(f"{data_dir} is a warehouse; to change it, name it as out_dir")
    return target


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from an input directory or a warehouse."""
    return Warehouse(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot of an input directory or a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(name) for name in names]
