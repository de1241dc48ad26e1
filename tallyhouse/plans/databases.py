"""Write-audit-publish for a newly built set of tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.loading import QUARANTINE
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.warehouse import AUDIT_COLUMN, Replace, Warehouse

# Child table -> foreign key column -> parent table. A parent's primary key is its first column.
ForeignKeys = Mapping[str, Mapping[str, str]]

_COUNT_COLUMNS = ("row_count", "orphan_count", "missing_record_ts")


class IntegrityError(RuntimeError):
    """Written tables failed their integrity check and were not published."""


def build_integrity_report(
    tables: Mapping[str, DataFrame], foreign_keys: ForeignKeys
) -> DataFrame:
    """Count the rows, orphaned foreign keys and missing audit dates in each table."""

    def select_row_metrics(name: str, df: DataFrame) -> DataFrame:
        is_audit_date_null = (
            F.isnull(AUDIT_COLUMN) if AUDIT_COLUMN in df.columns else F.lit(False)
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(1).alias("row_count"),
            is_audit_date_null.cast("int").alias("missing_record_ts"),
        )

    def unpivot_foreign_keys(name: str, parents: Mapping[str, str]) -> DataFrame:
        references = [
            F.struct(F.lit(parent).alias("parent"), F.col(column).alias("id"))
            for column, parent in parents.items()
        ]
        return tables[name].select(
            F.lit(name).alias("table_name"), F.inline(F.array(*references))
        )

    def select_primary_keys(parent: str) -> DataFrame:
        df = tables[parent]
        return df.select(
            F.lit(parent).alias("parent"), F.col(df.columns[0]).alias("id")
        )

    references_df = union_all(
        unpivot_foreign_keys(name, parents) for name, parents in foreign_keys.items()
    ).dropna()
    counts_df = references_df.groupBy("table_name", "parent", "id").agg(
        F.count("*").alias("orphan_count")
    )
    parent_names = sorted(
        {name for parents in foreign_keys.values() for name in parents.values()}
    )
    orphans_df = lookup(
        counts_df,
        union_all(map(select_primary_keys, parent_names)),
        ["parent", "id"],
        "anti",
    )
    table_names_df = create_literal_df(
        references_df.sparkSession, [(name,) for name in tables], "table_name string"
    )
    metric_dfs = [
        table_names_df,
        orphans_df.drop("parent", "id"),
        *map(select_row_metrics, tables, tables.values()),
    ]
    totals = (
        F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in _COUNT_COLUMNS
    )
    return union_all(metric_dfs).groupBy("table_name").agg(*totals)


def require_dedicated_warehouse(warehouse: Warehouse, tables: Collection[str]) -> None:
    """Raise `ValueError` if the warehouse is used for anything other than this database.

    Some output tables have the same name as an input table and would shadow it for other jobs.
    """
    is_shared = warehouse.tables and not set(tables) <= set(warehouse.tables)
    if is_shared or warehouse.inputs == warehouse.folder:
        raise ValueError(
            f"{warehouse.folder} holds other tables; a build needs its own folder"
        )


def publish_database(
    warehouse: Warehouse,
    job: str,
    tables: Mapping[str, DataFrame],
    foreign_keys: ForeignKeys,
    rejected_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Atomically replace `tables` and the quarantine; return the `build_integrity_report` result.

    A rebuild discards changes made by earlier loads, so their logs are truncated to make them
    reprocess their input.
    """
    quarantine_df = union_all(rejected_dfs).select(F.lit(job).alias("job"), "*")
    empty_logs = {
        name: warehouse.read(name).limit(0)
        for name in warehouse.tables
        if name.endswith("_log")
    }
    output_tables = {**tables, **empty_logs, QUARANTINE: quarantine_df}
    changes = {name: Replace(df, standalone=True) for name, df in output_tables.items()}
    with warehouse.all_or_nothing():
        warehouse.publish(changes)
        report_df = build_integrity_report(
            {name: warehouse.read(name) for name in tables}, foreign_keys
        )
        report_by_table = {row.table_name: row for row in report_df.collect()}
        failures = [
            row
            for row in report_by_table.values()
            if row.orphan_count or row.missing_record_ts
        ]
        if failures:
            raise IntegrityError(f"{job} built inconsistent tables: {failures}")
    return create_literal_df(
        warehouse.spark, [report_by_table[name] for name in tables], report_df.schema
    )
