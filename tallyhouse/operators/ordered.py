"""Skew-aware window functions over ordered rows, and an as-of join built on them.

A window sends all rows of a key to one task, which is the cheapest plan for small keys but fails
on heavily skewed ones. To detect skew, rows are first counted in a fixed number of hash buckets.
Rows in skewed buckets are range-partitioned into even slices by key and sort order. Each slice
gets its own window, and per-slice aggregates carry values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import get_max_rows_per_task
from tallyhouse.sources.scratch import stage

_BUCKETS = 4096


@dataclass(frozen=True)
class MergeableWindowFunction:
    """A window function that gives the same result over rows and over per-slice aggregates."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_before(column: ColumnOrName) -> MergeableWindowFunction:
    """Build a window function for the maximum over all preceding rows."""
    return MergeableWindowFunction(
        as_column(column),
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda value, sort_key: F.max(value),
        merge=F.greatest,
    )


def min_before(column: ColumnOrName) -> MergeableWindowFunction:
    """Build a window function for the minimum over all preceding rows."""
    return MergeableWindowFunction(
        as_column(column),
        over=lambda value, window: F.min(value).over(_preceding_frame(window)),
        summarize=lambda value, sort_key: F.min(value),
        merge=F.least,
    )


def last_before(column: ColumnOrName) -> MergeableWindowFunction:
    """Build a window function for the last non-null value before the current row."""
    return MergeableWindowFunction(
        as_column(column),
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def next_after(column: ColumnOrName) -> MergeableWindowFunction:
    """Build a window function for the next row's value. The column must not contain nulls."""
    return MergeableWindowFunction(
        as_column(column),
        over=lambda value, window: F.lead(value).over(window),
        summarize=F.min_by,
        merge=F.coalesce,
    )


def find_skewed_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the buckets whose row count exceeds the median by more than the per-task limit."""
    row_counts = dict(df.groupBy(bucket).count().collect())
    median_count = median(row_counts.get(bucket_id, 0) for bucket_id in range(_BUCKETS))
    threshold = median_count + get_max_rows_per_task(df.sparkSession)
    return sorted(
        bucket_id for bucket_id, count in row_counts.items() if count > threshold
    )


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **funcs: MergeableWindowFunction,
) -> DataFrame:
    """Add one column per window function. `order_by` must be unique within each key."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {
        name: func.over(func.value, window) for name, func in funcs.items()
    }
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    if not (skewed_buckets := find_skewed_buckets(df, bucket)):
        return df.withColumns(window_columns)
    skewed_df = _apply_sliced_windows(
        df.filter(bucket.isin(skewed_buckets)), keys, order_by, funcs
    )
    return (
        df.filter(~bucket.isin(skewed_buckets))
        .withColumns(window_columns)
        .unionByName(skewed_df)
    )


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    funcs: dict[str, MergeableWindowFunction],
) -> DataFrame:
    # Materialize once, because a second range shuffle may pick different partition boundaries.
    sliced_df = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = F.struct(*keys, "_slice")
    slice_aggs_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(
            func.summarize(func.value, F.struct(*order_by)).alias(name)
            for name, func in funcs.items()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = {
        f"_carried_{name}": func.over(F.col(name), key_window)
        for name, func in funcs.items()
    }
    carry_df = (
        slice_aggs_df.withColumns(carry_columns)
        .dropna(how="all", subset=list(carry_columns))
        .select(slice_key.alias("_piece"), *carry_columns)
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    merged_columns = {
        name: func.merge(func.over(func.value, slice_window), F.col(f"_carried_{name}"))
        for name, func in funcs.items()
    }
    # Safe to broadcast: only a slice's first and last keys can span slices, so two rows per slice.
    joined_df = sliced_df.join(
        F.broadcast(carry_df), slice_key == F.col("_piece"), "left"
    )
    return joined_df.withColumns(merged_columns).drop(
        "_slice", "_piece", *carry_columns
    )


def asof_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Versions must be unique by key and time, and neither may be null. Both sides are unioned into
    one sorted timeline, which avoids joining each event to every version of its key.
    """
    value_columns = [name for name in versions_df.columns if name not in keys]
    timeline_df = union_all(
        [
            events_df.withColumns({"_at": F.col(event_time), "_is_event": F.lit(True)}),
            versions_df.select(
                *keys,
                F.col(version_time).alias("_at"),
                F.lit(False).alias("_is_event"),
                F.struct(*value_columns).alias("_version"),
            ),
        ]
    )
    order_by = ["_at", "_is_event", event_id]
    matched_df = apply_window_functions(
        timeline_df, keys, order_by, _in_force=last_before("_version")
    )
    return matched_df.filter("_is_event").select(*events_df.columns, "_in_force.*")
