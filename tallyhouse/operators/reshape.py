"""Helpers for exploding arrays and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode and flatten an array of structs, with the other columns and a 1-based position."""
    other_columns = [name for name in df.columns if name != array_column]
    exploded_df = df.select(
        *other_columns, F.posexplode(array_column).alias("_index", "_entry")
    )
    return exploded_df.select(
        *other_columns, (F.col("_index") + 1).alias(position_column), "_entry.*"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(source_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables like `union_all`, prepending `source_column` with each row's table name."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
