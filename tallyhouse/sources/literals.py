"""Helpers for creating DataFrames from literal values."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _serialize_value(value: object) -> str:
    """Serialize a date, decimal or timestamp for JSON.

    Collected timestamps are in the system time zone, so they are converted to UTC.
    """
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else str(value)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    records_col = F.from_json(
        F.lit(json.dumps(records, default=_serialize_value)),
        ArrayType(struct),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_col))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema).limit(0)


def create_numbered_strings_df(
    spark: SparkSession, prefix: str, count: int
) -> DataFrame:
    """Create a DataFrame whose `col` holds `prefix` followed by each number from 1 to `count`."""
    string_col = F.concat(F.lit(prefix), F.col("id").cast("string"))
    return spark.range(1, count + 1).select(string_col.alias("col"))
