"""Tests for consecutive IDs and row numbers across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import assign_ids, max_id, add_group_row_number
from tests.support import collect_by_key, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def scattered(spark):
    return spark.range(500).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 3).alias("group")
    )


def test_assigns_ids_in_sort_order_to_matching_rows_only(spark, scattered):
    id_offsets = {"first": max_id(spark.range(2**33, 2**33 + 1), "id"), "second": 10}
    condition = (F.col("group") > 0) & F.nullif(F.col("key") > 0, F.lit(False))

    numbered_df = assign_ids(scattered, id_offsets, ["key"], where=condition)

    keys = sorted(key for key, group in rows(scattered) if group > 0 and key > 0)
    expected = {key: (None, None) for key, _ in rows(scattered)}
    expected |= {
        key: (2**33 + row_number, 10 + row_number)
        for row_number, key in enumerate(keys, 1)
    }
    assert len(numbered_df.inputFiles()) > 1
    assert collect_by_key(numbered_df, "key", "first", "second") == expected


def test_numbering_restarts_in_each_group(scattered):
    numbered_df = add_group_row_number(scattered, "number", "group", [F.desc("key")])

    expected = {}
    for group_id in range(3):
        keys = sorted(
            (key for key, group in rows(scattered) if group == group_id), reverse=True
        )
        expected |= {key: row_number for row_number, key in enumerate(keys, 1)}
    assert collect_by_key(numbered_df, "key", "number") == expected


def test_empty_tables(spark):
    empty_df = spark.range(0)
    assert assign_ids(empty_df, {"new": 0}, ["id"]).isEmpty()
    assert rows(
        assign_ids(spark.range(1), {"new": max_id(empty_df, "id")}, ["id"])
    ) == [(0, 1)]
