"""Tests for insert, update and delete operators and request outcomes."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import changes, outcomes
from tallyhouse.sources.literals import create_literal_df
from tests.support import collect_by_key, rows


@pytest.fixture
def table(spark):
    return lambda *values: create_literal_df(spark, values, "id int, name string")


def names(df):
    return collect_by_key(df, "id", "name")


def test_only_insert_ignore_deduplicates_within_batch(table):
    target_df = table((1, "old"))
    batch_df = table((2, "OLD"), (4, "new"), (3, "new"))
    assert names(changes.insert_if_absent(target_df, batch_df, [F.lower("name")])) == {
        3: "new",
        4: "new",
    }
    assert names(changes.insert_ignore(target_df, batch_df, ["name"], ["id"])) == {
        2: "OLD",
        3: "new",
    }


def test_update_expressions_use_pre_update_values(table):
    assignments = {"id": F.col("id") + 10, "name": F.col("id").cast("string")}
    result = changes.update_where(
        table((1, "a"), (2, None)), F.col("name") == "a", assignments
    )
    assert names(result.table) == {11: "1", 2: None}
    assert names(result.affected) == {11: "1"}


def test_update_from_ignores_null_values_and_unmatched_keys(table):
    target_df = table((1, "a"), (2, "b"), (3, "c"))
    updates_df = table((1, "z"), (2, None), (9, "x"))
    result = changes.update_from(target_df, updates_df, "id")
    assert names(result.table) == {1: "z", 2: "b", 3: "c"}
    assert names(result.affected) == {1: "z", 2: "b"}


def test_delete_where_keeps_rows_with_false_or_null_condition(table):
    result = changes.delete_where(
        table((1, "a"), (2, "b"), (3, None)), F.col("name") == "a"
    )
    assert names(result.table) == {2: "b", 3: None}
    assert names(result.affected) == {1: "a"}


def test_delete_by_key_ignores_null_and_duplicate_keys(table):
    delete_keys_df = table((7, "a"), (8, "a"), (9, None))
    result = changes.delete_by_key(table((1, "a"), (2, None)), delete_keys_df, "name")
    assert names(result.table) == {2: None}
    assert names(result.affected) == {1: "a"}


def test_defaults_fill_nulls_and_missing_columns(table):
    filled_df = changes.apply_defaults(
        table((1, ""), (2, None)), name="unnamed", is_active=True
    )
    assert sorted(rows(filled_df)) == [(1, "", True), (2, "unnamed", True)]


def test_apply_generated_rejects_existing_column(table):
    with pytest.raises(ValueError, match="name"):
        changes.apply_generated(table(), name=F.lit("derived"))


def test_add_column_is_idempotent(table):
    df = changes.add_column(table((1, "a")), "stamp", F.lit(1))
    assert rows(changes.add_column(df, "stamp", F.lit(2))) == [(1, "a", 1)]


def test_duplicate_check_ignores_rejected_requests(table):
    requests_df = table((1, "a"), (2, "a"), (3, "a"), (4, None), (5, None))
    outcome = outcomes.outcome_from_checks(
        "inserted", never=F.lit(None) == 1, early=F.col("id") == 1
    )
    validated_df = requests_df.withColumn("outcome", outcome)

    validated_df = outcomes.reject_duplicates(validated_df, ["name"], ["id"], "twin")

    expected = {1: "early", 2: "inserted", 3: "twin", 4: "inserted", 5: "inserted"}
    assert collect_by_key(validated_df, "id", "outcome") == expected
