"""Tests for lookup joins and ID resolution."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.lookup import (
    flag_key_exists,
    inline_if_small,
    lookup,
    is_unresolved_reference,
    resolve_id,
)
from tallyhouse.session import apply_default_conf
from tallyhouse.sources.literals import create_literal_df
from tests.support import bag, collect_by_key, get_final_plan


@pytest.fixture
def names(spark):
    return create_literal_df(
        spark, [(9, "Éva"), (4, "ÉVA"), (7, None)], "id int, name string"
    )


@pytest.fixture
def asked(spark):
    return create_literal_df(
        spark, [(1, "éva"), (2, "Eva"), (3, None)], "row int, name string"
    )


def test_resolve_id_returns_smallest_match_and_ignores_null_keys(asked, names):
    resolved_df = resolve_id(asked, names, "id", lowercase_columns("name"))
    assert collect_by_key(resolved_df, "row", "id") == {1: 4, 2: None, 3: None}


def test_reference_is_unresolved_only_if_non_null_and_unmatched(asked, names):
    resolved_df = resolve_id(asked, names, "id", lowercase_columns("name"))
    flagged_df = resolved_df.withColumn("fails", is_unresolved_reference("name", "id"))
    assert collect_by_key(flagged_df, "row", "fails") == {1: False, 2: True, 3: False}


def test_flag_key_exists_does_not_duplicate_rows(asked, names):
    flagged_df = flag_key_exists(asked, names, "known", lowercase_columns("name"))
    assert collect_by_key(flagged_df, "row", "known") == {1: True, 2: False, 3: False}


@pytest.mark.parametrize("size, is_inlined", [(0, True), (1000, True), (1001, False)])
def test_inlines_only_small_tables(spark, size, is_inlined):
    df = spark.range(size)
    result_df = inline_if_small(df)
    assert (result_df is not df) == is_inlined
    assert bag(result_df) == bag(df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_applies_when_lookup_table_is_grouped_by_join_key(
    spark, configure, how
):
    apply_default_conf(spark)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("load")
    )
    joined_df = lookup(facts_df, facts_df.groupBy("key").count(), "key", how)

    assert "skew=true" in get_final_plan(
        joined_df.agg(F.max(F.hash(*joined_df.columns)))
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_salting_null_join_keys_creates_no_false_matches(
    spark, configure, names, how, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    facts_df = create_literal_df(
        spark, [(9, None), (4, 9), (7, 5), (None, None)], "row bigint, id int"
    )
    salted_df = lookup(facts_df, names, "id", how, spread_by="row")
    assert bag(salted_df) == bag(lookup(facts_df, names, "id", how))
