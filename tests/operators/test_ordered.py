"""Tests for window operators, comparing per-key and sliced plans against pure Python results."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import ROWS_PER_TASK
from tallyhouse.sources.literals import create_literal_df
from tests.support import collect_by_key


@pytest.fixture(params=[10**6, 50, 5], ids=["windows", "both", "slices"])
def either_plan(request, configure, many_partitions):
    configure({ROWS_PER_TASK: request.param})


def generate_skewed_rows(count, seed):
    """Generate (id, key, value) rows. Half share a hot key; some keys and most values are null."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "y", "z", None, None]
    values = [None] * 60 + list(range(12))
    return [(row_id, rng.choice(keys), rng.choice(values)) for row_id in range(count)]


def test_detects_skewed_keys(spark, configure):
    configure({ROWS_PER_TASK: 100})
    assert ordered.find_skewed_buckets(spark.range(10**6), F.col("id") % 4096) == []
    assert ordered.find_skewed_buckets(spark.range(0), F.col("id")) == []
    assert ordered.find_skewed_buckets(spark.range(600), F.least("id", F.lit(7))) == [7]


def test_apply_window_functions(spark, either_plan):
    data = generate_skewed_rows(200, seed=3)
    result_df = ordered.apply_window_functions(
        create_literal_df(spark, data, "id int, key string, value int"),
        ["key"],
        ["id"],
        highest=ordered.max_before("value"),
        lowest=ordered.min_before("value"),
        last=ordered.last_before("value"),
        next=ordered.next_after("id"),
    )

    expected = {}
    for row_id, key, _ in data:
        preceding = [
            value
            for other_id, other_key, value in data
            if other_key == key and other_id < row_id
        ]
        preceding = [value for value in preceding if value is not None] or [None]
        next_id = min(
            (
                other_id
                for other_id, other_key, _ in data
                if other_key == key and other_id > row_id
            ),
            default=None,
        )
        expected[row_id] = (max(preceding), min(preceding), preceding[-1], next_id)
    assert (
        collect_by_key(result_df, "id", "highest", "lowest", "last", "next") == expected
    )


def test_asof_join(spark, either_plan):
    events = [
        (row_id, key or "unlisted", row_id % 40)
        for row_id, key, _ in generate_skewed_rows(200, seed=4)
    ]
    versions = [
        ("hot", 3, 30),
        ("hot", 4, None),
        ("hot", 35, 350),
        ("a", 0, 1),
        ("z", 99, 2),
    ]

    joined_df = ordered.asof_join(
        create_literal_df(spark, events, "id int, key string, at int"),
        create_literal_df(spark, versions, "key string, since int, price int"),
        ["key"],
        "at",
        "since",
        "id",
    )

    def get_version_as_of(key, event_time):
        candidates = [
            (since, price)
            for version_key, since, price in versions
            if version_key == key and since <= event_time
        ]
        return max(candidates, default=(None, None))

    expected = {
        row_id: get_version_as_of(key, event_time) for row_id, key, event_time in events
    }
    assert collect_by_key(joined_df, "id", "since", "price") == expected


@pytest.mark.parametrize("threshold", [1000, 0], ids=["group limit", "salted"])
def test_top_n_per_group_keeps_ties_at_limit(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    scores = [(1, "a", 9), (2, "a", 7), (3, "a", 7), (4, "a", 6), (5, "b", 1)]
    scores_df = create_literal_df(spark, scores, "id int, key string, score int")

    top_df = top_n_per_group(scores_df, ["key"], F.desc("score"), 2, "rank")

    assert collect_by_key(top_df, "id", "rank") == {1: 1, 2: 2, 3: 2, 5: 1}
