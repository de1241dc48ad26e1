"""Tests for each validation rule with valid, invalid and null values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import rules
from tallyhouse.sources.literals import create_literal_df
from tests.support import bag, collect_by_key, rows

# Each case is (rule, column type, valid values, invalid values).
CASES = [
    (rules.required("a")[0], "string", [""], [None]),
    (rules.not_blank("a"), "string", ["\t", None], ["", "  "]),
    (rules.one_of("a", ["x"]), "string", ["x", None], ["X", "x "]),
    (rules.like("a", "%@%.%"), "string", ["@.", "a@\nb.c", None], ["a.b@c", ""]),
    (rules.matches("a", "x|[0-9]{2}"), "string", ["12", None], ["12\n", "123", "xy"]),
    (rules.max_length("a", 2), "string", ["é😀", None], ["abc"]),
    (rules.positive("a"), "int", [1, None], [0]),
    (rules.not_negative("a"), "int", [0, None], [-1]),
    (rules.between("a", 1901, 2155), "int", [1901, 2155, None], [1900, 2156]),
    (
        rules.at_least("a", date(2000, 1, 1)),
        "date",
        ["2000-01-01", None],
        ["1999-12-31"],
    ),
    (
        rules.greater_than("a", date(2000, 1, 1)),
        "date",
        ["2000-01-02", None],
        ["2000-01-01"],
    ),
    (rules.fits_type("a", "decimal(3,1)"), "decimal(9,2)", ["-99.94", None], ["99.95"]),
    (rules.in_order("a", "b"), "int", [(1, 1), (1, None)], [(2, 1)]),
    (rules.in_order("a", "b", strictly=True), "int", [(1, 2), (None, 1)], [(1, 1)]),
    (
        rules.any_present("either", "a", "b"),
        "int",
        [(1, None), (None, 1)],
        [(None, None)],
    ),
    (
        rules.null_when("ended", "a", "b"),
        "boolean",
        [(True, None), (None, True)],
        [(True, False)],
    ),
]


@pytest.mark.parametrize(
    "rule, kind, good, bad", CASES, ids=[case[0].label for case in CASES]
)
def test_rule_splits_valid_and_invalid_rows(spark, rule, kind, good, bad):
    cases = [
        (is_valid, *(value if isinstance(value, tuple) else (value, None)))
        for is_valid, values in ((True, good), (False, bad))
        for value in values
    ]
    df = create_literal_df(spark, cases, f"is_good boolean, a {kind}, b {kind}")

    valid_df, invalid_df = rules.split(df, [rule])

    assert bag(valid_df, "is_good") == {(True,): len(good)}
    assert bag(invalid_df, "is_good") == {(False,): len(bad)}


def test_rules_validate_struct_fields_and_array_elements(spark):
    df = create_literal_df(
        spark,
        [
            (1, None, None),
            (2, {"n": 0}, [None, {"n": 1}]),
            (3, {"n": 1}, [{"n": None}, {"n": 0}]),
        ],
        "id int, one struct<n: int>, many array<struct<n: int>>",
    )
    field_rules = [rules.positive("n")]
    nested_rules = [
        *rules.for_struct("one", field_rules),
        *rules.for_each("many", field_rules),
    ]

    violations_df = rules.find_violations(df, "id", nested_rules)

    assert collect_by_key(violations_df, "record_id", "column_name") == {
        2: "one.n",
        3: "many",
    }


def test_keys_containing_null_are_not_duplicates(spark):
    df = create_literal_df(
        spark,
        [(5, "Åa", 1), (2, "ÅA", 1), (3, "åa", 2), (6, "b", None), (7, "b", None)],
        "id int, name string, part int",
    )
    duplicates_df = rules.find_duplicate_keys(df, "id", [F.lower("name"), "part"])
    assert sorted(rows(duplicates_df)) == [(2, 2, 2), (5, 2, 2)]


def test_find_orphans_ignores_null_foreign_keys(spark):
    child_df = create_literal_df(
        spark, [(1, 0), (2, None), (3, 9)], "child int, parent bigint"
    )
    assert rows(rules.find_orphans(child_df, "parent", spark.range(3), "id")) == [
        (3, 9)
    ]
