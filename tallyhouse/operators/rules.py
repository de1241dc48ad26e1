"""Data quality rules, declared once and used by both loads and audits.

As in a SQL CHECK constraint, a rule is violated only when its predicate is false, so a comparison
with null passes. Only `required` and `any_present` reject nulls.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.lookup import lookup


@dataclass(frozen=True)
class Rule:
    """A named predicate over fields of a row. `test` takes one column per field."""

    name: str
    fields: tuple[str, ...]
    test: Callable[..., Column]

    @property
    def label(self) -> str:
        """The rule with its fields, like 'positive(quantity_l)'."""
        return f"{self.name}({', '.join(self.fields)})"

    def named(self, name: str) -> "Rule":
        """Return a copy of the rule with a different name."""
        return replace(self, name=name)

    def holds(self) -> Column:
        """Return a non-null boolean column that is true where the rule passes."""
        return passes_rules([self])


def required(*fields: str) -> list[Rule]:
    """Require every field to be non-null."""
    return [Rule("required", (field,), F.isnotnull) for field in fields]


def any_present(name: str, *fields: str) -> Rule:
    """Require at least one of the fields to be non-null."""
    return Rule(
        name, fields, lambda *values: reduce(operator.or_, map(F.isnotnull, values))
    )


def not_blank(field: str) -> Rule:
    """Require the string to be non-empty after trimming spaces."""
    return Rule("not_blank", (field,), lambda text: F.trim(text) != "")


def one_of(field: str, allowed: Sequence[str]) -> Rule:
    """Require an exact match with one of the allowed values."""
    return Rule("listed", (field,), lambda value: value.isin(*allowed))


def like(field: str, pattern: str) -> Rule:
    """Require the string to match a SQL LIKE pattern."""
    return Rule("pattern", (field,), lambda text: text.like(pattern))


def matches(field: str, regex: str) -> Rule:
    """Require the entire string to match a regular expression."""
    return Rule("pattern", (field,), lambda text: text.rlike(rf"\A(?:{regex})\z"))


def max_length(field: str, max_chars: int) -> Rule:
    """Require the string to have at most `max_chars` code points."""
    return Rule("length", (field,), lambda text: F.char_length(text) <= max_chars)


def greater_than(field: str, bound: object) -> Rule:
    """Require the number, date or timestamp to be greater than `bound`."""
    return Rule("above", (field,), lambda value: value > F.lit(bound))


def at_least(field: str, bound: object) -> Rule:
    """Require the number, date or timestamp to be greater than or equal to `bound`."""
    return Rule("at_least", (field,), lambda value: value >= F.lit(bound))


def between(field: str, low: object, high: object) -> Rule:
    """Require the value to be between `low` and `high`, inclusive."""
    return Rule("range", (field,), lambda value: value.between(low, high))


def positive(field: str) -> Rule:
    """Require the number to be greater than 0."""
    return greater_than(field, 0).named("positive")


def not_negative(field: str) -> Rule:
    """Require the number to be 0 or greater."""
    return at_least(field, 0).named("not_negative")


def in_order(first: str, second: str, strictly: bool = False) -> Rule:
    """Require `first <= second`, or `first < second` if `strictly` is set."""
    return Rule("order", (first, second), operator.lt if strictly else operator.le)


def null_when(name: str, flag: str, field: str) -> Rule:
    """Require the field to be null when the flag is true."""
    return Rule(name, (flag, field), lambda is_set, value: ~is_set | value.isNull())


def fits_type(field: str, data_type: str) -> Rule:
    """Require the value to cast to `data_type`, such as 'decimal(8,3)', without overflow."""
    return Rule(
        "fits",
        (field,),
        lambda value: value.isNull() | value.try_cast(data_type).isNotNull(),
    )


def for_struct(struct_column: str, rules: Iterable[Rule]) -> list[Rule]:
    """Adapt the rules to validate the fields of a struct column."""
    return [
        replace(rule, fields=tuple(f"{struct_column}.{field}" for field in rule.fields))
        for rule in rules
    ]


def for_each(array_column: str, rules: Iterable[Rule]) -> list[Rule]:
    """Adapt the rules to validate every element of an array of structs."""

    def build_array_predicate(rule: Rule) -> Callable[[Column], Column]:
        return lambda elements: F.forall(
            elements,
            lambda element: rule.test(*(element[field] for field in rule.fields)),
        )

    return [
        Rule(rule.name, (array_column,), build_array_predicate(rule)) for rule in rules
    ]


def passes_rules(rules: Iterable[Rule]) -> Column:
    """Return a non-null boolean column that is true where every rule passes."""
    predicates = [rule.test(*map(F.col, rule.fields)) for rule in rules]
    return (
        F.coalesce(reduce(operator.and_, predicates), F.lit(True))
        if predicates
        else F.lit(True)
    )


def failed_rules(
    rules: Iterable[Rule], describe: Callable[[Rule], Column | str]
) -> Column:
    """Return an array column with a description of each rule the row violates."""
    return F.array_compact(
        F.array(*(F.when(~rule.holds(), describe(rule)) for rule in rules))
    )


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows. Each row appears in exactly one result."""
    is_valid = passes_rules(rules)
    return df.filter(is_valid), df.filter(~is_valid)


def find_violations(df: DataFrame, id_column: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation: `record_id`, `column_name`, `rule_name` and `bad_value`."""

    def describe_violation(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.fields[-1]).alias("column_name"),
            F.lit(rule.name).alias("rule_name"),
            F.col(rule.fields[-1]).cast("string").alias("bad_value"),
        )

    _, invalid_df = split(df, rules)
    return invalid_df.select(
        F.col(id_column).alias("record_id"),
        F.inline(failed_rules(rules, describe_violation)),
    )


def find_duplicate_keys(
    df: DataFrame, id_column: str, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Return `record_id`, `group_size` and `first_record_id` for records with a duplicate key.

    Keys containing a null never count as duplicates.
    """
    key_columns = {f"_key_{index}": as_column(key) for index, key in enumerate(keys)}
    keyed_df = df.withColumns(key_columns).select(
        F.col(id_column).alias("record_id"), *key_columns
    )
    counts_df = keyed_df.groupBy(*key_columns).agg(
        F.count("*").alias("group_size"), F.min("record_id").alias("first_record_id")
    )
    return lookup(
        keyed_df, counts_df.filter(F.col("group_size") > 1), list(key_columns), "inner"
    ).drop(*key_columns)


def find_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in `parent_df`."""
    non_null_df = df.filter(F.col(foreign_key).isNotNull())
    return lookup(
        non_null_df, parent_df.select(parent_key), {parent_key: foreign_key}, "anti"
    )


def count_missing_values(
    df: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Return `column_name`, `row_count` and `missing_count` per field, over distinct records."""
    null_flags = {field: f"_missing_{index}" for index, field in enumerate(fields)}
    flags_df = df.select(
        id_column, *(F.isnull(field).alias(null_flags[field]) for field in fields)
    )
    counts = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(flag).alias("missing_count"),
        )
        for field, flag in null_flags.items()
    ]
    return (
        flags_df.distinct()
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )
