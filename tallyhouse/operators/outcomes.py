"""Validation results for a batch of requests, stored in the `outcome` column.

A single-request procedure raises an error at the first failed check. A batch has to continue,
so each request is labeled with the name of its first failed check instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Keys, resolve_id

INSERTED = "inserted"
ACCEPTED = "accepted"


def outcome_from_checks(default_outcome: str, **reject_conditions: Column) -> Column:
    """Return the name of the first true rejection condition, or `default_outcome` if none is."""
    cases = (F.when(condition, name) for name, condition in reject_conditions.items())
    return F.coalesce(*cases, F.lit(default_outcome))


def outcome_is(outcome: str) -> Column:
    """Return a predicate that matches requests with the given outcome."""
    return F.col("outcome") == outcome


def null_unless_outcome(outcome: str, *columns: str) -> list[Column]:
    """Return the columns, set to null for requests with any other outcome."""
    return [F.when(outcome_is(outcome), F.col(name)).alias(name) for name in columns]


def reject_where(
    df: DataFrame, condition: Column, outcome: str, accepted_outcome: str = INSERTED
) -> DataFrame:
    """Assign `outcome` to currently accepted requests that meet the condition."""
    rejection = F.when(outcome_is(accepted_outcome) & condition, outcome)
    return df.withColumn("outcome", rejection.otherwise(F.col("outcome")))


def reject_duplicates(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    outcome: str,
    accepted_outcome: str = INSERTED,
) -> DataFrame:
    """Keep the first accepted request per key and assign `outcome` to later accepted ones.

    Already rejected requests are ignored, and keys containing a null never count as duplicates.
    """
    sequenced_df = df.withColumn(
        "_turn", F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    )
    resolved_df = resolve_id(
        sequenced_df,
        sequenced_df.filter(outcome_is(accepted_outcome)),
        "_turn",
        keys,
        into="_first",
    )
    is_duplicate = F.col("_turn") > F.col("_first")
    return reject_where(resolved_df, is_duplicate, outcome, accepted_outcome).drop(
        "_turn", "_first"
    )
