"""Row-level and column-level access control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.lookup import lookup


def apply_row_grants(
    df: DataFrame, grants_df: DataFrame, owner_column: str
) -> DataFrame:
    """Join on `owner_column`, returning each row once per grant with that grant's other columns.

    A grant with a null owner matches no rows.
    """
    return lookup(df, grants_df, owner_column, "inner")


def select_allowed_columns(
    df: DataFrame, allowed: Sequence[str], requested: Sequence[str] | None = None
) -> DataFrame:
    """Select the `requested` columns, or all allowed ones. Raise `PermissionError` for others."""
    if denied := [name for name in requested or () if name not in allowed]:
        raise PermissionError(
            f"columns {denied} are not among the allowed {list(allowed)}"
        )
    # A filter or sort can still resolve a column dropped by a plain select. The alias blocks that.
    return df.select(*(requested or allowed)).alias("allowed")
