"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive

_SALT_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Column,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the rows ranked at most `limit` in their group, including ties, with their rank.

    A row in a group's top N is also in the top N of any subset containing it, so subsets can be
    pruned before the group is shuffled to one task. Spark does this automatically for small
    limits; for larger ones, rows are first ranked within salted partitions.
    """
    require_positive("limit", limit)

    def filter_top_n(candidates_df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*group_keys, *salt).orderBy(order_by))
        return candidates_df.withColumn(rank_column, rank).filter(
            F.col(rank_column) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(df, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS)))
    return filter_top_n(df)
