"""Connected components by hooking and pointer jumping, based on Shiloach and Vishkin (1982)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` has two columns of node ids. The result has no rows for the roots themselves.

    Each pass hooks every node to its smallest neighbour, compresses the resulting trees and
    contracts each into one node. Every two passes at least halve the number of nodes with an edge,
    and path compression takes logarithmic time, so long chains and large stars converge quickly.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(_normalise_edges(edges.toDF("high", "low")))
        forests = []
        while not edges.isEmpty():
            parents = edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
            forests.append(_compress_paths(scratch.stage(parents), scratch))
            lookup_df = broadcast_if_small(forests[-1])
            contracted_edges = _follow_pointers(
                _follow_pointers(edges, "high", lookup_df), "low", lookup_df
            )
            previous_edges, edges = edges, scratch.stage(
                _normalise_edges(contracted_edges)
            )
            scratch.free(previous_edges)
        roots = forests.pop() if forests else edges.toDF("node", "root")
        while forests:
            roots = _follow_pointers(forests.pop(), "root", roots).unionByName(roots)
            roots = scratch.stage(roots) if forests else roots
        return stage(roots)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("high", "low").alias("high"), F.least("high", "low").alias(
        "low"
    )
    return edges.filter(F.col("high") != F.col("low")).select(*endpoints).distinct()


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent in `pointers`, if it has one."""
    targets = pointers.select("node", F.col("root").alias("_target"))
    joined_df = lookup(df, targets, {"node": column})
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _compress_paths(pointers: DataFrame, scratch: Scratch) -> DataFrame:
    """Make every node of a staged forest point directly to its root."""
    while True:
        lookup_df = broadcast_if_small(pointers)
        if (
            lookup(pointers, lookup_df.select("node"), {"node": "root"}, "semi").count()
            == 0
        ):
            return pointers
        next_pointers = pointers
        for _ in range(_JUMPS_PER_PASS):
            next_pointers = _follow_pointers(next_pointers, "root", lookup_df)
        previous_pointers = pointers
        pointers = scratch.stage(next_pointers)
        scratch.free(previous_pointers)
