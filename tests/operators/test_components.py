"""Tests for connected components against a pure Python flood fill."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.sources.literals import create_literal_df
from tests.support import collect_by_key

_RNG = random.Random(5)
GRAPHS = {
    "nothing": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (-4, 2**40)],
    "rising chain": list(pairwise(range(300))),
    "shuffled chain": list(pairwise(_RNG.sample(range(60), 60))),
    "star around the largest": [(99, leaf) for leaf in range(99)],
    "random": [(_RNG.randrange(150), _RNG.randrange(150)) for _ in range(110)],
}


def flood_fill(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [] if start in roots else [start]
        while stack:
            node = stack.pop()
            roots[node] = start
            stack += [
                neighbour for neighbour in neighbours[node] if neighbour not in roots
            ]
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components(spark, many_partitions, shape):
    edges_df = create_literal_df(spark, GRAPHS[shape], "one bigint, other bigint")
    assert collect_by_key(connected_components(edges_df), "node", "root") == flood_fill(
        GRAPHS[shape]
    )
