"""Test connected components against a depth-first search reference implementation."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from shelfmill.operators.components import connected_components
from tests.plain_queries import find_connected_components
from tests.support import make_df, values


def make_graph():
    """Build an ascending path, a shuffled path, a star with a self-loop and sparse random edges."""
    rng = random.Random(5)
    return [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((500, leaf) for leaf in range(400, 600)),
        *((-rng.randrange(1, 150), -rng.randrange(150, 300)) for _ in range(150)),
    ]


@pytest.mark.parametrize("edges_per_contraction", [1, 10**6])
def test_components_match_dfs_reference(spark, no_broadcasts, edges_per_contraction):
    edges_df = make_df(spark, {"node": "bigint", "root": "bigint"}, make_graph())
    root_by_node = find_connected_components(make_graph())
    sizes = Counter(root_by_node.values())
    actual = values(
        connected_components(edges_df, edges_per_contraction), "node", "root", "size"
    )
    assert actual == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )
