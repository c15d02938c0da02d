"""Tests for hierarchy and connected component operators against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from careops.operators.graphs import (
    find_ancestors,
    connected_components,
    count_descendants,
    find_roots,
)
from tests.support import sort_rows, rows


def _build_chain(prefix: str, length: int, head_parent: str | None) -> dict:
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else head_parent for n in range(length)
    }


def _build_mixed_hierarchy() -> dict:
    rng = random.Random(3)
    return {
        **_build_chain("deep", 70, None),
        **_build_chain("orphan", 3, "nobody"),
        **_build_chain("self", 1, "self0"),
        **_build_chain("pair", 2, "pair1"),
        **_build_chain("even", 8, "even7"),
        **_build_chain("odd", 13, "odd12"),
        **_build_chain("tail", 20, "odd5"),
        **{f"leaf{n}": "deep3" for n in range(40)},
        **{f"any{n}": f"any{rng.randrange(64)}" for n in range(60)},
    }


HIERARCHIES = {
    "tangle": _build_mixed_hierarchy(),
    "loop alone": _build_chain("loop", 16, "loop15"),
    "chain that ends on a pass": _build_chain("link", 9, None),
    "roots alone": {"a": None, "b": "nobody"},
}


def _walk_ancestors(parents: dict, node: str) -> tuple[list[str], bool]:
    """Return the ancestor path, including ``node`` itself, and whether it reaches a cycle."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in parents


@pytest.fixture(params=HIERARCHIES)
def hierarchy(request, spark):
    parents = HIERARCHIES[request.param]
    edges_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    return edges_df, {node: _walk_ancestors(parents, node) for node in parents}


def test_find_roots(hierarchy, either_join):
    edges_df, paths = hierarchy
    assert rows(find_roots(edges_df)) == sort_rows(
        (
            (node, None, None, True)
            if has_cycle
            else (node, path[-1], len(path) - 1, False)
        )
        for node, (path, has_cycle) in paths.items()
    )


def test_count_descendants(hierarchy):
    edges_df, paths = hierarchy
    path_counts = Counter(node for path, _ in paths.values() for node in path)
    assert rows(count_descendants(edges_df)) == sort_rows(
        (node, count - 1) for node, count in path_counts.items()
    )


def test_find_ancestors(hierarchy):
    edges_df, paths = hierarchy
    assert rows(find_ancestors(edges_df)) == sort_rows(
        (node, ancestor) for node, (path, _) in paths.items() for ancestor in path
    )


def test_connected_components(spark, either_join):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((999, leaf) for leaf in range(200, 230)),
        *((rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)),
    ]
    components: list[set] = []
    for a, b in edges:
        overlapping = [nodes for nodes in components if nodes & {a, b}]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            {a, b}.union(*overlapping)
        ]

    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (1, 1), (2, None)], "a int, b int"
    )
    expected = [
        (node, min(nodes)) for nodes in components if len(nodes) > 1 for node in nodes
    ]
    assert rows(connected_components(edges_df)) == sort_rows(expected)
