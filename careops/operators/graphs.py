"""Hierarchy traversal and connected components, with support for cycles and unlimited depth.

A hierarchy is a DataFrame of ``node`` and ``parent`` with one row per non-null node. A node whose parent is null or
unknown is a root. Traversal uses pointer jumping: each iteration at least doubles the distance covered, so the number
of iterations is logarithmic in the depth. Each iteration is materialized to shared storage, which truncates the
lineage and lets the job survive executor loss.
"""

from pyspark.sql import DataFrame

from careops.operators.joins import fits_broadcast, salted_join
from careops.operators.shaping import project, union_by_name, summarize
from careops.sources.scratch import materialize, materialize_with_metrics

# Hops per iteration when the pointer table is small enough to broadcast, since those hops need no shuffle.
BROADCAST_HOPS = 7


def _nullify_unknown_parents(edges: DataFrame) -> DataFrame:
    """Set ``parent`` to null where it does not reference an existing node."""
    edges = materialize(project(edges, "node parent"))
    joined = salted_join(
        edges, project(edges, parent="node", known="true"), "parent", "left"
    )
    return project(joined, "node", parent="if(known, parent, NULL)")


def _materialize_pointers(pointers: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        pointers, waiting="count_if(NOT rooted)", deepest="max(if(rooted, depth, NULL))"
    )


def _jump_pointers(pointers: DataFrame, next_pointers: DataFrame) -> DataFrame:
    """Advance each node's pointer to its target's target. A root points to itself."""
    joined = salted_join(pointers, next_pointers, "ahead")
    return project(
        joined,
        "node",
        ahead="next_ahead",
        depth="depth + next_depth",
        rooted="next_rooted",
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root, assuming that every non-null parent exists. See :func:`find_roots`."""
    is_root = "parent IS NULL"
    pointers, metrics = _materialize_pointers(
        project(
            edges,
            "node",
            ahead="coalesce(parent, node)",
            depth=f"if({is_root}, 0L, 1L)",
            rooted=is_root,
        )
    )
    resolved_dfs: list[DataFrame] = []
    jump_distance = 1
    # Nodes with a depth below `jump_distance` are resolved. Depths are contiguous, so if no node has a depth of
    # exactly `jump_distance - 1`, all unresolved nodes lead into a cycle.
    while metrics["waiting"] and metrics["deepest"] == jump_distance - 1:
        all_pointers = union_by_name([*resolved_dfs, pointers])
        next_pointers = project(
            all_pointers,
            ahead="node",
            next_ahead="ahead",
            next_depth="depth",
            next_rooted="rooted",
        )
        hops = BROADCAST_HOPS if fits_broadcast(next_pointers) else 1
        unresolved = pointers.filter("NOT rooted")
        for _ in range(hops):
            unresolved = _jump_pointers(unresolved, next_pointers)
        resolved_dfs.append(pointers.filter("rooted"))
        pointers, metrics = _materialize_pointers(unresolved)
        jump_distance *= hops + 1
    return project(
        union_by_name([*resolved_dfs, pointers]),
        "node",
        root="if(rooted, ahead, NULL)",
        depth="CAST(if(rooted, depth, NULL) AS INT)",
        reaches_cycle="NOT rooted",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node with its ``root``, its ``depth`` and a ``reaches_cycle`` flag.

    A root is its own root at depth 0. Root and depth are null for nodes that are on or lead into a cycle.
    """
    return _resolve_roots(_nullify_unknown_parents(edges))


def _propagate_counts(state: DataFrame) -> DataFrame:
    """Run one iteration of :func:`count_descendants`. The smallest node visited becomes the label of a cycle."""
    next_pointers = project(
        state, ahead="node", next_ahead="ahead", next_smallest="smallest"
    )
    joined = salted_join(
        project(state, "node ahead below smallest"), next_pointers, "ahead", "left"
    )
    messages = project(state.filter("ahead IS NOT NULL"), "below", node="ahead")
    received_counts = summarize(messages, "node", gain="sum(below)", senders="count(*)")
    return project(
        joined.join(received_counts, "node", "left"),
        "node senders",
        ahead="next_ahead",
        below="below + coalesce(gain, 0)",
        smallest="least(smallest, next_smallest)",
        renamed="senders IS NOT NULL AND next_smallest < smallest",
    )


def count_descendants(edges: DataFrame) -> DataFrame:
    """Return each node with its number of ``descendants``, excluding itself.

    Avoids building ancestor-descendant pairs. At jump distance n, each node holds the count of nodes fewer than n
    levels below it and sends that count to its ancestor n levels up, which doubles n. At convergence, only nodes on a
    cycle still receive counts. Every node on a cycle is an ancestor of all nodes that lead into that cycle.
    """
    initial_state = project(
        _nullify_unknown_parents(edges),
        "node",
        ahead="parent",
        below="1L",
        smallest="node",
    )
    state = materialize(initial_state)
    prev_receiver_count = None
    while True:
        state, metrics = materialize_with_metrics(
            _propagate_counts(state),
            receivers="count(senders)",
            renamed="count_if(renamed)",
        )
        if metrics["receivers"] in (0, prev_receiver_count) and not metrics["renamed"]:
            break
        prev_receiver_count = metrics["receivers"]

    cycle_nodes = state.filter("senders IS NOT NULL")
    cycle_counts = summarize(cycle_nodes, "smallest", descendants="sum(senders) - 1")
    return union_by_name(
        [
            project(state.filter("senders IS NULL"), "node", descendants="below - 1"),
            project(
                salted_join(
                    project(cycle_nodes, "node smallest"), cycle_counts, "smallest"
                ),
                "node descendants",
            ),
        ]
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as distinct ``node`` and ``ancestor`` pairs, including each node with itself.

    The result has one row per node and level, so it is best suited to shallow hierarchies such as org charts.
    """
    initial_pairs = _nullify_unknown_parents(edges).selectExpr(
        "node", "stack(2, node, 0, parent, 1) AS (ancestor, distance)"
    )
    paths = initial_pairs.filter("ancestor IS NOT NULL")
    max_distance = 1
    while True:
        pairs, metrics = materialize_with_metrics(
            summarize(paths, "node ancestor", distance="min(distance)"),
            farthest="max(distance)",
        )
        if metrics["farthest"] != max_distance:
            return pairs.drop("distance")
        frontier = project(
            pairs.filter(f"distance = {max_distance}"), "node", via="ancestor"
        )
        new_paths = salted_join(
            frontier,
            project(
                pairs, "ancestor", via="node", distance=f"distance + {max_distance}"
            ),
            "via",
        )
        paths = union_by_name([pairs, new_paths.drop("via")])
        max_distance = 2 * max_distance


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest node in its connected ``component``.

    Each iteration hooks every node to its smallest neighbour, contracts the resulting trees to their roots, and passes
    the edges between different trees to the next iteration. The node count at least halves every two iterations.
    Self-loops and edges with a null endpoint are ignored.
    """
    labels = None
    while True:
        canonical_edges = project(
            edges.filter("a != b"), low="least(a, b)", high="greatest(a, b)"
        ).distinct()
        canonical_edges, metrics = materialize_with_metrics(
            canonical_edges, edges="count(*)"
        )
        if not metrics["edges"]:
            return (
                project(canonical_edges, node="high", component="low")
                if labels is None
                else labels
            )

        endpoints = union_by_name(
            [
                project(canonical_edges, node="high", parent="low"),
                project(canonical_edges, node="low"),
            ]
        )
        roots = _resolve_roots(summarize(endpoints, "node", parent="min(parent)"))
        if labels is None:
            labels = project(roots, "node", component="root")
        else:
            labels_with_roots = salted_join(
                labels, project(roots, "root", component="node"), "component", "left"
            )
            labels = materialize(
                project(
                    labels_with_roots, "node", component="coalesce(root, component)"
                )
            )

        edges_with_low_root = salted_join(
            canonical_edges, project(roots, low="node", a="root"), "low"
        )
        edges = salted_join(
            project(edges_with_low_root, "a high"),
            project(roots, high="node", b="root"),
            "high",
        )


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the row count of each row's group (null for a null group) without shuffling a whole group to one task."""
    return salted_join(
        df, summarize(df, group_col, **{output_col: "count(*)"}), group_col, "left"
    )
