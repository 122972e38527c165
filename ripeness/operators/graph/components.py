"""Weakly and strongly connected components.

Nodes are compared by the hash of their ID. The 64-bit to 64-bit hash keeps them distinct, and the pseudorandom
order prevents a path of increasing IDs from being processed one node per iteration.

Checkpoints preserve Spark's size estimate, which every self-join raises to a power. Tables that are repeatedly
joined to tables derived from them are therefore written as scratch tables, whose actual size is measured.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.operators.graph.iteration import UnionBuffer, follow
from ripeness.operators.grouping import union_all
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import CountedFrame, scratch_table, store

# Stop trimming after the first pass that retains more than this fraction of the edges.
_TRIM_STOP_RATIO = 0.9


def weak_components(edges: CountedFrame) -> DataFrame:
    """Return a `component` label for each `node` that has an edge, ignoring edge direction.

    Each node picks the minimum of itself and its neighbours as its representative, and the graph is contracted to
    those until no edges remain. Following the representatives through the levels gives each node its final label.
    """
    levels = []
    while edges.count:
        candidates = edges.rows.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, leader)"
        )
        levels.append(
            store(
                candidates.groupBy("node").agg(
                    F.expr("min_by(leader, xxhash64(leader)) AS label")
                )
            )
        )
        contracted = _join_endpoint_labels(edges, levels[-1]).selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        edges = store(contracted.filter("src != dst").distinct(), scratch_table)

    labels = CountedFrame(
        edges.rows.selectExpr("src AS node", "dst AS label").limit(0), 0
    )
    for level in reversed(levels):
        joined = level.rows.join(
            labels.join_side.selectExpr("node AS label", "label AS final"),
            "label",
            "left",
        )
        labels = replace(
            level, rows=joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels.rows.withColumnRenamed("label", "component")


def strong_components(edges: CountedFrame) -> DataFrame:
    """Return a `component` label for each `node` that lies on a cycle with other nodes.

    Each node is labelled with its minimum ancestor and minimum descendant. If these are the same node, it belongs
    to that node's component. An edge whose endpoints differ in either label cannot be on a cycle.
    The process repeats on the remaining unresolved edges.
    """
    components = UnionBuffer(
        edges.rows.selectExpr("src AS node", "dst AS component").limit(0)
    )
    while (edges := _trim_edges(edges)).count:
        same_label_edges = _join_endpoint_labels(
            edges, _propagate_min_labels(edges)
        ).filter("src_label = dst_label")
        labelled = scratch_table(same_label_edges.select("src", "dst", "src_label.*"))
        components.add(
            labelled.filter("upstream = downstream").selectExpr(
                "src AS node", "upstream AS component"
            )
        )
        unresolved = labelled.filter("upstream != downstream").select("src", "dst")
        edges = CountedFrame(unresolved, unresolved.count())
    return components.rows.distinct()


def _join_endpoint_labels(edges: CountedFrame, labels: CountedFrame) -> DataFrame:
    labelled = edges.rows
    for end in ("src", "dst"):
        labelled = lookup_join(
            labelled,
            labels.join_side.selectExpr(f"node AS {end}", f"label AS {end}_label"),
            [end],
        )
    return labelled


def _trim_edges(edges: CountedFrame) -> CountedFrame:
    """Drop edges that start at a source node or end at a sink node, which removes most of a dependency graph."""
    while edges.count:
        non_source = lookup_join(
            edges.rows,
            edges.join_side.selectExpr("dst AS src").distinct(),
            ["src"],
            "left_semi",
        )
        trimmed = lookup_join(
            non_source,
            edges.join_side.selectExpr("src AS dst").distinct(),
            ["dst"],
            "left_semi",
        )
        previous_edges, edges = edges, store(trimmed)
        if edges.count > _TRIM_STOP_RATIO * previous_edges.count:
            break
    return edges


def _propagate_min_labels(edges: CountedFrame) -> CountedFrame:
    """Return a `label` struct per node with the minimum-hash node `upstream` and `downstream`, including itself.

    Labels propagate along the edges, and each node also adopts its label's label (pointer jumping). This lets an update
    skip a path of any length in one step, so a long cycle converges in a logarithmic number of iterations.
    """
    bidirectional = edges.rows.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )
    bidirectional_edges = CountedFrame(bidirectional, 2 * edges.count)
    initial_labels = bidirectional.selectExpr(
        "stack(3, src, src, dst, dst, dst, src) AS (node, label)", "forward"
    )
    candidates = initial_labels.selectExpr("*", "bigint(NULL) AS known")
    min_label = "min_by(label, xxhash64(label))"
    while True:
        grouped = candidates.groupBy("node", "forward")
        labels = scratch_table(
            grouped.agg(
                F.expr(f"{min_label} AS label"),
                F.expr(f"NOT {min_label} <=> min(known) AS changed"),
            )
        )
        num_nodes, num_changed = labels.selectExpr(
            "count_if(forward)", "count_if(changed)"
        ).first()
        if not num_changed:
            label_pair = F.expr(
                "struct(max_by(label, forward) AS upstream, min_by(label, forward) AS downstream)"
            )
            return CountedFrame(
                labels.groupBy("node").agg(label_pair.alias("label")), num_nodes
            )
        messages = follow(
            bidirectional_edges,
            CountedFrame(labels.filter("changed"), num_changed),
            also_on=["forward"],
        )
        label_lookup = CountedFrame(labels, 2 * num_nodes).join_side.selectExpr(
            "node AS label", "forward", "label AS further"
        )
        jumps = lookup_join(labels, label_lookup, ["label", "forward"]).filter(
            "further != label"
        )
        jump_labels = jumps.selectExpr("node", "forward", "further AS label")
        candidates = union_all(
            [labels.selectExpr("*", "label AS known"), messages, jump_labels]
        )
