"""PageRank, computed by accumulating residuals propagated along the edges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.operators.graph.iteration import UnionBuffer, follow
from ripeness.operators.scratch import CountedFrame, checkpoint, store

# The self-join that squares the transition matrix is limited to this many rows or the edge count, whichever is larger.
MIN_JOIN_BUDGET = 500_000

# Assume the residual is cycling once an iteration keeps the active node count above this share of the previous count.
_DOUBLING_MIN_SHARE = 0.7
# Stop squaring once no node propagates more than this fraction of its incoming weight.
_NEGLIGIBLE_FRACTION = 1e-4


def page_rank(
    edges: CountedFrame,
    nodes: CountedFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return a `weight` per node proportional to its PageRank, within a relative error of `tolerance`.

    Each node starts with a residual of one and propagates a damped share of its residual to its successors.
    Redistributing the weight of dangling nodes uniformly would only rescale the result, so the caller's normalisation
    accounts for it. Outside cycles, the residual reaches zero within the graph's depth. Within cycles it would take
    over a hundred iterations to decay, so the transition matrix is squared when the join budget allows.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    out_weights = store(
        edges.rows.groupBy("src").agg(F.expr(f"{damping}D / count(*) AS part"))
    )
    transitions = replace(
        edges, rows=checkpoint(edges.rows.join(out_weights.join_side, "src"))
    )
    residual = replace(nodes, rows=nodes.rows.selectExpr("node", "1D AS weight"))
    residual_mass = nodes.count
    contributions = UnionBuffer(residual.rows.limit(0))
    squaring_threshold = nodes.count
    while residual_mass > tolerance * (1 - damping):
        contributions.add(residual.rows)
        num_senders = residual.count
        incoming = checkpoint(
            follow(transitions, residual)
            .groupBy("node")
            .agg(F.expr("sum(weight * part) AS weight"))
        )
        num_receivers, residual_mass = incoming.selectExpr(
            "count(*)", "coalesce(sum(weight), 0)"
        ).first()
        residual = CountedFrame(incoming, num_receivers)
        if _DOUBLING_MIN_SHARE * num_senders < num_receivers <= squaring_threshold:
            transitions, residual = _square_transitions(
                transitions, residual, budget=max(edges.count, MIN_JOIN_BUDGET)
            )
            squaring_threshold = num_receivers // 2
    return contributions.rows.groupBy("node").agg(F.sum("weight").alias("weight"))


def _square_transitions(
    transitions: CountedFrame, residual: CountedFrame, budget: int
) -> tuple[CountedFrame, CountedFrame]:
    """Repeatedly square the transition matrix, and return it with a residual that yields the same total.

    With transition matrix A, residual f sums to f + Af + AAf + ..., as does residual f + Af with matrix AA.
    Encoding the residual as transitions from a null node lets one self-join compute both.
    """
    active = transitions.rows.join(
        residual.join_side.withColumnRenamed("node", "src"), "src", "left_semi"
    )
    matrix = store(
        active.unionByName(
            residual.rows.selectExpr(
                "bigint(NULL) AS src", "node AS dst", "weight AS part"
            )
        )
    )
    while _should_square_transitions(matrix, budget):
        next_hop = matrix.join_side.selectExpr(
            "src AS dst", "dst AS next", "part AS next_part"
        )
        squared = matrix.rows.join(next_hop, "dst").selectExpr(
            "src", "next AS dst", "part * next_part AS part"
        )
        with_residual = squared.unionByName(matrix.rows.filter("src IS NULL"))
        matrix = store(
            with_residual.groupBy("src", "dst").agg(F.expr("sum(part) AS part"))
        )
    return matrix, replace(
        residual,
        rows=matrix.rows.filter("src IS NULL").selectExpr(
            "dst AS node", "part AS weight"
        ),
    )


def _should_square_transitions(transitions: CountedFrame, budget: int) -> bool:
    """Return whether the weights are still significant and the self-join, sized from node degrees, fits `budget`."""
    endpoints = transitions.rows.selectExpr(
        "stack(2, src, part, dst, NULL) AS (node, leaving)"
    ).filter("node IS NOT NULL")
    node_stats = endpoints.groupBy("node").agg(
        F.expr("double(count(leaving)) * count_if(leaving IS NULL) AS paths"),
        F.expr("sum(leaving) AS passed_on"),
    )
    return bool(
        node_stats.selectExpr(
            f"max(passed_on) > {_NEGLIGIBLE_FRACTION} AND sum(paths) <= {budget}"
        ).first()[0]
    )
