"""Breadth-first searches that propagate only the current frontier in each iteration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripeness.operators.graph.iteration import UnionBuffer, follow
from ripeness.operators.grouping import union_all
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import CountedFrame, checkpoint, store

# Hub sets are fixed-width bitmaps. Hubs beyond this limit are treated as regular nodes, so their pairs are enumerated.
MAX_HUBS = 1024

_IDS_PER_BLOCK = 64


def nearest_goal(edges: CountedFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum `hops` and `nearest` goal for each `node` that reaches `goals`, breaking ties by lowest ID."""
    frontier = store(goals.selectExpr("node", "0 AS hops", "node AS nearest"))
    visited = UnionBuffer(frontier.rows)
    while frontier.count:
        candidates = follow(_reverse_edges(edges), frontier).groupBy("node")
        shortest = candidates.agg(
            F.expr("min(hops) + 1 AS hops"), F.expr("min(nearest) AS nearest")
        )
        frontier = store(shortest.join(visited.rows, "node", "left_anti"))
        visited.add(frontier.rows)
    return visited.rows


def count_ancestors(edges: CountedFrame, nodes: CountedFrame) -> DataFrame:
    """Count exactly how many other nodes reach each `node` (`ancestors`), and how many of those are `marked`.

    `nodes` must have an `is_marked` flag. Pairs connected through a hub are counted by equivalence class without
    being enumerated; only the remaining pairs are found by propagating origin bitmaps along the edges.
    """
    hubs = _hubs(edges)
    if hubs.count:
        partial_counts = _HubReachability(hubs).tallies(edges, nodes)
    else:
        partial_counts = [
            _count_ancestors(
                _propagate_bitmaps(
                    edges,
                    _init_origin_bitmaps(nodes, "node", "is_marked"),
                    ["is_marked"],
                )
            )
        ]
    zero_counts = nodes.rows.selectExpr("node", "0 AS ancestors", "0 AS marked")
    sums = [F.sum(count_col).alias(count_col) for count_col in ("ancestors", "marked")]
    return union_all([zero_counts, *partial_counts]).groupBy("node").agg(*sums)


def _reverse_edges(edges: CountedFrame) -> CountedFrame:
    return replace(edges, rows=edges.rows.selectExpr("dst AS src", "src AS dst"))


def _hubs(edges: CountedFrame) -> CountedFrame:
    """Return the hub nodes, indexed by `number`.

    A hub's in-degree times out-degree exceeds the graph's edge count, or its own degree times the bitmap block size.
    """
    endpoints = edges.rows.selectExpr(
        "stack(2, src, 1D, 0D, dst, 0D, 1D) AS (node, leaving, arriving)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.expr("sum(leaving) * sum(arriving) AS pairs"), F.expr("count(*) AS degree")
    )
    hubs = node_stats.filter(f"pairs > least({edges.count}, {_IDS_PER_BLOCK} * degree)")
    order_by = [F.desc("pairs"), "node"]
    hub_index = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by)) - 1
    return store(
        hubs.orderBy(*order_by)
        .limit(MAX_HUBS)
        .select("node", hub_index.alias("number"))
    )


@dataclass(frozen=True)
class _HubReachability:
    """Hub labelling: `ahead` holds the hubs a node reaches and `behind` the hubs that reach it, including itself.

    A hub connects a source to a destination if and only if it is in the source's `ahead` and destination's `behind`.
    """

    hubs: CountedFrame

    def tallies(self, edges: CountedFrame, nodes: CountedFrame) -> list[DataFrame]:
        out_hubs = self._reached(_reverse_edges(edges), "ahead")
        in_hubs = self._reached(edges, "behind")
        sorted_nodes = (
            nodes.rows.join(out_hubs, "node", "left")
            .join(in_hubs, "node", "left")
            .orderBy("ahead", "node")
        )
        indexed_nodes = store(
            sorted_nodes.withColumn("number", F.monotonically_increasing_id())
        )

        # Prune the search at nodes the origin reaches through a hub, since that hub also covers their descendants.
        labelled_edges = lookup_join(
            edges.rows,
            indexed_nodes.rows.selectExpr("node AS dst", "behind"),
            ["dst"],
            "left",
        )
        non_hub_bitmaps = _propagate_bitmaps(
            replace(edges, rows=checkpoint(labelled_edges)),
            _init_origin_bitmaps(indexed_nodes, "number", "is_marked", "ahead"),
            ["is_marked", "ahead"],
            passes=f"NOT {self._overlap('ahead', 'behind')}",
        )
        return [
            self._through_hubs(indexed_nodes.rows),
            _count_ancestors(non_hub_bitmaps),
        ]

    @property
    def _blocks(self) -> range:
        return range(-(-self.hubs.count // _IDS_PER_BLOCK))

    def _overlap(self, one: str, other: str) -> str:
        return f"coalesce({' OR '.join(f'({one}[{block}] & {other}[{block}]) != 0' for block in self._blocks)}, false)"

    def _reached(self, edges: CountedFrame, name: str) -> DataFrame:
        seeds = _init_origin_bitmaps(self.hubs, "number")
        bitmap = ", ".join(
            f"bit_or(if(block = {block}, bits, 0L))" for block in self._blocks
        )
        return (
            union_all([seeds.rows, _propagate_bitmaps(edges, seeds)])
            .groupBy("node")
            .agg(F.expr(f"array({bitmap}) AS {name}"))
        )

    def _through_hubs(self, nodes: DataFrame) -> DataFrame:
        """Count the ancestors connected through a hub.

        Nodes with equal hub sets form one weighted class, and each pair of classes is counted at its first common hub.
        """

        def explode_hubs(classes: DataFrame, name: str) -> DataFrame:
            exploded = classes.selectExpr(
                "*", f"explode(sequence(0, {self.hubs.count - 1})) AS hub"
            )
            return exploded.filter(
                f"bit_get({name}[int(hub div {_IDS_PER_BLOCK})], hub % {_IDS_PER_BLOCK}) = 1"
            )

        weights = [
            F.expr("count(*) AS ancestors"),
            F.expr("count_if(is_marked) AS marked"),
        ]
        src_classes = explode_hubs(nodes.groupBy("ahead").agg(*weights), "ahead")
        earlier_hubs = f"""transform(behind, (bits, block) -> CASE WHEN block < hub div {_IDS_PER_BLOCK} THEN bits
            WHEN block = hub div {_IDS_PER_BLOCK} THEN bits & ~shiftleft(-1L, hub) ELSE 0L END)"""
        dst_classes = explode_hubs(nodes.select("behind").distinct(), "behind")
        totals = (
            lookup_join(
                src_classes,
                dst_classes.withColumn("earlier", F.expr(earlier_hubs)),
                ["hub"],
            )
            .filter(f"NOT {self._overlap('ahead', 'earlier')}")
            .groupBy("behind")
            .agg(F.expr("sum(ancestors) AS ancestors"), F.expr("sum(marked) AS marked"))
        )
        reaches_itself = self._overlap("ahead", "behind")
        return lookup_join(nodes, totals, ["behind"]).selectExpr(
            "node",
            f"ancestors - int({reaches_itself}) AS ancestors",
            f"marked - int({reaches_itself} AND is_marked) AS marked",
        )


def _init_origin_bitmaps(
    origins: CountedFrame, id_col: str, *extra_cols: str
) -> CountedFrame:
    block = f"{id_col} div {_IDS_PER_BLOCK} AS block"
    bits = f"shiftleft(1L, int({id_col} % {_IDS_PER_BLOCK})) AS bits"
    return replace(
        origins, rows=origins.rows.selectExpr("node", block, *extra_cols, bits)
    )


def _propagate_bitmaps(
    edges: CountedFrame,
    seeds: CountedFrame,
    extra_cols: Sequence[str] = (),
    passes: str = "true",
) -> DataFrame:
    """Return the origins that reach each node, excluding the node itself, as disjoint bitmaps.

    Origin sets are propagated as one row per block of 64 IDs and per value of `extra_cols`, so a large set stays
    compact and is still distributed across many tasks. They only traverse edges that satisfy the `passes` predicate.
    """
    frontier = seeds
    visited = UnionBuffer(seeds.rows.limit(0))
    while frontier.count:
        known = seeds.rows.union(visited.rows).withColumnRenamed("bits", "known_bits")
        is_frontier_sparse = frontier.count < seeds.count // _IDS_PER_BLOCK
        if is_frontier_sparse:
            known = lookup_join(
                known, frontier.join_side.select("block"), ["block"], "left_semi"
            )
        incoming = follow(edges, frontier).filter(passes).select(seeds.rows.columns)
        grouped = union_all([incoming, known]).groupBy("node", "block", *extra_cols)
        new_bits = grouped.agg(
            F.expr("bit_or(bits) & ~coalesce(bit_or(known_bits), 0) AS bits")
        )
        frontier = store(new_bits.filter("bits != 0"))
        visited.add(frontier.rows)
    return visited.rows


def _count_ancestors(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.selectExpr(
        "node", "bit_count(bits) AS ancestors", "if(is_marked, ancestors, 0) AS marked"
    )
