"""Transitive analyses of each ecosystem's current dependency graph."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.numeric import share_where
from ripeness.functions.versions import POST, PRE
from ripeness.operators import graph
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import CountedFrame, checkpoint, store
from ripeness.plans.keys import TARGET_KEY
from ripeness.plans.registry import Registry

_NODE_COLUMNS = ("ecosystem", "package", "phase")


@dataclass(frozen=True)
class DependencyGraph:
    """Graph of released packages, with distinct edges from their highest versions to other packages.

    Node IDs follow package name order within an ecosystem, so the minimum `node` also has the minimum name.
    """

    nodes: CountedFrame
    links: CountedFrame

    @classmethod
    def of(cls, registry: Registry) -> DependencyGraph:
        sorted_packages = registry.latest.select(*_NODE_COLUMNS, "version").orderBy(
            "ecosystem", "package"
        )
        nodes = store(
            sorted_packages.withColumn("node", F.monotonically_increasing_id())
        )
        targets = nodes.rows.selectExpr("ecosystem", "package AS target", "node AS dst")
        edges = lookup_join(
            registry.declared_by(nodes.rows.withColumnRenamed("node", "src")),
            targets,
            TARGET_KEY,
        )
        return cls(
            nodes, store(edges.filter("src != dst").select("src", "dst").distinct())
        )

    def degrees(self, endpoint_col: str, output_col: str) -> DataFrame:
        """Count edges per node: out-degree if `endpoint_col` is `src`, in-degree if it is `dst`."""
        return self.links.rows.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.count("*").alias(output_col)
        )


def pre_exposure_depth(registry: Registry) -> DataFrame:
    """Find each package's nearest pre-1.0.0 package and its distance in hops; null if none is reachable."""
    network = DependencyGraph.of(registry)
    nodes = network.nodes.rows
    paths = graph.nearest_goal(network.links, nodes.filter(F.col("phase") == PRE))
    named_paths = lookup_join(
        paths,
        nodes.selectExpr("node AS nearest", "package AS nearest_pre"),
        ["nearest"],
    )
    return nodes.join(named_paths, "node", "left").select(
        *_NODE_COLUMNS, "hops", "nearest_pre"
    )


def transitive_dependents(registry: Registry) -> DataFrame:
    """Count each package's direct dependents, all transitive dependents and stable transitive dependents."""
    network = DependencyGraph.of(registry)
    marked_nodes = replace(
        network.nodes,
        rows=network.nodes.rows.withColumn("is_marked", F.col("phase") == POST),
    )
    return (
        network.nodes.rows.join(
            graph.count_ancestors(network.links, marked_nodes), "node"
        )
        .join(network.degrees("dst", "direct"), "node", "left")
        .selectExpr(
            *_NODE_COLUMNS,
            "coalesce(direct, 0) AS direct_dependents",
            "ancestors AS all_dependents",
            "marked AS stable_dependents",
        )
    )


def package_influence(registry: Registry, damping: float = 0.85) -> DataFrame:
    """Compute each package's PageRank within its ecosystem, with edges directed from dependent to dependency."""
    network = DependencyGraph.of(registry)
    weights = graph.page_rank(network.links, network.nodes, damping)
    weighted_nodes = checkpoint(network.nodes.rows.join(weights, "node"))
    ecosystem_totals = weighted_nodes.groupBy("ecosystem").agg(
        F.sum("weight").alias("total")
    )
    return weighted_nodes.join(F.broadcast(ecosystem_totals), "ecosystem").selectExpr(
        *_NODE_COLUMNS, "weight / total AS score"
    )


def dependency_components(registry: Registry) -> DataFrame:
    """Summarise the weakly connected components, each labelled with its minimum package name."""
    network = DependencyGraph.of(registry)
    return (
        network.nodes.rows.join(graph.weak_components(network.links), "node", "left")
        .join(network.degrees("src", "links"), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("label"), "ecosystem")
        .agg(
            F.expr("min(package) AS component"),
            F.expr("count(*) AS packages"),
            F.expr("coalesce(sum(links), 0) AS links"),
            share_where(F.col("phase") == PRE).alias("pre_share"),
        )
        .drop("label")
    )


def dependency_cycles(registry: Registry) -> DataFrame:
    """Return packages in cycles, with the minimum package name and size of their strongly connected component."""
    network = DependencyGraph.of(registry)
    members = checkpoint(
        network.nodes.rows.join(graph.strong_components(network.links), "node")
    )
    groups = members.groupBy("component").agg(
        F.min("package").alias("cycle_group"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        *_NODE_COLUMNS, "cycle_group", "group_size"
    )
