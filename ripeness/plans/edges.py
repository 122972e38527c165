"""Derive current snapshots of the dependency graph from the full dependency history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.ranges import FLAGS
from ripeness.functions.versions import phase
from ripeness.operators.grouping import last_per_group
from ripeness.operators.joins import lookup_join
from ripeness.plans.keys import PACKAGE_KEY, SOURCE_KEY, SOURCE_TARGET_KEY, TARGET_KEY
from ripeness.plans.registry import Registry


def with_target_phase(registry: Registry, edges: DataFrame) -> DataFrame:
    """Classify edges and add `target_phase`, which is 0.y.z only if the requirement allows no version >= 1.0.0."""
    return registry.classify(edges).withColumn("target_phase", phase("i_dev"))


def get_latest_edges(registry: Registry, counted: bool = False) -> DataFrame:
    """Return `Registry.edges_of` for each package's highest version, with `source_phase` and `target_phase`."""
    latest = registry.latest.selectExpr(
        *PACKAGE_KEY, "version", "phase AS source_phase"
    )
    return with_target_phase(registry, registry.edges_of(latest, counted))


def current_edges(registry: Registry) -> DataFrame:
    """Return the dependencies of each package's highest version, with source and target phases."""
    edges = registry.repeated(get_latest_edges(registry, counted=True))
    return edges.select(
        "ecosystem",
        "source",
        "version",
        "target",
        "requirement",
        "source_phase",
        "target_phase",
    )


def get_all_edges(registry: Registry) -> DataFrame:
    """Return the full curated dependency history, for queries that are insensitive to duplicate rows."""
    return registry.with_known_targets(registry.declarations)


def last_edge_per_pair(registry: Registry) -> DataFrame:
    """Return the latest requirement for each source-target pair, even if a later release removed it."""
    latest = last_per_group(
        registry.declarations,
        SOURCE_TARGET_KEY,
        ["release_order", *_requirement_columns(registry)],
    )
    return registry.with_known_targets(latest)


def last_edges_per_source(registry: Registry, all_edges: bool = False) -> DataFrame:
    """Return one edge from each source's highest release with dependencies, or all distinct ones if `all_edges`."""
    if not all_edges:
        order_by = ["target", *_requirement_columns(registry)]
        return last_per_group(
            registry.last_declarations(order_by),
            SOURCE_KEY,
            ["release_order", *order_by],
        )
    edges = get_all_edges(registry)
    last_releases = last_per_group(edges, SOURCE_KEY, ["release_order"])
    return lookup_join(
        edges, last_releases, [*SOURCE_KEY, "release_order"], "left_semi"
    ).distinct()


def required_names(registry: Registry) -> DataFrame:
    """Return each `source` and every `package` it has depended on, for joins to already curated packages."""
    return registry.declarations.selectExpr("ecosystem", "source", "target AS package")


def dependents_per_phase(registry: Registry) -> DataFrame:
    """Count distinct all-time dependents per target and target phase. May include unknown targets."""
    edges = with_target_phase(registry, registry.declarations)
    return edges.groupBy(*TARGET_KEY, "target_phase").agg(
        F.count_distinct("source").alias("dependents")
    )


def _requirement_columns(registry: Registry) -> list[str]:
    """List the requirement column and any precomputed range columns, to avoid looking them up again."""
    return [
        name
        for name in ("requirement", "intervals", *FLAGS)
        if name in registry.declarations.columns
    ]
