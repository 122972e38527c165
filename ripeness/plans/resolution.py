"""Resolution of dependency requirements against target releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.ranges import version_sort_key
from ripeness.functions.versions import NUMBERS
from ripeness.operators.joins import count_key_sets, lookup_join
from ripeness.operators.matching import (
    VersionIndex,
    intersection_and_union,
    resolve_requirements,
)
from ripeness.operators.requirements import with_ranges
from ripeness.operators.scratch import checkpoint, scratch_table
from ripeness.plans.keys import (
    PACKAGE_KEY,
    REQUIREMENT_KEY,
    SOURCE_TARGET_KEY,
    TARGET_KEY,
)
from ripeness.plans.registry import Registry


def _current_requirements(registry: Registry) -> DataFrame:
    """Return the distinct requirements of each package's highest version, checkpointed for reuse."""
    edges = registry.edges_of(registry.latest.select(*PACKAGE_KEY, "version"))
    return checkpoint(edges.select(*SOURCE_TARGET_KEY, "requirement").distinct())


def _parse_distinct_requirements(edges: DataFrame) -> DataFrame:
    return with_ranges(edges.select(REQUIREMENT_KEY).distinct())


def _join_target_ranges(edges: DataFrame, ranges: DataFrame) -> DataFrame:
    return lookup_join(
        edges.select(*TARGET_KEY, "requirement").distinct(), ranges, REQUIREMENT_KEY
    )


def _to_target_releases(releases: DataFrame) -> DataFrame:
    release = F.struct(
        version_sort_key(*NUMBERS).alias("position"), "published_at", "version", "major"
    )
    return releases.select(
        F.col("package").alias("target"), "ecosystem", release.alias("release")
    )


def target_range_consensus(registry: Registry) -> DataFrame:
    """Compute the intersection and union of the version ranges accepted by each target's current dependents."""
    edges = _current_requirements(registry)
    ranges = checkpoint(_parse_distinct_requirements(edges).filter("size(ranges) > 0"))
    dependents = (
        lookup_join(edges, ranges, REQUIREMENT_KEY, "left_semi")
        .groupBy(TARGET_KEY)
        .agg(F.count_distinct("source").alias("dependents"))
    )
    return dependents.join(
        intersection_and_union(_join_target_ranges(edges, ranges), TARGET_KEY),
        TARGET_KEY,
    ).selectExpr(
        "ecosystem",
        "target",
        "dependents",
        "ranges AS requirements",
        "intersection AS accepted_by_all",
        "`union` AS accepted_by_any",
    )


def resolve_dependencies(registry: Registry) -> DataFrame:
    """Resolve each dependency to the target release it would have installed when its source was published."""
    all_releases = scratch_table(registry.releases_of_any_date)
    releases = all_releases.filter(registry.has_valid_date())
    target_counts, requirement_counts = count_key_sets(
        registry.dependency_rows, TARGET_KEY, REQUIREMENT_KEY
    )
    registry = registry.with_targets_from(target_counts, all_releases)
    edges = registry.edges_of(releases).select(
        *SOURCE_TARGET_KEY, "version", "requirement", "published_at"
    )
    return resolve_requirements(
        edges,
        _to_target_releases(releases),
        TARGET_KEY,
        requirement_counts,
        target_counts,
    ).selectExpr(
        "ecosystem",
        "source",
        "version",
        "target",
        "requirement",
        "published_at",
        "resolved.version AS resolved_version",
        "newest.version AS newest_version",
    )


def dependency_lag(registry: Registry) -> DataFrame:
    """Compute each current dependency's lag behind its target's highest version, and flag those stuck on 0.y.z."""
    edges = _current_requirements(registry)
    version_index = VersionIndex.of(
        _to_target_releases(registry.releases),
        _join_target_ranges(edges, _parse_distinct_requirements(edges)),
        TARGET_KEY,
    )
    best_matches = version_index.satisfied_intervals.groupBy(
        *TARGET_KEY, "requirement"
    ).agg(
        F.expr("max_by(top.version, place) AS best_version"),
        F.expr("min(releases - place) AS releases_behind"),
        F.expr("bool_and(top.major = 0 AND highest.major > 0) AS stuck_in_pre"),
    )
    return lookup_join(
        edges, best_matches, [*TARGET_KEY, "requirement"], "left"
    ).selectExpr(
        "ecosystem",
        "source",
        "target",
        "requirement",
        """CASE WHEN releases_behind = 0 THEN 'current'
                WHEN releases_behind > 0 THEN 'outdated'
                ELSE 'unsatisfied' END AS status""",
        "best_version",
        "releases_behind",
        "coalesce(stuck_in_pre, false) AS stuck_in_pre",
    )
