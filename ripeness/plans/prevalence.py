"""Prevalence and activity of pre-1.0.0 packages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.numeric import safe_divide
from ripeness.functions.times import elapsed_us, to_micros
from ripeness.functions.versions import NUMBERS, is_pre, phase
from ripeness.operators.grouping import explode_literals
from ripeness.operators.snapshots import SnapshotGrid, get_max_state_as_of
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry

_SNAPSHOT_COUNTS = {
    "packages": "true",
    "pre_packages": "major = 0",
    "post_packages": "major > 0",
    "active": "is_active",
    "active_pre": "is_active AND major = 0",
    "active_post": "is_active AND major > 0",
}


def _build_snapshot_grid(study: Study) -> SnapshotGrid:
    return SnapshotGrid(study.start, study.end, study.snapshots)


def _build_snapshot_states(registry: Registry, *extra_cols: str) -> DataFrame:
    grid = _build_snapshot_grid(registry.study)
    states = get_max_state_as_of(
        registry.releases,
        PACKAGE_KEY,
        F.struct(*NUMBERS, "published_at", *extra_cols),
        grid,
    )
    is_active = elapsed_us("published_at", "snapshot_at") <= to_micros(
        registry.study.activity_window
    )
    return states.select(
        *PACKAGE_KEY, "k", grid.instant("k").alias("snapshot_at"), "state.*"
    ).withColumn("is_active", is_active)


def package_snapshots(registry: Registry) -> DataFrame:
    """Return each package's highest version as of each snapshot. A backport never becomes the current version."""
    return (
        _build_snapshot_states(registry, "version")
        .filter("k IS NOT NULL")
        .withColumn("phase", phase(is_pre()))
        .select(
            "ecosystem",
            "package",
            "k",
            "snapshot_at",
            "version",
            "published_at",
            "phase",
            "is_active",
        )
    )


def activity_snapshots(registry: Registry) -> DataFrame:
    """Count total and active packages per phase at each snapshot."""
    snapshot_counts = (
        _build_snapshot_states(registry)
        .groupBy("ecosystem", F.col("k").alias("counted_at"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _SNAPSHOT_COUNTS.items()
            )
        )
    )
    all_snapshots = snapshot_counts.withColumn(
        "k", explode_literals(range(registry.study.snapshots))
    )
    return (
        all_snapshots.groupBy(
            "ecosystem",
            "k",
            _build_snapshot_grid(registry.study).instant("k").alias("snapshot_at"),
        )
        .agg(
            *(
                F.expr(f"sum(if(counted_at = k, {name}, 0)) AS {name}")
                for name in _SNAPSHOT_COUNTS
            )
        )
        .withColumns(
            {
                "pre_share": safe_divide("pre_packages", "packages"),
                "active_share": safe_divide("active", "packages"),
                "pre_share_of_active": safe_divide("active_pre", "active"),
            }
        )
    )


def prevalence_summary(registry: Registry) -> DataFrame:
    """Summarise the pre-1.0.0 package share over the study's few snapshots, with the last snapshot's metrics."""
    last_snapshot_metrics = (
        "packages",
        "pre_share",
        "active_share",
        "pre_share_of_active",
    )
    return (
        activity_snapshots(registry)
        .groupBy("ecosystem")
        .agg(
            F.count("pre_share").alias("instants"),
            F.avg("pre_share").alias("mean"),
            F.stddev("pre_share").alias("stddev"),
            F.median("pre_share").alias("median"),
            *(
                F.max_by(metric, "k").alias(f"last_{metric}")
                for metric in last_snapshot_metrics
            ),
        )
    )
