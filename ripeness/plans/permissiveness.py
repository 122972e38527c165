"""Update types accepted by requirements, and adoption lag after a target reaches 1.0.0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.numeric import safe_divide
from ripeness.functions.times import day_between, elapsed_days, month_end
from ripeness.functions.versions import NUMBERS
from ripeness.operators.distributions import describe
from ripeness.operators.grouping import unpivot_metrics, count_monthly, last_per_group
from ripeness.operators.joins import count_keys, salted_lookup_join
from ripeness.operators.scratch import store
from ripeness.plans.edges import last_edge_per_pair, with_target_phase
from ripeness.plans.keys import SOURCE_KEY, SOURCE_TARGET_KEY, TARGET_KEY
from ripeness.plans.registry import Registry


def monthly_permissiveness(registry: Registry) -> DataFrame:
    """Compute the monthly shares of requirements on 0.y.z versions that accept patch and minor updates.

    Only the last such requirement per source, target and month is counted. The two shares overlap.
    """
    edges = registry.classify(registry.declared_by(registry.releases))
    pre_edges = edges.filter("i_dev").withColumn("month_end", month_end("published_at"))
    latest_edges = last_per_group(
        pre_edges,
        [*SOURCE_TARGET_KEY, "month_end"],
        [*NUMBERS, "requirement", "i_patch", "i_minor"],
    )
    counts = {
        "sources": F.count_distinct("source"),
        "edges": F.count("*"),
        "patches": F.count_if("i_patch"),
        "minors": F.count_if("i_minor"),
    }
    shares = {
        "patch_share": safe_divide("patches", "edges"),
        "minor_share": safe_divide("minors", "edges"),
    }
    monthly = count_monthly(
        registry.with_known_targets(latest_edges), ["ecosystem"], counts
    )
    return monthly.withColumns(shares).drop("patches", "minors")


def permissiveness_summary(registry: Registry) -> DataFrame:
    """Compute summary statistics of both `monthly_permissiveness` shares over the reporting period."""
    study = registry.study
    monthly = monthly_permissiveness(registry).filter(
        day_between("month_end", study.start, study.end)
    )
    shares = monthly.selectExpr(
        "ecosystem", "patch_share AS patch", "minor_share AS minor"
    )
    return describe(
        unpivot_metrics(shares, ["ecosystem"], ["patch", "minor"]),
        ["ecosystem", "metric"],
    )


def permissiveness_snapshot(registry: Registry) -> DataFrame:
    """Break down the last requirement of each source-target pair by target phase and largest accepted update type."""
    registry = registry.cleaned_once()
    return (
        with_target_phase(registry, last_edge_per_pair(registry))
        .groupBy("ecosystem", "target_phase")
        .agg(
            F.expr("count(*) AS edges"),
            F.expr("count_if(i_major) / count(*) AS major_share"),
            F.expr("count_if(i_minor AND NOT i_major) / count(*) AS minor_share"),
            F.expr(
                "count_if(i_patch AND NOT i_minor AND NOT i_major) / count(*) AS patch_share"
            ),
        )
    )


def stable_adoption(registry: Registry) -> DataFrame:
    """Compute the stable adoption date and lag for sources requiring 0.y.z when their target reached 1.0.0."""
    stable_dates = registry.packages.selectExpr(
        "package AS target", "ecosystem", "first_post_at AS reached_at"
    )
    parsed_edges = registry.classify(registry.declared_by(registry.releases)).filter(
        "NOT i_empty"
    )
    stable_targets = count_keys(registry.dependency_rows, TARGET_KEY).join(
        stable_dates.filter("reached_at IS NOT NULL"), TARGET_KEY
    )
    edges = salted_lookup_join(
        parsed_edges, store(stable_targets), TARGET_KEY, SOURCE_KEY
    )
    return (
        edges.groupBy(*SOURCE_TARGET_KEY, "reached_at")
        .agg(
            F.expr(
                "max(struct(major, minor, patch, requirement, i_dev)) FILTER (WHERE published_at < reached_at)"
            ).alias("last_before"),
            F.expr(
                "min(published_at) FILTER (WHERE published_at >= reached_at AND NOT i_dev) AS adopted_at"
            ),
        )
        .filter("last_before.i_dev")
        .select("ecosystem", "source", "target", "reached_at", "adopted_at")
        .withColumn("lag_days", elapsed_days("reached_at", "adopted_at"))
    )
