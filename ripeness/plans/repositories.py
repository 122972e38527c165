"""Repository metrics for pre-1.0.0 and stable packages.

A package counts once for each of its repository records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.numeric import safe_divide
from ripeness.functions.times import elapsed_months
from ripeness.functions.versions import PRE, phase
from ripeness.operators.distributions import describe
from ripeness.operators.grouping import unpivot_metrics, with_total
from ripeness.operators.joins import lookup_join
from ripeness.operators.significance import pairwise_rank_tests, rank_test
from ripeness.plans.edges import required_names
from ripeness.plans.history import package_summary
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry

METRICS = ("stars", "forks", "contributors", "dependent_projects", "issues", "size_mb")


def _repositories(registry: Registry) -> DataFrame:
    return registry.curated_repositories.selectExpr("*", "size_kb / 1024 AS size_mb")


def repository_sample(registry: Registry) -> DataFrame:
    """Unpivot the six metrics of each repository, with the phase of its package's highest version."""
    repos_with_phase = lookup_join(
        _repositories(registry),
        registry.latest.select(*PACKAGE_KEY, "phase"),
        PACKAGE_KEY,
    )
    return unpivot_metrics(repos_with_phase, ["ecosystem", "phase"], METRICS)


def repository_coverage(registry: Registry) -> DataFrame:
    """Compute the count and share of packages with a complete repository record, per phase and overall."""
    record_counts = registry.curated_repositories.groupBy(PACKAGE_KEY).agg(
        F.count("*").alias("records")
    )
    return (
        with_total(registry.latest.join(record_counts, PACKAGE_KEY, "left"), "phase")
        .groupBy("ecosystem", "phase")
        .agg(
            F.expr("sum(coalesce(records, 1)) AS packages"),
            F.expr("sum(coalesce(records, 0)) AS with_repository"),
        )
        .withColumn("share", safe_divide("with_repository", "packages"))
    )


def repository_profile(registry: Registry) -> DataFrame:
    """Compute the mean and median of the six metrics, highest release rank and repository age per phase."""
    packages = package_summary(registry).selectExpr(
        *PACKAGE_KEY, "phase", "highest_rank AS releases"
    )
    enriched_repos = lookup_join(
        _repositories(registry), packages, PACKAGE_KEY
    ).withColumn(
        "repository_months", elapsed_months("created_at", registry.study.censor)
    )
    sample = unpivot_metrics(
        enriched_repos,
        ["ecosystem", "phase"],
        [*METRICS, "releases", "repository_months"],
    )
    keys = ["ecosystem", "phase", "metric"]
    return describe(sample, keys).select(*keys, "n", "mean", "median")


def repository_phase_tests(registry: Registry) -> DataFrame:
    """Run a rank test on each metric, comparing pre-1.0.0 packages (sample A) with stable packages."""
    return rank_test(
        repository_sample(registry), ["ecosystem", "metric"], F.col("phase") == PRE
    )


def repository_ecosystem_tests(registry: Registry) -> DataFrame:
    """Run pairwise rank tests between ecosystems on each metric, over all curated repositories."""
    sample = unpivot_metrics(_repositories(registry), ["ecosystem"], METRICS)
    return pairwise_rank_tests(sample, METRICS, "ecosystem", registry.study.ecosystems)


def _get_package_usage(registry: Registry) -> DataFrame:
    """Flag a package as `is_used` if any package ever required it or any repository depends on it.

    Repository records are pre-aggregated into an `entries` count, since all positive dependent counts are equivalent.
    """
    dependents = (
        required_names(registry)
        .groupBy(PACKAGE_KEY)
        .agg(F.count_distinct("source").alias("dependents"))
    )
    grouped_repos = registry.curated_repositories.groupBy(
        *PACKAGE_KEY, F.expr("least(dependent_projects, 1) AS projects")
    )
    return (
        registry.packages.join(dependents, PACKAGE_KEY, "left")
        .join(grouped_repos.count(), PACKAGE_KEY, "left")
        .select(
            "ecosystem",
            "releases",
            phase(F.col("post_releases") == 0).alias("phase"),
            F.expr("coalesce(dependents, 0) + coalesce(projects, 0) > 0 AS is_used"),
            F.expr("coalesce(count, 1) AS entries"),
        )
    )


def unused_packages(registry: Registry) -> DataFrame:
    """Compute the shares of used and unused packages per phase."""
    return (
        _get_package_usage(registry)
        .groupBy("ecosystem", "phase")
        .agg(
            F.expr("sum(entries) AS packages"),
            F.expr("sum(if(is_used, entries, 0)) AS used"),
        )
        .selectExpr(
            "*",
            "used / packages AS used_share",
            "(packages - used) / packages AS unused_share",
        )
    )


def releases_by_usage(registry: Registry) -> DataFrame:
    """Compute the median release count for used and unused packages."""
    sample = _get_package_usage(registry).withColumnRenamed("releases", "value")
    summary = describe(sample, ["ecosystem", "is_used"], weight="entries")
    return summary.selectExpr(
        "ecosystem", "is_used", "n AS packages", "median AS median_releases"
    )
