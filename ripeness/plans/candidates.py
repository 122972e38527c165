"""Select candidate packages for surveying maintainers on why they did or did not release 1.0.0."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.config import ShortlistRules
from ripeness.functions.numeric import safe_divide
from ripeness.operators.grouping import explode_literals, top_n_per_group
from ripeness.plans.edges import last_edge_per_pair
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry

SHORTLISTS = ("crossed", "uncrossed")


def candidate_profile(registry: Registry) -> DataFrame:
    """Return each package's key dates and release, dependent and dependency counts; counts with no edges are null."""
    registry = registry.cleaned_once()
    edges = registry.classify(last_edge_per_pair(registry))
    endpoints = edges.selectExpr(
        "ecosystem",
        "stack(2, target, 1, NULL, source, NULL, i_dev) AS (package, dependent, requires_pre)",
    )
    edge_counts = endpoints.groupBy(PACKAGE_KEY).agg(
        F.expr("sum(dependent) AS dependents"),
        F.expr("sum(int(requires_pre)) AS pre_dependencies"),
        F.expr("sum(int(NOT requires_pre)) AS post_dependencies"),
    )
    return registry.packages.join(edge_counts, PACKAGE_KEY, "left").selectExpr(
        "ecosystem",
        "package",
        "least(first_pre_at, first_post_at) AS created_at",
        "first_post_at AS reached_at",
        "last_release_at",
        "pre_releases",
        "post_releases",
        "dependents",
        "pre_dependencies",
        "post_dependencies",
    )


def assign_shortlist(censor_date: datetime, rules: ShortlistRules) -> Column:
    """Return the shortlist that a `candidate_profile` row qualifies for, or null."""

    def days_ago(days: int) -> datetime:
        return censor_date - timedelta(days=days)

    is_established = (
        (F.col("last_release_at") >= days_ago(rules.max_idle_days))
        & (F.col("created_at") <= days_ago(rules.min_age_days))
        & (F.col("pre_dependencies") >= rules.min_pre_dependencies)
    )
    meets_crossed_rules = (
        F.col("reached_at").between(
            days_ago(rules.crossed_max_days_ago), days_ago(rules.crossed_min_days_ago)
        )
        & (F.col("pre_releases") >= rules.crossed_min_pre_releases)
        & (F.col("post_releases") >= rules.crossed_min_post_releases)
        & (F.col("dependents") >= rules.crossed_min_dependents)
        & (F.col("post_dependencies") >= rules.crossed_min_post_dependencies)
    )
    meets_uncrossed_rules = (
        F.col("reached_at").isNull()
        & (F.col("pre_releases") >= rules.uncrossed_min_pre_releases)
        & (F.col("dependents") >= rules.uncrossed_min_dependents)
    )
    return F.when(is_established & meets_crossed_rules, "crossed").when(
        is_established & meets_uncrossed_rules, "uncrossed"
    )


def candidate_shortlist(
    registry: Registry, rules: ShortlistRules = ShortlistRules()
) -> DataFrame:
    """Return the top established packages by dependents, among those that recently or never reached 1.0.0."""
    profile = candidate_profile(registry).withColumn(
        "shortlist", assign_shortlist(registry.study.censor, rules)
    )
    keys = ["ecosystem", "shortlist"]
    ranked = top_n_per_group(
        profile.filter("shortlist IS NOT NULL"),
        keys,
        [F.desc("dependents"), "package"],
        rules.places,
    )
    return ranked.selectExpr(*keys, "place", "* EXCEPT (ecosystem, shortlist, place)")


def candidate_rates(
    registry: Registry, rules: ShortlistRules = ShortlistRules()
) -> DataFrame:
    """Compute the count and share of packages that qualify for each shortlist, per ecosystem."""
    qualifies = assign_shortlist(registry.study.censor, rules) == F.col("shortlist")
    return (
        candidate_profile(registry)
        .withColumn("shortlist", explode_literals(SHORTLISTS))
        .groupBy("ecosystem", "shortlist")
        .agg(F.count("*").alias("packages"), F.count_if(qualifies).alias("candidates"))
        .withColumn("share", safe_divide("candidates", "packages"))
    )
