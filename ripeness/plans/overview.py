"""Summary statistics on the size and composition of each ecosystem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.numeric import (
    capped_label,
    safe_divide,
    share_where,
    share_within,
)
from ripeness.functions.times import month_end
from ripeness.operators.grouping import (
    count_monthly,
    explode_literals,
    union_all,
    with_total,
)
from ripeness.plans.edges import last_edges_per_source, required_names
from ripeness.plans.history import package_summary
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry

RELEASE_BUCKETS = 5


def registry_overview(registry: Registry) -> DataFrame:
    """Count packages, releases, dependencies and repositories per ecosystem and overall."""
    count_cols = ("packages", "releases", "dependencies", "repositories")
    registry = registry.cleaned_once()
    partial_counts = union_all(
        [
            registry.spark.range(1).select(
                explode_literals(registry.study.ecosystems).alias("ecosystem")
            ),
            registry.packages.selectExpr(
                "ecosystem",
                "1 AS packages",
                "releases",
                "least(first_pre_at, first_post_at) AS first_at",
            ),
            registry.counted_dependencies.selectExpr(
                "ecosystem", "copies AS dependencies"
            ),
            registry.curated_repositories.selectExpr("ecosystem", "1 AS repositories"),
        ]
    )
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols]
    return (
        with_total(partial_counts, "ecosystem")
        .groupBy("ecosystem")
        .agg(*sums, F.min("first_at").alias("first_at"))
    )


def unparsed_share(registry: Registry, every_edge: bool = False) -> DataFrame:
    """Compute the count and share of unparseable or contradictory requirements in `last_edges_per_source`."""
    edges = registry.classify(last_edges_per_source(registry, every_edge))
    return (
        with_total(edges, "ecosystem")
        .groupBy("ecosystem")
        .agg(
            F.expr("count(*) AS edges"),
            F.expr("count_if(NOT i_empty) AS parsed"),
            F.expr("count_if(i_empty) AS unparsed"),
            share_where("i_empty").alias("share"),
        )
    )


def monthly_growth(registry: Registry) -> DataFrame:
    """Count new packages and releases per month, with phase shares. A package is dated by its lowest version."""
    events = union_all(
        [
            registry.releases.select("ecosystem", "published_at", "major"),
            registry.packages.selectExpr(
                "ecosystem", "lowest.published_at", "true AS is_new_package"
            ),
        ]
    )
    monthly = count_monthly(
        events.withColumn("month_end", month_end("published_at")),
        ["ecosystem"],
        {
            "new_packages": F.count("is_new_package"),
            "releases": F.count("major"),
            "pre_releases": F.expr("count_if(major = 0)"),
            "post_releases": F.expr("count_if(major > 0)"),
        },
    )
    shares = {
        "pre_share": safe_divide("pre_releases", "releases"),
        "post_share": safe_divide("post_releases", "releases"),
    }
    return monthly.withColumns(shares).drop("pre_releases", "post_releases")


def release_count_distribution(registry: Registry) -> DataFrame:
    """Count packages by release count bucket (1, 2, 3, 4, 5+), per ecosystem and overall."""
    return (
        with_total(registry.packages, "ecosystem")
        .groupBy("ecosystem", capped_label("releases", RELEASE_BUCKETS).alias("bucket"))
        .agg(F.count("*").alias("packages"))
        .withColumn("share", share_within("packages", "ecosystem"))
    )


def required_by_release_count(registry: Registry) -> DataFrame:
    """Compute each `highest_rank` bucket's rate of required packages and its share of all required packages."""
    targets = (
        required_names(registry)
        .selectExpr(*PACKAGE_KEY, "true AS is_required")
        .distinct()
    )
    return (
        package_summary(registry)
        .join(targets, PACKAGE_KEY, "left")
        .groupBy(
            "ecosystem", capped_label("highest_rank", RELEASE_BUCKETS).alias("bucket")
        )
        .agg(F.count("*").alias("packages"), F.count("is_required").alias("required"))
        .withColumn("required_rate", safe_divide("required", "packages"))
        .withColumn("share_of_required", share_within("required", "ecosystem"))
    )


def phase_mix_by_releases(registry: Registry) -> DataFrame:
    """Compute the phase distribution for single-release and multi-release packages."""
    return registry.packages.groupBy(
        "ecosystem", capped_label("releases", 2).alias("bucket")
    ).agg(
        F.expr("count(*) AS packages"),
        F.expr("sum(releases) AS releases"),
        F.expr("count_if(post_releases = 0) / count(*) AS pre_only_share"),
        F.expr("count_if(pre_releases = 0) / count(*) AS post_only_share"),
        F.expr(
            "count_if(pre_releases > 0 AND post_releases > 0) / count(*) AS both_share"
        ),
        F.expr("sum(pre_releases) / sum(releases) AS pre_release_share"),
        F.expr("sum(post_releases) / sum(releases) AS post_release_share"),
    )
