"""Reports on initial version numbers. A package's first release is defined as its lowest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.numeric import safe_divide, share_within
from ripeness.functions.times import day_between, month_end, utc_year
from ripeness.functions.versions import is_pre, format_version
from ripeness.operators.grouping import (
    count_label_combinations,
    count_monthly,
    full_outer_join_all,
    top_n_per_group,
)
from ripeness.plans.overview import monthly_growth
from ripeness.plans.registry import Registry

COMMON_INITIAL_VERSIONS = ("1.0.0", "0.1.0", "0.0.1", "0.0.0")


def _first_releases(registry: Registry) -> DataFrame:
    return registry.packages.select("ecosystem", "lowest.*").withColumn(
        "number", format_version()
    )


def monthly_initial_versions(registry: Registry) -> DataFrame:
    """Compute the monthly shares of new packages that start below 1.0.0, at 1.0.0 and at 0.1.0."""
    monthly_counts = count_monthly(
        _first_releases(registry).withColumn("month_end", month_end("published_at")),
        ["ecosystem"],
        {
            "new_packages": F.count("*"),
            "pre": F.count_if(is_pre()),
            "at_1_0_0": F.expr("count_if(number = '1.0.0')"),
            "at_0_1_0": F.expr("count_if(number = '0.1.0')"),
        },
    )
    return monthly_counts.select(
        "ecosystem",
        "month_end",
        "new_packages",
        safe_divide("pre", "new_packages").alias("pre_share"),
        safe_divide("at_1_0_0", "new_packages").alias("share_1_0_0"),
        safe_divide("at_0_1_0", "new_packages").alias("share_0_1_0"),
    ).withColumn(
        "previous_pre_share",
        F.lag("pre_share").over(Window.partitionBy("ecosystem").orderBy("month_end")),
    )


def _nth_last_month(monthly_df: DataFrame, study: Study, n: int) -> DataFrame:
    in_range = monthly_df.filter(day_between("month_end", study.start, study.end))
    return top_n_per_group(in_range, ["ecosystem"], [F.desc("month_end")], n).filter(
        F.col("place") == n
    )


def recent_month_headlines(registry: Registry) -> DataFrame:
    """Return the latest monthly shares of new packages and releases below 1.0.0.

    `born_pre_since_2019` covers all packages first released in the study's last activity window or later.
    """
    study = registry.study
    monthly_shares = monthly_initial_versions(registry)
    is_recent = F.col("published_at") >= study.active_since
    recent_pre_share = (
        _first_releases(registry)
        .groupBy("ecosystem")
        .agg(
            safe_divide(F.count_if(is_recent & is_pre()), F.count_if(is_recent)).alias(
                "born_pre_since_2019"
            )
        )
    )
    initial_pre_share = _nth_last_month(monthly_shares, study, 1).selectExpr(
        "ecosystem", "pre_share AS born_pre_share"
    )
    default_version_share = _nth_last_month(monthly_shares, study, 2).selectExpr(
        "ecosystem", "share_1_0_0 + share_0_1_0 AS default_start_share"
    )
    release_stats = _nth_last_month(monthly_growth(registry), study, 1).selectExpr(
        "ecosystem",
        "releases AS last_month_releases",
        "pre_share AS last_month_pre_share",
    )
    return full_outer_join_all(
        [initial_pre_share, default_version_share, release_stats, recent_pre_share],
        "ecosystem",
    )


def _count_yearly_initial_versions(
    registry: Registry,
    versions: Sequence[str],
    fallback: Column,
    fallback_labels: Sequence[str],
) -> DataFrame:
    first_releases = _first_releases(registry).select(
        "ecosystem",
        utc_year("published_at").alias("start_year"),
        F.when(F.col("number").isin(*versions), F.col("number"))
        .otherwise(fallback)
        .alias("initial_version"),
    )
    labels_by_column = {"initial_version": [*versions, *fallback_labels]}
    counts = count_label_combinations(
        first_releases, ["ecosystem", "start_year"], labels_by_column, "packages"
    )
    return counts.withColumn(
        "share", share_within("packages", "ecosystem", "start_year")
    )


def initial_version_mix(
    registry: Registry, versions: Sequence[str] = COMMON_INITIAL_VERSIONS
) -> DataFrame:
    """Compute the yearly share of new packages starting at each of `versions`, grouping the rest by phase."""
    fallback = F.when(is_pre(), "other-pre").otherwise("other-post")
    return _count_yearly_initial_versions(
        registry, versions, fallback, ["other-pre", "other-post"]
    )


def initial_version_shares(
    registry: Registry, versions: Sequence[str] = COMMON_INITIAL_VERSIONS
) -> DataFrame:
    """Compute the yearly share of new packages starting at each of `versions`, grouping the rest as `other`."""
    return _count_yearly_initial_versions(registry, versions, F.lit("other"), ["other"])
