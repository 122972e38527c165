"""Rules for transforming raw rows into curated rows, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.config import SpamRule, Study
from ripeness.functions.versions import NUMBERS, release_numbers, version_status
from ripeness.operators.joins import count_keys, lookup_join, salted_lookup_join
from ripeness.operators.ordered import OrderedGroups, row_number
from ripeness.operators.requirements import with_range_flags
from ripeness.operators.scratch import store
from ripeness.operators.skew import find_skewed_keys
from ripeness.plans.extraction import (
    in_ecosystems,
    runtime_dependencies,
    find_unknown_targets,
)
from ripeness.plans.keys import (
    PACKAGE_KEY,
    REQUIREMENT_KEY,
    SOURCE_KEY,
    SOURCE_RELEASE_KEY,
    TARGET_KEY,
)
from ripeness.sources.schemas import RAW_TABLES

RELEASE_KEY = [*PACKAGE_KEY, *NUMBERS]


def is_complete(table_name: str) -> Column:
    """Check that every column in a raw table row is non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in RAW_TABLES[table_name].names)
    )


def is_spam(rules: Sequence[SpamRule]) -> Column:
    """Check whether `package` matches a spam rule for the row's `ecosystem`."""
    name = F.col("package")

    def matches_rule(rule: SpamRule) -> Column:
        full_matches = (
            name.rlike(rf"\A(?:{pattern})\z") for pattern in rule.whole_name_patterns
        )
        prefix_matches = map(name.startswith, rule.prefixes)
        suffix_matches = map(name.endswith, rule.suffixes)
        return _any_of(
            [
                *prefix_matches,
                *suffix_matches,
                *map(name.contains, rule.fragments),
                *full_matches,
            ]
        )

    return _any_of(
        [(F.col("ecosystem") == rule.ecosystem) & matches_rule(rule) for rule in rules]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions) if conditions else F.lit(False)


def release_status(study: Study) -> Column:
    """Return the first matching status of `incomplete`, `spam`, `non_compliant` and `prerelease`, else `release`."""
    has_required_fields = F.expr(
        "coalesce(package != '' AND version != '' AND published_at IS NOT NULL, false)"
    )
    return (
        F.when(~has_required_fields, "incomplete")
        .when(is_spam(study.spam), "spam")
        .otherwise(version_status())
    )


def clean_release_rows(versions: DataFrame, study: Study) -> DataFrame:
    """Filter dump or feed rows to status `release` and parse their version numbers, without deduplicating."""
    # A join would push these null filters down into its own branch only, preventing shuffle reuse across branches.
    filtered = in_ecosystems(versions, study.ecosystems).filter(
        "package IS NOT NULL AND ecosystem IS NOT NULL"
    )
    return filtered.filter(release_status(study) == "release").withColumns(
        release_numbers()
    )


def clean_listings(versions: DataFrame, study: Study) -> DataFrame:
    """Return one clean row per package and version string, with its latest date and total row count (`copies`)."""
    grouped = versions.groupBy("package", "version", "platform")
    listing_counts = grouped.agg(
        F.expr("max(published_at) AS published_at"), F.expr("count(*) AS copies")
    )
    return clean_release_rows(listing_counts, study)


def latest_listing_aggs() -> list[Column]:
    """Return aggregates for a release's latest `version` and `published_at`, breaking ties by greatest version string."""
    return [
        F.expr("max(struct(published_at, version)).version AS version"),
        F.expr("max(published_at) AS published_at"),
    ]


def deduplicate(clean_df: DataFrame) -> DataFrame:
    """Keep the latest row per package and (major, minor, patch) version."""
    return clean_df.groupBy(RELEASE_KEY).agg(*latest_listing_aggs())


def build_ranked_histories(
    clean_df: DataFrame, sized_like: DataFrame | None = None
) -> OrderedGroups:
    """Deduplicate clean rows and rank each package's releases in `rank` and `rank_date`.

    `rank` is ordered by version, and `rank_date` by date and then version. Pass a superset of the rows as
    `sized_like` to detect skewed packages from it instead, if it is cheaper to count.
    """
    return rank_releases(
        clean_df,
        find_skewed_keys(clean_df if sized_like is None else sized_like, PACKAGE_KEY),
    )


def rank_releases(clean_df: DataFrame, oversized: DataFrame | None) -> OrderedGroups:
    """Deduplicate and rank like `build_ranked_histories`, using the precomputed skewed keys in `oversized`."""
    return (
        OrderedGroups.given(clean_df, PACKAGE_KEY, oversized)
        .aggregate_within(deduplicate)
        .scan(NUMBERS, rank=row_number())
        .scan(["published_at", *NUMBERS], rank_date=row_number())
    )


def filter_declared_dependencies(dependencies: DataFrame, study: Study) -> DataFrame:
    """Return the dump's runtime dependencies with a non-empty requirement, without validating source or target."""
    return runtime_dependencies(dependencies, study).filter("requirement != ''")


def classify(
    edges: DataFrame, requirements_in: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add range flags to edges, parsing each distinct requirement in the cheap superset `requirements_in` once."""
    range_flags = store(with_range_flags(count_keys(requirements_in, REQUIREMENT_KEY)))
    return salted_lookup_join(edges, range_flags, REQUIREMENT_KEY, SOURCE_KEY, how)


def label_dependencies(
    dependencies: DataFrame,
    releases: DataFrame,
    unknown_targets: PartialTable | None = None,
) -> DataFrame:
    """Validate raw dependencies against curated releases, adding `outcome` and, for kept rows, the source's `rank`.

    Unless `unknown_targets` is provided, `find_unknown_targets` scans both inputs a second time.
    """
    sources = releases.selectExpr("ecosystem", "package AS source", "version", "rank")
    unknown_targets = unknown_targets or find_unknown_targets(dependencies, releases)
    targets = replace(
        unknown_targets, rows=unknown_targets.rows.withColumn("is_unknown", F.lit(True))
    )
    joined = salted_lookup_join(
        lookup_join(dependencies, sources, SOURCE_RELEASE_KEY, "left"),
        targets,
        TARGET_KEY,
        SOURCE_KEY,
        "left",
    )
    outcome = (
        F.when(~is_complete("dependencies"), "incomplete")
        .when(F.col("is_unknown"), "unknown_target")
        .when(F.isnull("rank"), "unknown_source")
        .otherwise("kept")
    )
    return joined.withColumn("outcome", outcome).drop("is_unknown")


def label_repositories(repositories: DataFrame, releases: DataFrame) -> DataFrame:
    """Validate raw repositories against curated releases, adding an `outcome` column."""
    packages = releases.selectExpr(*PACKAGE_KEY, "true AS is_known").distinct()
    outcome = (
        F.when(~is_complete("repositories"), "incomplete")
        .when(F.isnull("is_known"), "unknown_package")
        .otherwise("kept")
    )
    return (
        lookup_join(repositories, packages, PACKAGE_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("is_known")
    )
