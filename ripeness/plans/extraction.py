"""Extract the raw release, runtime dependency and repository tables from the dump for selected ecosystems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.operators.joins import (
    PartialLookupTable,
    count_keys,
    lookup_join,
    salted_lookup_join,
)
from ripeness.operators.scratch import store
from ripeness.operators.skew import find_skewed_keys, replicate_rows
from ripeness.plans.keys import PACKAGE_KEY, SOURCE_KEY, SOURCE_RELEASE_KEY, TARGET_KEY
from ripeness.sources.dump import Dump
from ripeness.sources.schemas import RAW_TABLES, TEXT


def in_ecosystems(df: DataFrame, ecosystems: Sequence[str]) -> DataFrame:
    """Filter to the given ecosystems and rename `platform` to `ecosystem`."""
    return df.filter(F.col("platform").isin(*ecosystems)).withColumnRenamed(
        "platform", "ecosystem"
    )


def _to_raw_table(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns of a raw table, converting empty strings to null to match CSV behavior."""
    columns = [
        (
            f"if({field.name} != '', {field.name}, NULL) AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in RAW_TABLES[table_name]
    ]
    return df.selectExpr("ecosystem", *columns)


def raw_releases(dump: Dump, study: Study) -> DataFrame:
    """Extract all listed versions, including incomplete and duplicate rows."""
    return _to_raw_table(in_ecosystems(dump.versions, study.ecosystems), "releases")


def same_ecosystem_dependencies(dependencies: DataFrame, study: Study) -> DataFrame:
    """Return the dump's dependencies of any kind whose source and target are in the same ecosystem."""
    return in_ecosystems(dependencies, study.ecosystems).filter(
        "target_platform = ecosystem"
    )


def is_runtime() -> Column:
    """Check whether a row is a runtime dependency. Cargo calls this kind `normal`."""
    return F.expr("kind = 'runtime' OR kind = 'normal' AND ecosystem = 'Cargo'")


def runtime_dependencies(dependencies: DataFrame, study: Study) -> DataFrame:
    """Return the dump's same-ecosystem runtime dependencies, without validating source or target."""
    runtime_deps = same_ecosystem_dependencies(dependencies, study).filter(is_runtime())
    return runtime_deps.selectExpr("ecosystem", *RAW_TABLES["dependencies"].names)


def filter_known_packages(
    df: DataFrame, releases: DataFrame, package_col: str
) -> DataFrame:
    """Keep rows whose `package_col` matches a package in `releases`."""
    packages = (
        releases.select(PACKAGE_KEY)
        .distinct()
        .withColumnRenamed("package", package_col)
    )
    return lookup_join(df, packages, [package_col, "ecosystem"], "left_semi")


def find_unknown_targets(
    dependencies: DataFrame, releases: DataFrame
) -> PartialLookupTable:
    """Find dependency targets missing from `releases`. There are usually far fewer of these than known targets."""
    packages = releases.selectExpr("package AS target", "ecosystem").distinct()
    target_counts = count_keys(dependencies, TARGET_KEY)
    unknown_targets = store(target_counts.join(packages, TARGET_KEY, "left_anti"))
    return PartialLookupTable(
        unknown_targets.rows, unknown_targets.count, target_counts
    )


def drop_unknown_targets(
    df: DataFrame, unknown_targets: PartialLookupTable
) -> DataFrame:
    """Drop rows with a null or unknown `target`. `unknown_targets` must come from the same dependencies as `df`."""
    salt_cols = [name for name in SOURCE_KEY if name in df.columns]
    return salted_lookup_join(
        df.filter("target IS NOT NULL"),
        unknown_targets,
        TARGET_KEY,
        salt_cols,
        "left_anti",
    )


def listings(releases: DataFrame) -> DataFrame:
    """Count the raw rows per release as `copies`, keyed by `SOURCE_RELEASE_KEY` for joins to dependencies."""
    return (
        releases.withColumnRenamed("package", "source")
        .groupBy(SOURCE_RELEASE_KEY)
        .agg(F.count("*").alias("copies"))
    )


def with_listing_counts(sources: DataFrame, releases: DataFrame) -> DataFrame:
    """Add `copies` to source releases known to exist in `releases`. Only the few with duplicates are joined."""
    duplicates = listings(releases).filter("copies > 1")
    return sources.join(duplicates, SOURCE_RELEASE_KEY, "left").fillna({"copies": 1})


def has_skewed_release(releases: DataFrame) -> bool:
    """Check whether any release has so many duplicates that replicating its dependencies would overload a task."""
    return find_skewed_keys(releases, [*PACKAGE_KEY, "version"]) is not None


def raw_dependencies(dump: Dump, study: Study) -> DataFrame:
    """Extract runtime dependencies on known packages, with one row per listing of the source release."""
    releases = raw_releases(dump, study)
    runtime_deps = runtime_dependencies(dump.dependencies, study).filter(
        "source IS NOT NULL AND version IS NOT NULL"
    )
    # Most releases are listed exactly once, so only join the missing or duplicated ones to the dependencies.
    sources = count_keys(runtime_deps, SOURCE_RELEASE_KEY).join(
        listings(releases), SOURCE_RELEASE_KEY, "left"
    )
    missing_or_duplicated = store(sources.fillna({"copies": 0}).filter("copies != 1"))
    deps_with_copies = salted_lookup_join(
        runtime_deps, missing_or_duplicated, SOURCE_RELEASE_KEY, TARGET_KEY, "left"
    ).fillna({"copies": 1})
    valid_deps = drop_unknown_targets(
        deps_with_copies.filter("copies > 0"),
        find_unknown_targets(runtime_deps, releases),
    )
    return _to_raw_table(
        replicate_rows(valid_deps, spread=has_skewed_release(releases)), "dependencies"
    )


def hosted_repositories(dump: Dump, study: Study) -> DataFrame:
    """Extract repository records for the study's host, including packages with no releases."""
    repositories = in_ecosystems(dump.projects, study.ecosystems).filter(
        F.col("host") == study.repository_host
    )
    return _to_raw_table(repositories, "repositories")


def raw_repositories(dump: Dump, study: Study) -> DataFrame:
    """Extract the hosted repositories of packages with at least one listed version."""
    repositories = hosted_repositories(dump, study)
    return filter_known_packages(
        repositories, raw_releases(dump, study), "package"
    ).select(repositories.columns)
