"""Access to the curated datasets used by all analyses."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.ranges import FLAGS
from ripeness.functions.versions import NUMBERS, is_pre, phase
from ripeness.operators.grouping import last_per_group
from ripeness.operators.joins import PartialLookupTable, lookup_join
from ripeness.operators.ordered import OrderedGroups
from ripeness.operators.scratch import checkpoint, scratch_table
from ripeness.operators.skew import (
    max_group_rows,
    find_skewed_keys,
    replicate_rows,
    estimate_sort_partitions,
)
from ripeness.plans import curation, extraction
from ripeness.plans.keys import PACKAGE_KEY, REQUIREMENT_KEY, SOURCE_RELEASE_KEY
from ripeness.sources.dump import Dump
from ripeness.sources.schemas import CURATED_TABLES
from ripeness.sources.stage_tables import StageTables


class Registry(ABC):
    """The releases, dependencies and repositories of a study's ecosystems, as lazy DataFrames.

    `curated_releases`, `curated_dependencies` and `curated_repositories` are the three curated tables. The
    other views are narrower and cheaper to compute: they let an analysis skip sorting release histories
    when it needs no ranks, and skip parsing requirements when it does not use them.
    """

    def __init__(self, spark: SparkSession, study: Study):
        self.spark = spark
        self.study = study

    @staticmethod
    def from_dump(dump: Dump, study: Study = Study()) -> Registry:
        """Create a registry that curates the dump as part of each query."""
        return _DumpRegistry(dump, study)

    @staticmethod
    def from_curated(
        spark: SparkSession, folder: str, study: Study = Study()
    ) -> Registry:
        """Read the tables written by `jobs.convert`. Cheaper than `from_dump` when running multiple queries."""
        return _StoredRegistry(StageTables.curated(spark, folder, study), study)

    @property
    @abstractmethod
    def histories(self) -> OrderedGroups:
        """Ranked curated releases of any date, grouped by package for running aggregates."""

    @property
    @abstractmethod
    def curated_releases(self) -> DataFrame:
        """One row per package and (major, minor, patch), of any date, ranked by version and by date."""

    @property
    @abstractmethod
    def curated_dependencies(self) -> DataFrame:
        """The runtime dependencies between curated packages, with their requirements classified."""

    @property
    @abstractmethod
    def curated_repositories(self) -> DataFrame:
        """The complete repository records of curated packages."""

    @property
    @abstractmethod
    def declarations(self) -> DataFrame:
        """Dependencies `declared_by` all curated releases. `release_order` sorts each source's rows by version."""

    @abstractmethod
    def last_declarations(self, order_cols: Sequence[str]) -> DataFrame:
        """Return `declarations` on known targets, including at least each release's last row by `order_cols`."""

    @abstractmethod
    def declared_by(self, releases: DataFrame, counted: bool = False) -> DataFrame:
        """Join the given curated releases to their runtime dependencies, without filtering targets.

        The number of duplicate rows is arbitrary unless `counted` is set, in which case `copies` holds the
        number of `curated_dependencies` rows that each row represents.
        """

    @property
    @abstractmethod
    def counted_dependencies(self) -> DataFrame:
        """Rows with `ecosystem` and `copies`, where `copies` sums to the row count of `curated_dependencies`."""

    @abstractmethod
    def with_known_targets(self, edges: DataFrame) -> DataFrame:
        """Filter edges derived from `dependency_rows` to those whose `target` is a curated package."""

    @abstractmethod
    def repeated(self, counted_edges: DataFrame) -> DataFrame:
        """Expand each counted edge into `copies` rows."""

    @property
    @abstractmethod
    def dependency_rows(self) -> DataFrame:
        """A superset of the declarations, for listing requirements and targets without a join."""

    @abstractmethod
    def classify(self, edges: DataFrame) -> DataFrame:
        """Add `intervals` and the flags of each edge's requirement."""

    @property
    @abstractmethod
    def _clean_rows(self) -> DataFrame:
        """Cleaned rows of any date, including at least the listing that deduplication keeps for each release."""

    @abstractmethod
    def _deduplicate(self, clean_rows: DataFrame) -> DataFrame:
        """Keep only the highest-priority listing of each release."""

    def cleaned_once(self) -> Registry:
        """Return an equivalent registry with cleaned versions materialised, for plans that reuse them."""
        return self

    def summarised_once(self) -> Registry:
        """Return a registry for a batch of reports, materialising shared views if backed by a finished conversion."""
        return self

    def with_targets_from(
        self, target_counts: DataFrame, releases: DataFrame
    ) -> Registry:
        """Return a registry that checks targets using their `count_keys` output and stored `releases_of_any_date`."""
        return self

    def edges_of(self, releases: DataFrame, counted: bool = False) -> DataFrame:
        """Return the dependencies `declared_by` the given curated releases, filtered to known targets."""
        return self.with_known_targets(self.declared_by(releases, counted))

    def has_valid_date(self, timestamp_col: str = "published_at") -> Column:
        """Return a predicate that excludes placeholder dates."""
        return F.col(timestamp_col) >= self.study.earliest_valid

    @cached_property
    def release_rows(self) -> DataFrame:
        """`releases` before deduplication, for queries unaffected by superseded or duplicate rows."""
        return self._clean_rows.filter(self.has_valid_date())

    @cached_property
    def releases(self) -> DataFrame:
        """The curated releases with a valid date, without ranks."""
        return self._deduplicate(self.release_rows)

    @cached_property
    def releases_of_any_date(self) -> DataFrame:
        """The curated releases without ranks."""
        return self._deduplicate(self._clean_rows)

    @cached_property
    def latest(self) -> DataFrame:
        """Each package's highest version among `releases`, with its `phase` and `is_active`."""
        highest_versions = last_per_group(
            self.release_rows, PACKAGE_KEY, [*NUMBERS, "published_at", "version"]
        )
        is_active = F.col("published_at") >= self.study.active_since
        return highest_versions.withColumns(
            {"phase": phase(is_pre()), "is_active": is_active}
        )

    @cached_property
    def packages(self) -> DataFrame:
        """Counts and dates aggregated over each package's `releases`. Spark prunes unused columns.

        `lowest` and `highest` hold the version components and `published_at` of its lowest and highest version.
        """
        return self.releases.groupBy(PACKAGE_KEY).agg(
            F.expr("count(*) AS releases"),
            F.expr("count_if(major = 0) AS pre_releases"),
            F.expr("count_if(major > 0) AS post_releases"),
            F.expr("min(struct(major, minor, patch, published_at)) AS lowest"),
            F.expr("max(struct(major, minor, patch, published_at)) AS highest"),
            F.expr("min(if(major = 0, published_at, NULL)) AS first_pre_at"),
            F.expr("min(if(major > 0, published_at, NULL)) AS first_post_at"),
            F.expr("max(published_at) AS last_release_at"),
        )


def _to_curated_table(df: DataFrame, table: str) -> DataFrame:
    return df.selectExpr("ecosystem", *CURATED_TABLES[table].names)


class _DumpRegistry(Registry):
    def __init__(self, dump: Dump, study: Study):
        super().__init__(dump.spark, study)
        self._dump = dump

    @cached_property
    def histories(self) -> OrderedGroups:
        return curation.build_ranked_histories(
            self._clean_rows, sized_like=self._raw_releases
        )

    @cached_property
    def curated_releases(self) -> DataFrame:
        return _to_curated_table(self.histories.rows(), "releases")

    def cleaned_once(self) -> Registry:
        return self._cleaned

    @cached_property
    def curated_dependencies(self) -> DataFrame:
        registry = self.cleaned_once()
        ranked_edges = registry.edges_of(
            registry.curated_releases.selectExpr(*PACKAGE_KEY, "version", "rank"),
            counted=True,
        )
        return _to_curated_table(
            registry.repeated(registry.classify(ranked_edges)), "dependencies"
        )

    @cached_property
    def counted_dependencies(self) -> DataFrame:
        return self.edges_of(self.releases_of_any_date, counted=True)

    @cached_property
    def curated_repositories(self) -> DataFrame:
        hosted_repos = extraction.hosted_repositories(self._dump, self.study)
        complete_repos = hosted_repos.filter(curation.is_complete("repositories"))
        return _to_curated_table(
            extraction.filter_known_packages(
                complete_repos, self._clean_rows, "package"
            ),
            "repositories",
        )

    @cached_property
    def declarations(self) -> DataFrame:
        return self.declared_by(self._ordered_releases)

    def last_declarations(self, order_cols: Sequence[str]) -> DataFrame:
        edges = self.with_known_targets(self.dependency_rows)
        # Pre-aggregating before the shuffle sorts whole input splits, so only do it when a release key is skewed.
        if find_skewed_keys(self.dependency_rows, SOURCE_RELEASE_KEY) is not None:
            edges = last_per_group(edges, SOURCE_RELEASE_KEY, order_cols)
        repartitioned = edges.repartition(
            estimate_sort_partitions(self._dump.dependencies), *SOURCE_RELEASE_KEY
        )
        # Both sides have one row per release, so the join cannot be skewed and runs in the same tasks.
        sources = self._ordered_releases.withColumnRenamed("package", "source")
        return last_per_group(repartitioned, SOURCE_RELEASE_KEY, order_cols).join(
            sources, SOURCE_RELEASE_KEY
        )

    def declared_by(self, releases: DataFrame, counted: bool = False) -> DataFrame:
        sources = releases.withColumnRenamed("package", "source")
        if counted:
            sources = extraction.with_listing_counts(sources, self._raw_releases)
        return lookup_join(self.dependency_rows, sources, SOURCE_RELEASE_KEY)

    def repeated(self, counted_edges: DataFrame) -> DataFrame:
        return replicate_rows(
            counted_edges, spread=extraction.has_skewed_release(self._raw_releases)
        )

    @cached_property
    def dependency_rows(self) -> DataFrame:
        return curation.filter_declared_dependencies(
            self._dump.dependencies, self.study
        )

    def classify(self, edges: DataFrame) -> DataFrame:
        return curation.classify(edges, requirements_in=self.dependency_rows)

    @cached_property
    def _clean_rows(self) -> DataFrame:
        return curation.clean_release_rows(self._dump.versions, self.study)

    def _deduplicate(self, clean_rows: DataFrame) -> DataFrame:
        return curation.deduplicate(clean_rows)

    def with_known_targets(self, edges: DataFrame) -> DataFrame:
        return extraction.drop_unknown_targets(edges, self._unknown_targets)

    def with_targets_from(
        self, target_counts: DataFrame, releases: DataFrame
    ) -> Registry:
        registry = copy(self)
        registry._unknown_targets = extraction.find_unknown_targets(
            target_counts, releases
        )
        return registry

    @cached_property
    def _unknown_targets(self) -> PartialLookupTable:
        return extraction.find_unknown_targets(self.dependency_rows, self._clean_rows)

    @cached_property
    def _ordered_releases(self) -> DataFrame:
        return self.releases_of_any_date.selectExpr(
            *PACKAGE_KEY, "version", "struct(major, minor, patch) AS release_order"
        )

    @cached_property
    def _raw_releases(self) -> DataFrame:
        return extraction.raw_releases(self._dump, self.study)

    @cached_property
    def _cleaned(self) -> Registry:
        return _CleanedRegistry(self._dump, self.study)


class _CleanedRegistry(_DumpRegistry):
    """Derives releases, duplicate counts, known targets and both skew checks from one checkpointed table."""

    def __init__(self, dump: Dump, study: Study):
        super().__init__(dump, study)
        self._listings = checkpoint(curation.clean_listings(dump.versions, study))

    def cleaned_once(self) -> Registry:
        return self

    @cached_property
    def histories(self) -> OrderedGroups:
        within_group_limit = self._extent.listings <= max_group_rows(self.spark)
        return curation.rank_releases(
            self._clean_rows,
            (
                None
                if within_group_limit
                else find_skewed_keys(self._listings, PACKAGE_KEY)
            ),
        )

    def declared_by(self, releases: DataFrame, counted: bool = False) -> DataFrame:
        if counted:
            duplicates = self._listings.filter("copies > 1").select(
                *PACKAGE_KEY, "version", "copies"
            )
            releases = releases.join(
                duplicates, [*PACKAGE_KEY, "version"], "left"
            ).fillna({"copies": 1})
        return super().declared_by(releases)

    def repeated(self, counted_edges: DataFrame) -> DataFrame:
        return replicate_rows(
            counted_edges, spread=self._extent.most_copies > max_group_rows(self.spark)
        )

    @cached_property
    def _clean_rows(self) -> DataFrame:
        return self._listings.drop("copies")

    @cached_property
    def _extent(self) -> Row:
        return self._listings.selectExpr(
            "count(*) AS listings", "coalesce(max(copies), 0) AS most_copies"
        ).first()


class _StoredRegistry(Registry):
    def __init__(self, tables: StageTables, study: Study):
        super().__init__(tables.spark, study)
        self._tables = tables

    def summarised_once(self) -> Registry:
        return _SummarisedRegistry(self._tables, self.study)

    @cached_property
    def histories(self) -> OrderedGroups:
        releases = self.curated_releases
        return OrderedGroups.given(
            releases, PACKAGE_KEY, find_skewed_keys(releases, PACKAGE_KEY)
        )

    @cached_property
    def curated_releases(self) -> DataFrame:
        return self._tables.read("releases", self.study.ecosystems)

    @cached_property
    def curated_dependencies(self) -> DataFrame:
        return self._tables.read("dependencies", self.study.ecosystems)

    @cached_property
    def curated_repositories(self) -> DataFrame:
        return self._tables.read("repositories", self.study.ecosystems)

    @cached_property
    def declarations(self) -> DataFrame:
        return self.curated_dependencies.withColumnRenamed("rank", "release_order")

    def last_declarations(self, order_cols: Sequence[str]) -> DataFrame:
        return self.declarations

    @cached_property
    def counted_dependencies(self) -> DataFrame:
        return self.curated_dependencies.withColumn("copies", F.lit(1))

    def declared_by(self, releases: DataFrame, counted: bool = False) -> DataFrame:
        edges = lookup_join(
            self.dependency_rows,
            releases.withColumnRenamed("package", "source"),
            SOURCE_RELEASE_KEY,
        )
        return edges.withColumn("copies", F.lit(1)) if counted else edges

    def repeated(self, counted_edges: DataFrame) -> DataFrame:
        return counted_edges.drop("copies")

    @cached_property
    def dependency_rows(self) -> DataFrame:
        return self.curated_dependencies.drop("rank")

    def classify(self, edges: DataFrame) -> DataFrame:
        if "intervals" in edges.columns:
            return edges
        return lookup_join(
            edges,
            self.dependency_rows.select(
                *REQUIREMENT_KEY, "intervals", *FLAGS
            ).distinct(),
            REQUIREMENT_KEY,
        )

    @cached_property
    def _clean_rows(self) -> DataFrame:
        return self.curated_releases.drop("rank", "rank_date")

    def _deduplicate(self, clean_rows: DataFrame) -> DataFrame:
        return clean_rows

    def with_known_targets(self, edges: DataFrame) -> DataFrame:
        return edges


class _SummarisedRegistry(_StoredRegistry):
    """Materialises `latest` and `packages`, and reads dependency counts from the conversion report."""

    def __init__(self, tables: StageTables, study: Study):
        super().__init__(tables, study)
        self.latest = scratch_table(self.latest)
        self.packages = scratch_table(self.packages)

    @cached_property
    def counted_dependencies(self) -> DataFrame:
        report = self._tables.read("report", self.study.ecosystems)
        dependency_counts = report.filter(
            "dataset = 'dependencies' AND outcome = 'kept'"
        )
        return dependency_counts.selectExpr("ecosystem", "row_count AS copies")
