"""Incrementally update the stored release history from a feed of releases announced since the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ripeness.config import Study
from ripeness.functions.versions import NUMBERS
from ripeness.operators.scratch import checkpoint
from ripeness.plans import curation
from ripeness.plans.extraction import filter_known_packages
from ripeness.sources.keyed_table import KeyedTable
from ripeness.sources.schemas import CURATED_TABLES, TEXT

_SCHEMA = StructType([StructField("ecosystem", TEXT), *CURATED_TABLES["releases"]])
_LISTING_COLUMNS = [*curation.RELEASE_KEY, "version", "published_at"]
_FIRST_COMMIT = 0


class ReleaseStore:
    """A table of curated releases that supports upserts from a release feed."""

    def __init__(self, spark: SparkSession, path: str, study: Study = Study()):
        self._table = KeyedTable(
            spark, path, _SCHEMA, curation.RELEASE_KEY, keep_history=True
        )
        self._study = study

    def exists(self) -> bool:
        return self._table.last_commit() is not None

    def create(self, releases_df: DataFrame) -> None:
        """Initialize the store with curated releases. No-op if the store already exists."""
        self._table.upsert(releases_df, _FIRST_COMMIT)

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the feed's valid rows and re-rank the affected packages' releases in a single commit.

        Only affected packages are re-sorted and only changed rows are written. The merge is idempotent, so
        an interrupted run can be retried with the same feed.
        """
        if not self.exists():
            raise FileNotFoundError(
                "create the release store before merging a feed into it"
            )
        valid_df = curation.clean_release_rows(feed_df, self._study)
        affected_df = checkpoint(
            filter_known_packages(self.read(), valid_df, "package")
        )
        merged_df = curation.build_ranked_histories(
            affected_df.select(_LISTING_COLUMNS).union(
                valid_df.select(_LISTING_COLUMNS)
            )
        ).rows()
        changed_df = merged_df.join(affected_df, _SCHEMA.names, "left_anti")
        self._table.upsert(changed_df, self._table.last_commit() + 1)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_with_changes(self) -> DataFrame:
        """Return the releases with a `change` column giving each row's net change since the initial commit."""
        baseline_df = self._table.read(as_of=_FIRST_COMMIT).selectExpr(
            *curation.RELEASE_KEY,
            "struct(version, published_at) AS listing",
            "struct(rank, rank_date) AS ranks",
        )
        joined_df = self.read().join(baseline_df, curation.RELEASE_KEY, "left")
        return joined_df.selectExpr(
            "ecosystem",
            "package",
            *NUMBERS,
            "version",
            "published_at",
            "rank",
            "rank_date",
            """CASE WHEN listing IS NULL THEN 'inserted'
                    WHEN listing != struct(version, published_at) THEN 'replaced'
                    WHEN ranks != struct(rank, rank_date) THEN 'reranked'
                    ELSE 'unchanged' END AS change""",
        )
