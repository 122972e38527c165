"""Readers for a registry dump: published versions, their declared dependencies and listed projects."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ripeness.operators.scratch import scratch_table
from ripeness.sources import schemas
from ripeness.sources.csv_records import (
    LAYOUTS,
    read_csv_file,
    nullify_redundant_csv_text,
)
from ripeness.sources.flat_files import read_flat_files
from ripeness.sources.folders import Folder
from ripeness.sources.schemas import require_columns

log = logging.getLogger(__name__)

_IS_UNREADABLE = "status IN ('malformed', 'bad_value', 'bad_date')"


class Dump:
    """The three tables of a dump, each loaded and checked for required columns on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Dump:
        """Read `dump_versions.parquet`, `dump_dependencies.parquet` and `dump_projects.parquet` in a folder."""
        return cls(
            spark,
            lambda kind: read_parquet(
                spark, f"{folder}/dump_{kind}.parquet", LAYOUTS[kind].schema
            ),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, versions: str, dependencies: str, projects: str
    ) -> Dump:
        """Parse three CSV files once, resolving fields by name. Malformed records appear only in `unreadable`."""
        paths = {
            "versions": versions,
            "dependencies": dependencies,
            "projects": projects,
        }

        def open_table(kind: str) -> DataFrame:
            return _materialize_parsed_records(
                nullify_redundant_csv_text(
                    read_csv_file(spark, paths[kind], LAYOUTS[kind])
                ),
                paths[kind],
            )

        return cls(spark, open_table)

    @classmethod
    def from_ecosystem_files(
        cls, spark: SparkSession, folder: str, host: str = "GitHub"
    ) -> Dump:
        """Read tables that were already extracted, or curated, into flat files such as `NPM-releases.csv.gz`.

        `read_flat_files` gives the rules. Curating rows a second time changes nothing.
        """
        return cls(
            spark,
            lambda kind: _materialize_parsed_records(
                read_flat_files(spark, folder, kind, host), f"{folder} ({kind})"
            ),
        )

    @classmethod
    def from_frames(
        cls, versions: DataFrame, dependencies: DataFrame, projects: DataFrame
    ) -> Dump:
        """Create a dump from DataFrames that have the columns declared in `sources.schemas`."""
        tables = {
            "versions": versions,
            "dependencies": dependencies,
            "projects": projects,
        }
        for kind, df in tables.items():
            require_columns(df.columns, LAYOUTS[kind].schema.names, f"the {kind} table")
        return cls(
            versions.sparkSession,
            lambda kind: tables[kind].select(LAYOUTS[kind].schema.names),
        )

    def with_backfill(self, folder: str) -> Dump:
        """This dump and what a later crawl found: `backfill_versions.parquet` and `backfill_dependencies.parquet`."""

        def open_table(kind: str) -> DataFrame:
            if kind == "projects":
                return self.projects
            backfill_df = read_parquet(
                self.spark, f"{folder}/backfill_{kind}.parquet", LAYOUTS[kind].schema
            )
            return self._table(kind).union(backfill_df)

        return Dump(self.spark, open_table)

    @property
    def versions(self) -> DataFrame:
        return self._table("versions")

    @property
    def dependencies(self) -> DataFrame:
        return self._table("dependencies")

    @property
    def projects(self) -> DataFrame:
        return self._table("projects")

    def unreadable(self, kind: str) -> DataFrame | None:
        """Return records that are malformed or have an unparseable value, with raw text; None for non-text dumps."""
        records = self._open_table(kind)
        return records.filter(_IS_UNREADABLE) if "status" in records.columns else None

    def _table(self, kind: str) -> DataFrame:
        records = self._open_table(kind)
        if "status" not in records.columns:
            return records
        return records.filter("status != 'malformed'").select(
            LAYOUTS[kind].schema.names
        )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a Parquet table, raising an error if any are missing.

    Spark would read a missing column as null, so one file footer is checked first. Schema inference costs a
    Spark job and runs only if that footer lacks a column, such as a partition column.
    """
    if not set(schema.names) <= set(Folder(spark, path).parquet_columns()):
        require_columns(spark.read.parquet(path).columns, schema.names, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_delivered_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the raw records of one dump file from `dump_records.parquet` in a folder."""
    records = read_parquet(
        spark, f"{folder}/dump_records.parquet", schemas.DUMP_RECORDS
    )
    return records.filter(records["file_kind"] == kind).select("record_id", "csv_text")


def read_version_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The releases announced after the dump was cut, out of `version_feed.parquet` in a folder."""
    return read_parquet(spark, f"{folder}/version_feed.parquet", schemas.VERSION_FEED)


def _materialize_parsed_records(records: DataFrame, source: str) -> DataFrame:
    materialized_df = scratch_table(records)
    if invalid_count := materialized_df.filter(_IS_UNREADABLE).count():
        log.warning(
            "%s has %d records that cannot be read in full", source, invalid_count
        )
    return materialized_df
