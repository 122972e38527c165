"""Ingest text files into typed tables, retaining records that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.operators.grouping import union_all
from ripeness.session import run_concurrently
from ripeness.sources.csv_records import (
    LAYOUTS,
    read_csv_file,
    nullify_redundant_csv_text,
)
from ripeness.sources.flat_files import read_flat_files
from ripeness.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder


def store_records(parsed_df: DataFrame, kind: str, dump_dir: str) -> DataFrame:
    """Write the output of `parse_records` to the dump table for `kind`, then read back all records.

    Malformed records are quarantined in `malformed/<kind>`. `csv_text` is retained for malformed records and for
    records with an invalid value.
    """
    folder = Folder(parsed_df.sparkSession, dump_dir)
    table = folder / f"dump_{kind}.parquet"
    quarantine = folder / f"malformed/{kind}"
    return _write_with_quarantine(
        nullify_redundant_csv_text(parsed_df), "status = 'malformed'", table, quarantine
    )


def ingest(spark: SparkSession, kind: str, csv_path: str, dump_dir: str) -> DataFrame:
    """Parse the `versions`, `dependencies` or `projects` file into a folder that `Dump.from_parquet` reads."""
    return store_records(read_csv_file(spark, csv_path, LAYOUTS[kind]), kind, dump_dir)


def ingest_dump(
    spark: SparkSession, csv_paths: Mapping[str, str], dump_dir: str
) -> DataFrame:
    """Ingest each dump file and return an audit table covering every input line.

    Nothing is written unless all headers are valid. The result has one row per record, with `file_kind`, `first_line`,
    `line_count`, `csv_text`, `status`, and the `platform` and `package` the record refers to.
    """

    def store_and_audit(kind: str, records: DataFrame) -> DataFrame:
        store_records(records, kind, dump_dir)
        package_expr = "source AS package" if kind == "dependencies" else "package"
        location_exprs = (f"'{kind}' AS file_kind", "first_line", "line_count")
        return records.selectExpr(
            *location_exprs, "csv_text", "status", "platform", package_expr
        )

    reads = [
        partial(read_csv_file, spark, path, LAYOUTS[kind])
        for kind, path in csv_paths.items()
    ]
    writes = [
        partial(store_and_audit, kind, df)
        for kind, df in zip(csv_paths, run_concurrently(spark, reads))
    ]
    return union_all(run_concurrently(spark, writes))


def import_releases(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Store flat release files such as `NPM-releases.csv.gz` as one typed table, and read all rows back.

    Rows whose date cannot be read go to `bad_dates` instead of `releases`. `read_flat_files` gives the rules.
    """
    records = read_flat_files(spark, input_dir, "versions")
    df = records.selectExpr(
        "platform AS ecosystem",
        "package",
        "version",
        "date_text",
        "published_at",
        "status",
    )
    folder = Folder(spark, output_dir)
    return _write_with_quarantine(
        df, "status = 'bad_date'", folder / "releases", folder / "bad_dates"
    )


def _write_with_quarantine(
    df: DataFrame, quarantine_condition: str, table: Folder, quarantine: Folder
) -> DataFrame:
    """Write the main and quarantine tables in one pass and read both back. Skip the write if `table` is complete."""
    if not table.is_complete():
        with table.parent.staging() as staging:
            staged = staging / "rows"
            flagged_df = df.withColumn("aside", F.expr(quarantine_condition))
            flagged_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                "aside"
            ).parquet(staged.path)
            for partition, target in (
                (staged / "aside=true", quarantine),
                (staged / "aside=false", table),
            ):
                if not partition.exists():
                    df.limit(0).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                        partition.path
                    )
                partition.publish_as(target)
    return df.sparkSession.read.schema(df.schema).parquet(table.path, quarantine.path)
