"""Convert raw tables to curated tables and report dropped row counts by reason."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.versions import release_numbers
from ripeness.jobs.release_history import export_releases
from ripeness.operators.grouping import union_all
from ripeness.operators.joins import count_key_sets
from ripeness.operators.scratch import checkpoint, scratch_table
from ripeness.plans import curation
from ripeness.plans.extraction import find_unknown_targets
from ripeness.plans.keys import PACKAGE_KEY, REQUIREMENT_KEY, TARGET_KEY
from ripeness.session import run_concurrently
from ripeness.sources.stage_tables import StageTables

log = logging.getLogger(__name__)


def convert(
    spark: SparkSession,
    raw_dir: str,
    curated_dir: str,
    study: Study = Study(),
    file_format: str = "parquet",
) -> DataFrame:
    """Write the curated tables and return row and package counts by ecosystem, dataset and outcome.

    Ecosystems completed by a previous run are skipped. The rest are converted in a single batch.
    """
    curated = StageTables.curated(spark, curated_dir, study)
    pending = curated.unfinished(study.ecosystems)
    log.info("ecosystems to convert: %s", ", ".join(pending) or "none")
    if pending:
        raw = StageTables.raw(spark, raw_dir, study)
        _Conversion(raw, curated, replace(study, ecosystems=pending), file_format).run()
    return curated.read("report", study.ecosystems)


class _Conversion:
    """A conversion run. Each step writes a curated table and returns a `row_count` per package and `outcome`."""

    def __init__(
        self, raw: StageTables, curated: StageTables, study: Study, file_format: str
    ):
        self._raw = raw
        self._curated = curated
        self._study = study
        self._file_format = file_format

    def run(self) -> None:
        outcome_counts = {"releases": self._convert_releases()}
        outcome_counts["dependencies"], outcome_counts["repositories"] = (
            run_concurrently(
                self._raw.spark,
                [self._convert_dependencies, self._convert_repositories],
            )
        )
        report_df = (
            union_all(
                df.withColumn("dataset", F.lit(dataset))
                for dataset, df in outcome_counts.items()
            )
            .groupBy("ecosystem", "dataset", "outcome")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count("package").alias("packages"),
            )
        )
        self._curated.write(
            "report", report_df, self._study.ecosystems, self._file_format
        )

    def _convert_releases(self) -> DataFrame:
        raw_df = self._raw.read("releases", self._study.ecosystems)
        labeled_df = scratch_table(
            raw_df.withColumn("outcome", curation.release_status(self._study))
        )
        valid_df = labeled_df.filter("outcome = 'release'").withColumns(
            release_numbers()
        )
        ranked_df = curation.build_ranked_histories(valid_df).rows()
        export_releases(ranked_df, self._curated.path, self._study, self._file_format)

        input_counts_df = labeled_df.selectExpr(
            *PACKAGE_KEY, "outcome", "1 AS listed", "0L AS kept"
        )
        drop_reason = "if(outcome = 'release', 'duplicate', outcome)"
        return (
            union_all(
                [
                    input_counts_df,
                    self._packages.withColumn("outcome", F.lit("release")),
                ]
            )
            .groupBy(*PACKAGE_KEY, "outcome")
            .agg(F.count("listed").alias("listed"), F.sum("kept").alias("kept"))
            .selectExpr(
                *PACKAGE_KEY,
                f"stack(2, 'kept', kept, {drop_reason}, listed - kept) AS (outcome, row_count)",
            )
            .filter("row_count > 0")
        )

    def _convert_dependencies(self) -> DataFrame:
        raw_df = self._raw.read("dependencies", self._study.ecosystems)
        targets, requirements = count_key_sets(raw_df, TARGET_KEY, REQUIREMENT_KEY)
        labeled_df = curation.label_dependencies(
            raw_df,
            self._curated_releases(),
            find_unknown_targets(targets, self._packages),
        )
        return self._write_kept(
            "dependencies",
            curation.classify(labeled_df, requirements, how="left"),
            "source",
        )

    def _convert_repositories(self) -> DataFrame:
        raw_df = self._raw.read("repositories", self._study.ecosystems)
        return self._write_kept(
            "repositories",
            curation.label_repositories(raw_df, self._packages),
            "package",
        )

    @cached_property
    def _packages(self) -> DataFrame:
        """Per-package counts (`kept`) of the releases just written. Checkpointed because every step uses them."""
        return checkpoint(
            self._curated_releases()
            .groupBy(PACKAGE_KEY)
            .agg(F.count("*").alias("kept"))
        )

    def _curated_releases(self) -> DataFrame:
        return self._curated.read("releases", self._study.ecosystems)

    def _write_kept(
        self, table: str, labeled_df: DataFrame, package_col: str
    ) -> DataFrame:
        counts_df = self._curated.write_kept(
            table,
            labeled_df,
            self._study.ecosystems,
            self._file_format,
            count_by=package_col,
        )
        return counts_df.selectExpr(
            f"{package_col} AS package", "ecosystem", "outcome", "count AS row_count"
        )
