"""Extract raw tables for the selected ecosystems from a multi-registry dump."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.operators.grouping import explode_literals, union_all
from ripeness.plans import extraction
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.session import run_concurrently
from ripeness.sources.csv_records import LAYOUTS
from ripeness.sources.dump import Dump
from ripeness.sources.folders import Folder
from ripeness.sources.schemas import RAW_TABLES
from ripeness.sources.stage_tables import StageTables

log = logging.getLogger(__name__)


def extract(
    dump: Dump, raw_dir: str, study: Study = Study(), file_format: str = "csv"
) -> DataFrame:
    """Write the raw releases, dependencies and repositories, and return each ecosystem's row counts.

    Ecosystems completed by a previous run are skipped. The rest are extracted in a single batch. For text dumps,
    records that cannot be fully parsed are saved with their raw text in `unreadable/<kind>`.
    """
    raw = StageTables.raw(dump.spark, raw_dir, study)
    pending = raw.unfinished(study.ecosystems)
    log.info("ecosystems to extract: %s", ", ".join(pending) or "none")
    if pending:
        _extract(dump, raw, replace(study, ecosystems=pending), file_format)
    return raw.read("report", study.ecosystems)


def _extract(dump: Dump, raw: StageTables, study: Study, file_format: str) -> None:
    tables = [
        (raw.write, "releases", extraction.raw_releases(dump, study)),
        (raw.write_each, "dependencies", extraction.raw_dependencies(dump, study)),
        (raw.write, "repositories", extraction.raw_repositories(dump, study)),
    ]
    raw.record_rules()
    write_tasks = [
        partial(write_fn, table, df, study.ecosystems, file_format)
        for write_fn, table, df in tables
    ]
    for kind in LAYOUTS:
        if (malformed_df := dump.unreadable(kind)) is not None:
            write_tasks.append(
                partial(
                    Folder(dump.spark, f"{raw.path}/unreadable/{kind}").write_once,
                    malformed_df,
                )
            )
    run_concurrently(dump.spark, write_tasks)
    raw.write("report", _build_report(dump, raw, study), study.ecosystems, file_format)


def _build_report(dump: Dump, raw: StageTables, study: Study) -> DataFrame:
    """Count the dump's rows by ecosystem. Retained rows are counted from the output to avoid recomputing joins."""
    packages_df = extraction.raw_releases(dump, study).groupBy(PACKAGE_KEY).count()
    count_dfs = [
        dump.spark.range(1).select(
            explode_literals(study.ecosystems).alias("ecosystem")
        ),
        packages_df.selectExpr(
            "ecosystem", "count AS releases", "int(package IS NOT NULL) AS packages"
        ),
        extraction.same_ecosystem_dependencies(dump.dependencies, study).select(
            "ecosystem",
            F.lit(1).alias("dependencies_loaded"),
            extraction.is_runtime().cast("int").alias("dependencies_runtime"),
        ),
        raw.read("dependencies", study.ecosystems).selectExpr(
            "ecosystem", "1 AS dependencies_kept"
        ),
        extraction.hosted_repositories(dump, study).selectExpr(
            "ecosystem", "1 AS repositories_loaded"
        ),
        raw.read("repositories", study.ecosystems).selectExpr(
            "ecosystem", "1 AS repositories_kept"
        ),
    ]
    agg_exprs = [
        F.expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
        for count_col in RAW_TABLES["report"].names
    ]
    return union_all(count_dfs).groupBy("ecosystem").agg(*agg_exprs)
