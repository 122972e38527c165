"""End-to-end pipeline for the study of pre-1.0.0 packages: reads a dump and writes the report tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.versions import POST, PRE
from ripeness.jobs.convert import convert
from ripeness.jobs.extract import extract
from ripeness.operators.grouping import TOTAL_LABEL, full_outer_join_all
from ripeness.plans.catalog import REPORTS
from ripeness.plans.registry import Registry
from ripeness.session import run_concurrently
from ripeness.sources.dump import Dump
from ripeness.sources.folders import Folder

log = logging.getLogger(__name__)

CORE_REPORTS = (
    "registry_overview",
    "activity_snapshots",
    "monthly_initial_versions",
    "activity_by_phase",
    "barrier_classes",
    "time_to_stable_readings",
    "cadence_summary",
    "cadence_phase_tests",
    "permissiveness_snapshot",
    "edge_phase_matrix",
    "repository_coverage",
    "repository_phase_tests",
)

# Maps each headline metric to its source report and aggregate expression.
_HEADLINE_METRICS = {
    "packages": ("barrier_classes", "max(packages)"),
    "pre_share": (
        "activity_by_phase",
        f"sum(if(phase = '{PRE}', active + inactive, 0)) / max(active + inactive)",
    ),
    "active_share": (
        "activity_by_phase",
        f"max(active_share) FILTER (WHERE phase = '{TOTAL_LABEL}')",
    ),
    "crossed_share": ("barrier_classes", "max(crossed_share)"),
    "still_pre_12m": (
        "time_to_stable_readings",
        "max(survival) FILTER (WHERE cohort = 'from_pre' AND months = 12)",
    ),
    "pre_delay_days": (
        "cadence_summary",
        f"max(median) FILTER (WHERE metric = 'delay_days' AND phase = '{PRE}')",
    ),
    "post_delay_days": (
        "cadence_summary",
        f"max(median) FILTER (WHERE metric = 'delay_days' AND phase = '{POST}')",
    ),
    "pre_target_share": (
        "edge_phase_matrix",
        f"sum(edges) FILTER (WHERE target_phase = '{PRE}') / sum(edges)",
    ),
    "repository_share": (
        "repository_coverage",
        f"max(share) FILTER (WHERE phase = '{TOTAL_LABEL}')",
    ),
}


def raw_dir(study_dir: str, study: Study) -> str:
    """Return the directory where `run_study` writes the raw tables.

    Like the curated and report paths, it includes a hash of the rules, so a rule change never reuses stale output.
    """
    return f"{study_dir}/raw/{_short_hash(study.extraction_rules)}"


def curated_dir(study_dir: str, study: Study) -> str:
    return f"{study_dir}/curated/{_short_hash(study.curation_rules)}"


def reports_dir(study_dir: str, study: Study) -> str:
    return f"{study_dir}/reports/{study.start:%Y%m%d}-{study.end:%Y%m%d}-{_short_hash(repr(study))}"


def run_study(
    dump: Dump,
    study_dir: str,
    study: Study = Study(),
    extra_reports: Sequence[str] = (),
) -> DataFrame:
    """Run the extract, convert and report stages under `study_dir` and return headline metrics per ecosystem.

    The core reports are always written; `extra_reports` selects additional ones from the catalog. Use a
    separate `study_dir` for each dump. Output completed by an earlier run with the same rules is reused:
    raw and curated tables per ecosystem, and reports individually. Changing the spam rules reruns curation
    on the existing raw tables.
    """
    spark = dump.spark
    raw_path = raw_dir(study_dir, study)
    curated_path = curated_dir(study_dir, study)
    extract(dump, raw_path, study, file_format="parquet")
    convert(spark, raw_path, curated_path, study)

    registry = Registry.from_curated(spark, curated_path, study)
    folder = Folder(spark, reports_dir(study_dir, study))
    if not all((folder / name).is_complete() for name in CORE_REPORTS):
        registry = registry.summarised_once()
    report_names = list(dict.fromkeys([*CORE_REPORTS, *extra_reports]))
    tables = run_concurrently(
        spark,
        [partial(_materialize_report, name, registry, folder) for name in report_names],
    )
    log.info(
        "the curated tables are in %s, and the reports in %s", curated_path, folder.path
    )
    return _compute_headline_metrics(dict(zip(report_names, tables)))


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:8]


def _materialize_report(name: str, registry: Registry, folder: Folder) -> DataFrame:
    table = folder / name
    if not table.is_complete():
        table.write_once(REPORTS[name](registry))
    return registry.spark.read.parquet(table.path)


def _compute_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    aggs_by_report: dict[str, list[Column]] = {}
    for metric, (report, agg_expr) in _HEADLINE_METRICS.items():
        aggs_by_report.setdefault(report, []).append(F.expr(agg_expr).alias(metric))
    metric_dfs = (
        tables[report].groupBy("ecosystem").agg(*aggs)
        for report, aggs in aggs_by_report.items()
    )
    return full_outer_join_all(metric_dfs, "ecosystem").select(
        "ecosystem", *_HEADLINE_METRICS
    )
