"""Export the curated release history to sorted files and load it back for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripeness.config import Study
from ripeness.functions.versions import is_pre, phase
from ripeness.plans.registry import Registry
from ripeness.sources.stage_tables import StageTables

_SORT_COLUMNS = ("ecosystem", "package", "rank")


def export_releases(
    releases: DataFrame,
    curated_dir: str,
    study: Study = Study(),
    file_format: str = "csv",
) -> None:
    """Write curated releases per ecosystem, sorted by package and rank when the files are read in filename order."""
    sorted_df = releases.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    tables = StageTables.curated(releases.sparkSession, curated_dir, study)
    tables.record_rules()
    tables.write("releases", sorted_df, study.ecosystems, file_format)


def load_releases(
    spark: SparkSession, curated_dir: str, study: Study = Study()
) -> DataFrame:
    """Load curated releases with a valid date and add `phase`. Ranks are not recomputed, so they may have gaps."""
    registry = Registry.from_curated(spark, curated_dir, study)
    return registry.curated_releases.filter(registry.has_valid_date()).withColumn(
        "phase", phase(is_pre())
    )
