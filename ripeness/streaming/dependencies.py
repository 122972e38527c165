"""Streaming curation of dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ripeness.config import Study
from ripeness.functions.versions import phase
from ripeness.operators.joins import lookup_join
from ripeness.operators.skew import replicate_rows
from ripeness.plans import curation, extraction
from ripeness.plans.keys import SOURCE_RELEASE_KEY, TARGET_KEY
from ripeness.plans.registry import Registry
from ripeness.sources.dump import Dump
from ripeness.sources.folders import Folder
from ripeness.sources.keyed_table import KeyedTable
from ripeness.sources.schemas import COUNT, CURATED_TABLES, TEXT
from ripeness.streaming.live_table import StreamJob
from ripeness.streaming.static_side import BucketedLookupTable

_MIX_KEYS = ["ecosystem", "target_phase", "accepts"]
_MIX_SCHEMA = StructType(
    [*(StructField(key, TEXT) for key in _MIX_KEYS), StructField("edges", COUNT)]
)
_EDGE_SCHEMA = StructType(
    [StructField("ecosystem", TEXT), *CURATED_TABLES["dependencies"]]
)

_LARGEST_ACCEPTED_UPDATE = """
    CASE WHEN i_empty THEN 'nothing' WHEN i_major THEN 'major' WHEN i_minor THEN 'minor'
         WHEN i_patch THEN 'patch' ELSE 'pinned' END"""


class RequirementMix(StreamJob):
    """Curates incoming dependencies against a dump's releases and counts them by accepted update type."""

    def __init__(
        self, dependencies: DataFrame, folder: str, dump: Dump, study: Study = Study()
    ):
        super().__init__(dependencies, folder)
        self._study = study
        self._edges = Folder(dump.spark, f"{folder}/edges")
        self._mix = KeyedTable(dump.spark, f"{folder}/mix", _MIX_SCHEMA, _MIX_KEYS)

        releases = Registry.from_dump(dump, study).curated_releases
        sources = releases.selectExpr(
            "ecosystem", "package AS source", "version", "rank"
        )
        raw_releases = extraction.raw_releases(dump, study)
        self._spread_copies = extraction.has_skewed_release(raw_releases)
        self._releases = BucketedLookupTable(
            extraction.with_listing_counts(sources, raw_releases), SOURCE_RELEASE_KEY
        )
        self._packages = BucketedLookupTable(
            self._releases.rows.selectExpr("source AS target", "ecosystem").distinct(),
            TARGET_KEY,
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = self._part(batch_id)
        if not batch_folder.is_complete():
            batch_folder.write_once(self._curate(batch_df))
        new_edges = self._read_edges([batch_folder.path]).select(
            "ecosystem",
            phase("i_dev").alias("target_phase"),
            F.expr(f"{_LARGEST_ACCEPTED_UPDATE} AS accepts"),
            F.expr("1L AS edges"),
        )
        combined_df = new_edges.unionByName(self._mix.read(as_of=batch_id - 1))
        self._mix.upsert(
            combined_df.groupBy(_MIX_KEYS).agg(F.sum("edges").alias("edges")), batch_id
        )

    def edges(self) -> DataFrame:
        """Return the curated dependencies from all committed batches."""
        last_id = self._mix.last_commit()
        return self._read_edges(
            []
            if last_id is None
            else [self._part(batch_id).path for batch_id in range(last_id + 1)]
        )

    def read(self) -> DataFrame:
        """Return cumulative edge counts by ecosystem, target phase and largest accepted update type."""
        return self._mix.read()

    def _curate(self, batch_df: DataFrame) -> DataFrame:
        declared_df = curation.filter_declared_dependencies(batch_df, self._study)
        joined_df = lookup_join(
            declared_df, self._releases.covering(declared_df), SOURCE_RELEASE_KEY
        )
        packages = self._packages.covering(declared_df).withColumnRenamed(
            "target", "package"
        )
        matched_df = extraction.drop_unknown_targets(
            joined_df, extraction.find_unknown_targets(declared_df, packages)
        )
        classified_df = curation.classify(matched_df, requirements_in=declared_df)
        return replicate_rows(classified_df, self._spread_copies).select(
            _EDGE_SCHEMA.names
        )

    def _part(self, batch_id: int) -> Folder:
        return self._edges / f"batch-{batch_id:010d}"

    def _read_edges(self, paths: list[str]) -> DataFrame:
        return self._edges.spark.read.schema(_EDGE_SCHEMA).parquet(*paths)
