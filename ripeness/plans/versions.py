"""Parse and rank raw version strings as published, before curation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.versions import (
    NUMBERS,
    version_parts,
    version_status,
    format_version,
)
from ripeness.operators.ordered import OrderedGroups, running_max, running_sum
from ripeness.operators.skew import find_skewed_keys
from ripeness.plans.extraction import in_ecosystems
from ripeness.plans.keys import PACKAGE_KEY

# Sort order: numeric components, then suffixed before unsuffixed versions, then suffix.
_PRECEDENCE = (*NUMBERS, "is_plain", "misc")


def split_versions(versions: DataFrame, study: Study = Study()) -> DataFrame:
    """Parse each distinct version string into numeric parts and suffix, with its usage count and curation status."""
    non_null_versions = in_ecosystems(versions, study.ecosystems).filter(
        "version IS NOT NULL"
    )
    return (
        non_null_versions.groupBy("ecosystem", "version")
        .agg(F.count("*").alias("uses"))
        .withColumns({"status": version_status(), **version_parts()})
        .withColumn(
            "canonical", F.concat(format_version(), F.coalesce("misc", F.lit("")))
        )
    )


def order_versions(versions: DataFrame, study: Study = Study()) -> DataFrame:
    """Dense-rank each package's versions as `place`, including prereleases. Equivalent version strings tie."""
    package_versions = (
        in_ecosystems(versions, study.ecosystems)
        .filter("package != ''")
        .select(*PACKAGE_KEY, "version")
    )
    parsable_versions = package_versions.filter(version_status() != "non_compliant")

    def deduplicate_and_parse(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .withColumns(version_parts())
            .withColumn("is_plain", F.isnull("misc"))
        )

    precedence = F.struct(*_PRECEDENCE)
    order_cols = [*_PRECEDENCE, "version"]
    ranked = (
        OrderedGroups.given(
            parsable_versions,
            PACKAGE_KEY,
            find_skewed_keys(package_versions, PACKAGE_KEY),
        )
        .aggregate_within(deduplicate_and_parse)
        .scan(order_cols, previous=running_max(precedence).before())
        .scan(
            order_cols,
            place=running_sum((~precedence.eqNullSafe(F.col("previous"))).cast("int")),
        )
        .scan(order_cols, places=running_max("place").overall())
    )
    return ranked.rows().selectExpr(
        "ecosystem", "package", "version", "place", "place = places AS is_highest"
    )
