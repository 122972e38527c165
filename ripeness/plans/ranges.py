"""Parsing and classification of the requirement strings in a dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import ECOSYSTEMS
from ripeness.functions.ranges import FLAGS
from ripeness.operators.dialects import DIALECTS
from ripeness.operators.requirements import with_range_flags
from ripeness.plans.extraction import in_ecosystems
from ripeness.plans.keys import REQUIREMENT_KEY


def classify_requirements(
    dependencies: DataFrame, ecosystems: Sequence[str] = ECOSYSTEMS
) -> DataFrame:
    """Return each distinct requirement with its usage count, version intervals and accepted update flags."""
    requirements = in_ecosystems(dependencies, ecosystems).filter(
        "requirement IS NOT NULL"
    )
    requirement_counts = requirements.groupBy(REQUIREMENT_KEY).agg(
        F.count("*").alias("uses")
    )
    classified = with_range_flags(
        requirement_counts, {ecosystem: DIALECTS[ecosystem] for ecosystem in ecosystems}
    )
    return classified.select("ecosystem", "requirement", "uses", "intervals", *FLAGS)


def ecosystem_ranges(dependencies: DataFrame, ecosystem: str) -> DataFrame:
    """Return each distinct requirement of one ecosystem with its version intervals and usage count."""
    return classify_requirements(dependencies, [ecosystem]).select(
        "requirement", "intervals", "uses"
    )
