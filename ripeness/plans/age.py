"""Time that packages spend in each phase, and the rate at which they gain dependents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.times import MONTH_US
from ripeness.functions.versions import PRE
from ripeness.operators.distributions import box_summary, describe
from ripeness.operators.significance import rank_test
from ripeness.plans.edges import dependents_per_phase
from ripeness.plans.history import package_phases
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry


def age_sample(registry: Registry) -> DataFrame:
    """Return the months from lowest to highest version per package and phase, or null if not positive."""
    return package_phases(registry).selectExpr(
        "ecosystem", "phase", "if(age_us > 0, age_months, NULL) AS value"
    )


def phase_age_summary(registry: Registry) -> DataFrame:
    """Summarize the time that packages spend in each phase, per ecosystem."""
    return describe(age_sample(registry), ["ecosystem", "phase"])


def phase_age_test(registry: Registry) -> DataFrame:
    """Run a Mann-Whitney U test on time spent in each phase: pre-1.0.0 (sample A) versus stable."""
    return rank_test(age_sample(registry), ["ecosystem"], F.col("phase") == PRE)


def _dependents_per_month(registry: Registry) -> DataFrame:
    dependents_df = dependents_per_phase(registry).withColumnsRenamed(
        {"target": "package", "target_phase": "phase"}
    )
    return (
        package_phases(registry)
        .filter("age_us > 0")
        .join(dependents_df, [*PACKAGE_KEY, "phase"])
        .selectExpr("ecosystem", "phase", f"dependents * {MONTH_US}D / age_us AS value")
    )


def dependents_per_age_summary(registry: Registry) -> DataFrame:
    """Return box plot statistics of dependents gained per month in each phase, for packages with dependents."""
    return box_summary(_dependents_per_month(registry), ["ecosystem", "phase"])


def dependents_per_age_test(registry: Registry) -> DataFrame:
    """Run a Mann-Whitney U test on dependents gained per month: pre-1.0.0 (sample A) versus stable."""
    return rank_test(
        _dependents_per_month(registry), ["ecosystem"], F.col("phase") == PRE
    )
