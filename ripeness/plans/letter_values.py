"""Letter-value summaries of the tails of the study's distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ripeness.operators.distributions import letter_values
from ripeness.operators.grouping import union_all
from ripeness.plans.age import age_sample
from ripeness.plans.cadence import cadence_sample
from ripeness.plans.registry import Registry
from ripeness.plans.repositories import repository_sample
from ripeness.plans.reuse import dependents_sample


def phase_letter_values(registry: Registry, depths: int = 8) -> DataFrame:
    """Compute nested quantile pairs of age, cadence, dependents and repository metrics per phase."""
    samples = [
        age_sample(registry).selectExpr("*", "'age_months' AS metric"),
        cadence_sample(registry),
        dependents_sample(registry).selectExpr(
            "ecosystem", "target_phase AS phase", "'dependents' AS metric", "value"
        ),
        repository_sample(registry),
    ]
    return letter_values(union_all(samples), ["ecosystem", "phase", "metric"], depths)
