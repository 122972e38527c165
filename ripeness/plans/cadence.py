"""Release cadence before and after 1.0.0. Cadence is undefined for a phase with a single release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.numeric import safe_divide
from ripeness.functions.versions import POST, PRE
from ripeness.operators.distributions import box_summary, describe
from ripeness.operators.grouping import unpivot_metrics, with_total
from ripeness.operators.significance import pairwise_rank_tests, rank_test
from ripeness.plans.history import phase_spans
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry


def cadence_sample(registry: Registry) -> DataFrame:
    """Return the `delay_days` and `releases` metrics for each package and phase in long format."""
    spans = phase_spans(registry).filter("releases > 1")
    return unpivot_metrics(spans, ["ecosystem", "phase"], ["delay_days", "releases"])


def cadence_summary(registry: Registry) -> DataFrame:
    """Compute summary statistics for mean release delay and release count, per phase and overall."""
    return describe(
        with_total(cadence_sample(registry), "phase"), ["ecosystem", "phase", "metric"]
    )


def cadence_phase_tests(registry: Registry) -> DataFrame:
    """Run rank tests comparing release delay and release count before 1.0.0 (sample A) and after."""
    return rank_test(
        cadence_sample(registry), ["ecosystem", "metric"], F.col("phase") == PRE
    )


def delay_between_ecosystems(registry: Registry) -> DataFrame:
    """Run pairwise rank tests on release delay between ecosystems, pooling both phases."""
    delays = unpivot_metrics(phase_spans(registry), ["ecosystem"], ["delay_days"])
    return pairwise_rank_tests(
        delays, ["delay_days"], "ecosystem", registry.study.ecosystems
    ).drop("metric")


def frequency_ratio(registry: Registry) -> DataFrame:
    """Summarize the per-package ratio of post-1.0.0 to pre-1.0.0 release frequency; 1 or more counts as faster."""
    ratios = (
        phase_spans(registry)
        .filter("delay_days > 0")
        .groupBy(PACKAGE_KEY)
        .agg(
            F.expr(f"max(if(phase = '{PRE}', delay_days, NULL)) AS pre_delay"),
            F.expr(f"max(if(phase = '{POST}', delay_days, NULL)) AS post_delay"),
        )
        .withColumn("value", safe_divide("pre_delay", "post_delay"))
    )
    summary = box_summary(
        ratios,
        ["ecosystem"],
        F.expr("sum(if(value >= 1, frequency, 0)) AS faster"),
        F.expr("sum(if(value < 1, frequency, 0)) AS slower"),
    )
    return summary.withColumns(
        {
            "faster_share": safe_divide("faster", "n"),
            "slower_share": safe_divide("slower", "n"),
        }
    )
