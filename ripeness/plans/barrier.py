"""Analyze which packages cross the 1.0.0 barrier and how long they take."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import utc
from ripeness.functions.numeric import safe_divide
from ripeness.functions.times import MONTH_US, YEAR_US, elapsed_us
from ripeness.operators.distributions import describe, ecdf
from ripeness.operators.grouping import explode_literals
from ripeness.operators.scratch import checkpoint
from ripeness.operators.survival import kaplan_meier, survival_at
from ripeness.operators.weibull import fit_weibull
from ripeness.plans.history import package_summary
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry

SURVIVAL_HORIZON_MONTHS = (0, 1, 3, 6, 12, 18, 24, 36, 48, 60)

_COHORTS = {
    "all": "true",
    "from_pre": "first_pre_at IS NOT NULL",
    "crossers": "first_pre_at IS NOT NULL AND observed",
}
_IN_MONTHS_OR_UPDATES = f"value / if(measure = 'time', {MONTH_US}, 1)"


def barrier_classes(registry: Registry) -> DataFrame:
    """Return the counts and shares of packages with only stable releases, only 0.y.z releases, or both."""
    major_bounds_df = registry.release_rows.groupBy(PACKAGE_KEY).agg(
        F.min("major").alias("lowest"), F.max("major").alias("highest")
    )
    counts_df = major_bounds_df.groupBy("ecosystem").agg(
        F.expr("count(*) AS packages"),
        F.expr("count_if(lowest > 0) AS post_only"),
        F.expr("count_if(highest = 0) AS pre_only"),
        F.expr("count_if(lowest = 0 AND highest > 0) AS crossed"),
    )
    classes = ("post_only", "pre_only", "crossed")
    return counts_df.withColumns(
        {f"{name}_share": safe_divide(name, "packages") for name in classes}
    )


def times_to_stable(registry: Registry) -> DataFrame:
    """Return each package's time from its first 0.y.z release to its first stable release or the censor date.

    The duration is zero if there is no 0.y.z release, and negative if the stable release came first.
    """
    ended_at = F.coalesce("first_post_at", F.lit(registry.study.censor))
    return registry.packages.select(
        "ecosystem",
        "first_pre_at",
        F.coalesce(elapsed_us("first_pre_at", ended_at), F.lit(0)).alias("duration_us"),
        F.isnotnull("first_post_at").alias("observed"),
    )


def time_to_stable_curves(registry: Registry) -> DataFrame:
    """Estimate time-to-1.0.0 survival curves for all packages, those with a 0.y.z release, and those that crossed."""
    in_cohort = " OR ".join(
        f"cohort = '{cohort}' AND {condition}" for cohort, condition in _COHORTS.items()
    )
    cohorts_df = (
        times_to_stable(registry)
        .withColumn("cohort", explode_literals(_COHORTS))
        .filter(in_cohort)
    )
    return kaplan_meier(cohorts_df, ["ecosystem", "cohort"])


def time_to_stable_readings(
    registry: Registry, months: Sequence[int] = SURVIVAL_HORIZON_MONTHS
) -> DataFrame:
    """Return the probability of not reaching 1.0.0 by each of `months`. Only the `all` cohort includes month zero."""
    survival_df = survival_at(
        time_to_stable_curves(registry), ["ecosystem", "cohort"], months
    )
    return survival_df.filter("months != 0 OR cohort = 'all'")


def time_to_stable_regression(
    registry: Registry, origin: datetime = utc(2015, 1, 1)
) -> DataFrame:
    """Fit a Weibull AFT model of the months to 1.0.0 and return the time ratios for ecosystem and start date.

    The study's first ecosystem is the baseline, and `start_years` is measured from `origin`. `factor` and `sigma`
    are null if an ecosystem has no package that crossed 1.0.0, or if the model has no unique fit.
    """
    ecosystems = registry.study.ecosystems
    features = {name: F.col("ecosystem") == name for name in ecosystems[1:]}
    features["start_years"] = elapsed_us(origin, "first_pre_at") / YEAR_US
    durations_df = times_to_stable(registry).filter("duration_us > 0")
    subjects_df = checkpoint(
        durations_df.withColumns(
            {"duration": F.col("duration_us") / MONTH_US, **features}
        )
    )
    event_count_cols = [
        F.expr(f"count_if(observed AND ecosystem = '{name}')") for name in ecosystems
    ]
    package_count, *event_counts = subjects_df.agg(
        F.count("*"), *event_count_cols
    ).first()
    fit = fit_weibull(subjects_df, list(features)) if all(event_counts) else None
    estimates = (
        {"intercept": fit.intercept, **fit.coefficients}
        if fit
        else dict.fromkeys(["intercept", *features])
    )
    stack_args = [
        F.lit(value)
        for term_and_estimate in estimates.items()
        for value in term_and_estimate
    ]
    return (
        registry.spark.range(1)
        .select(
            F.stack(F.lit(len(estimates)), *stack_args).alias("term", "coefficient")
        )
        .select(
            "term",
            F.exp("coefficient").alias("factor"),
            F.lit(fit.sigma if fit else None).cast("double").alias("sigma"),
            F.lit(package_count).cast("bigint").alias("packages"),
            F.lit(sum(event_counts)).cast("bigint").alias("events"),
        )
    )


def _measure_crossings(registry: Registry) -> DataFrame:
    """Return the microseconds and updates between the first releases of each phase, for packages with both phases."""
    crossed_packages_df = package_summary(registry).filter(
        "pre_releases > 0 AND post_releases > 0"
    )
    measures_df = crossed_packages_df.select(
        "ecosystem",
        elapsed_us("first_pre_at", "first_post_at").alias("time"),
        F.expr("first_post_rank - first_pre_rank AS updates"),
    )
    return measures_df.unpivot("ecosystem", ["time", "updates"], "measure", "value")


def crossing_ecdf(registry: Registry) -> DataFrame:
    """Return the empirical CDFs of the time and number of updates that packages needed to cross 1.0.0."""
    return ecdf(_measure_crossings(registry), ["ecosystem", "measure"]).selectExpr(
        "ecosystem",
        "measure",
        "value AS amount",
        f"{_IN_MONTHS_OR_UPDATES} AS reading",
        "frequency AS packages",
        "cumulative_share",
    )


def crossing_summary(registry: Registry, updates: int = 12) -> DataFrame:
    """Summarize the months and updates needed to cross 1.0.0, with the ECDF at the lowest update count >= `updates`."""
    meets_threshold = f"measure = 'updates' AND value >= {updates}"
    return describe(
        _measure_crossings(registry).withColumn("value", F.expr(_IN_MONTHS_OR_UPDATES)),
        ["ecosystem", "measure"],
        F.expr(f"bigint(min(if({meets_threshold}, value, NULL))) AS threshold"),
        F.expr(
            f"min(if({meets_threshold}, cumulative_share, NULL)) AS threshold_share"
        ),
    )
