"""Package release activity. Phase and activity are based on a package's highest version, ignoring backports."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripeness.functions.numeric import safe_divide, share_where
from ripeness.functions.times import elapsed_days, elapsed_us
from ripeness.functions.versions import is_pre, phase
from ripeness.operators.distributions import describe
from ripeness.operators.grouping import with_total
from ripeness.operators.significance import fisher_exact
from ripeness.operators.survival import kaplan_meier
from ripeness.plans.registry import Registry


def count_active(latest_df: DataFrame) -> DataFrame:
    """Count active and inactive packages in a subset of `Registry.latest`, per phase and in total."""
    return (
        with_total(latest_df, "phase")
        .groupBy("ecosystem", "phase")
        .agg(
            F.expr("count_if(is_active) AS active"),
            F.expr("count_if(NOT is_active) AS inactive"),
            share_where("is_active").alias("active_share"),
        )
    )


def activity_by_phase(registry: Registry) -> DataFrame:
    """Count active and inactive packages per phase, with each phase's share of the active packages."""
    total_active = F.max("active").over(Window.partitionBy("ecosystem"))
    return count_active(registry.latest).withColumn(
        "share_of_active", safe_divide("active", total_active)
    )


def activity_association(registry: Registry) -> DataFrame:
    """Run Fisher's exact test of phase against activity. An odds ratio above 1 means 0.y.z packages are more active."""
    counts_df = registry.latest.groupBy("ecosystem").agg(
        F.expr("count_if(is_active AND major = 0) AS active_pre"),
        F.expr("count_if(is_active AND major > 0) AS active_post"),
        F.expr("count_if(NOT is_active AND major = 0) AS inactive_pre"),
        F.expr("count_if(NOT is_active AND major > 0) AS inactive_post"),
    )
    return fisher_exact(
        counts_df, "active_pre", "active_post", "inactive_pre", "inactive_post"
    )


def inactivity_survival(
    registry: Registry, observed_by: Literal["lowest", "highest"] = "lowest"
) -> DataFrame:
    """Estimate survival curves for the time until packages stop releasing, per ecosystem and current phase.

    The event is observed if a package's `observed_by` version predates the last activity window. The duration
    runs from its lowest version to its highest version if observed, and to the censor date otherwise.
    """
    study = registry.study
    is_observed = F.col(f"{observed_by}.published_at") < study.active_since
    ended_at = F.when(is_observed, F.col("highest.published_at")).otherwise(
        study.censor
    )
    lifetimes_df = registry.packages.select(
        "ecosystem",
        phase(is_pre("highest.major")).alias("phase"),
        elapsed_us("lowest.published_at", ended_at).alias("duration_us"),
        is_observed.alias("observed"),
    )
    return kaplan_meier(lifetimes_df, ["ecosystem", "phase"])


def staleness_summary(registry: Registry) -> DataFrame:
    """Summarize the days from each package's highest version to the censor date, per ecosystem."""
    staleness_days = elapsed_days("published_at", registry.study.censor)
    return describe(registry.latest.withColumn("value", staleness_days), ["ecosystem"])
