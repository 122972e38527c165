"""Approximate metrics from mergeable sketches, for when exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripeness.functions.times import elapsed_days, month_end
from ripeness.functions.versions import NUMBERS, is_pre, phase
from ripeness.operators.grouping import fill_missing_months, with_total
from ripeness.operators.ordered import running_max
from ripeness.plans.edges import with_target_phase
from ripeness.plans.keys import TARGET_KEY
from ripeness.plans.registry import Registry

# 2^14 HyperLogLog registers: at most 8 KiB per sketch, 0.8% standard error, and exact at low cardinality.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
GAP_PERCENTILES = (25, 50, 75, 90, 99)


def _distinct_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_dependents(registry: Registry) -> DataFrame:
    """Return each target's all-time exact edge count and approximate distinct dependents, per phase and overall."""
    edges = with_target_phase(
        registry, registry.declared_by(registry.releases_of_any_date, counted=True)
    )
    sketches = edges.groupBy(*TARGET_KEY, "target_phase").agg(
        F.sum("copies").alias("edges"), _distinct_sketch("source").alias("sources")
    )
    return (
        with_total(registry.with_known_targets(sketches), "target_phase")
        .groupBy(*TARGET_KEY, "target_phase")
        .agg(
            F.sum("edges").alias("edges"),
            _merged_estimate("sources").alias("dependents"),
        )
        .select("ecosystem", "target", "target_phase", "edges", "dependents")
    )


def approx_release_gap_quantiles(
    registry: Registry, percentiles: Sequence[int] = GAP_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the days between consecutive releases, grouped by the later release's phase."""
    histories = registry.histories.scan(
        ["published_at", *NUMBERS], previous_at=running_max("published_at").before()
    )
    gap_quantiles = F.percentile_approx(
        elapsed_days("previous_at", "published_at"),
        [pct / 100 for pct in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        histories.rows()
        .filter(registry.has_valid_date("previous_at"))
        .groupBy("ecosystem", phase(is_pre()).alias("phase"))
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("n"),
            gap_quantiles.alias("gap_days"),
        )
        .selectExpr("ecosystem", "phase", "n", "inline(arrays_zip(pct, gap_days))")
        .select("ecosystem", "phase", "pct", "n", "gap_days")
    )


def approx_active_packages(registry: Registry, window_months: int = 12) -> DataFrame:
    """Estimate monthly counts of packages with any release, and with a 0.y.z release, in a trailing window.

    Releases are scanned once to build monthly sketches, which are then merged for each window.
    """
    monthly_sketches = registry.releases.groupBy(
        "ecosystem", month_end("published_at").alias("released_in")
    ).agg(
        F.count("*").alias("releases"),
        _distinct_sketch("package").alias("packages"),
        _distinct_sketch(F.when(is_pre(), F.col("package"))).alias("pre_packages"),
    )
    rolling_counts = (
        monthly_sketches.withColumn(
            "last_month", F.max("released_in").over(Window.partitionBy("ecosystem"))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1))))
        .withColumn("month_end", F.expr("last_day(add_months(released_in, step))"))
        .filter("month_end <= last_month")
        .groupBy("ecosystem", "month_end")
        .agg(
            F.sum("releases").alias("releases"),
            _merged_estimate("packages").alias("active_packages"),
            _merged_estimate("pre_packages").alias("active_pre_packages"),
        )
    )
    return fill_missing_months(
        rolling_counts,
        ["ecosystem"],
        ["releases", "active_packages", "active_pre_packages"],
    )
