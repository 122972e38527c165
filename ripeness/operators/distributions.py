"""Exact summary statistics for grouped samples, computed from their histograms.

Spark's exact `percentile` collects all values of a group in one task. This module counts equal values before
the shuffle, ranks each distinct value with a distributed running sum, and then selects the order statistics
with a regular aggregation.

A sample is a DataFrame with key columns and a numeric `value` column. Null values are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.operators.joins import lookup_join
from ripeness.operators.ordered import OrderedGroups, running_sum

WHISKER_IQR_MULTIPLIER = 1.5


def ecdf(sample: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the empirical CDF, weighted by `weight`, with one row per group and distinct `value`.

    `frequency` is the weighted count of the value, `cumulative` and `cumulative_share` cover all values up to
    and including it, and `n` and `mean` describe the whole group.
    """
    histogram = (
        sample.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.expr(f"sum({weight}) AS frequency"))
    )
    scanned = OrderedGroups.of(histogram, keys).scan(
        ["value"],
        cumulative=running_sum("frequency"),
        n=running_sum("frequency").overall(),
        total=running_sum(F.expr("double(value) * frequency")).overall(),
    )
    return scanned.rows().selectExpr(
        "* EXCEPT (total)", "total / n AS mean", "cumulative / n AS cumulative_share"
    )


def quantile(p: float) -> Column:
    """Return an aggregate over `ecdf` rows for quantile `p`, linearly interpolated at index (n - 1) * p."""
    index = f"(n - 1) * {p!r}D"
    lower = f"min(if(cumulative > floor({index}), double(value), NULL))"
    upper = f"min(if(cumulative > ceil({index}), double(value), NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))")


def _summary_aggregates() -> list[Column]:
    return [
        F.expr("sum(frequency) AS n"),
        F.expr("max(mean) AS mean"),
        F.expr(
            "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), sum(frequency) - 1)) AS stddev"
        ),
        F.expr("double(min(value)) AS minimum"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.expr("double(max(value)) AS maximum"),
    ]


def describe(
    sample: DataFrame, keys: Sequence[str], *extra_aggs: Column, weight: str = "1"
) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, min, max, quartiles and `extra_aggs` over `ecdf`."""
    return (
        ecdf(sample, keys, weight)
        .groupBy(*keys)
        .agg(*_summary_aggregates(), *extra_aggs)
    )


def box_summary(
    sample: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the `describe` statistics plus box plot whisker endpoints and the outlier count."""
    distribution = ecdf(sample, keys)
    summary = distribution.groupBy(*keys).agg(*_summary_aggregates())
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    within_fences = f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    return (
        lookup_join(distribution.select(*keys, "value", "frequency"), summary, keys)
        .groupBy(*summary.columns)
        .agg(
            F.expr(f"double(min(if({within_fences}, value, NULL))) AS whisker_low"),
            F.expr(f"double(max(if({within_fences}, value, NULL))) AS whisker_high"),
            F.expr(f"sum(if({within_fences}, 0, frequency)) AS outliers"),
            *extra_aggs,
        )
    )


def letter_values(sample: DataFrame, keys: Sequence[str], max_depth: int) -> DataFrame:
    """Compute the lower and upper quantiles for tail fractions 1/4, 1/8, 1/16, ... per group and depth."""
    quantile_pairs = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.sum("frequency").alias("n"),
            quantile(0.5 ** (depth + 1)).alias("low_value"),
            quantile(1 - 0.5 ** (depth + 1)).alias("high_value"),
        )
        for depth in range(1, max_depth + 1)
    ]
    grouped = (
        ecdf(sample, keys).groupBy(*keys).agg(F.array(*quantile_pairs).alias("pairs"))
    )
    return grouped.select(*keys, F.inline("pairs"))
