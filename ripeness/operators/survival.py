"""Kaplan-Meier survival curves for right-censored durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.times import MONTH_US
from ripeness.operators.grouping import explode_literals
from ripeness.operators.ordered import OrderedGroups, running_sum


def kaplan_meier(subjects_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate a survival curve per group from `duration_us` and the event indicator `observed`.

    Returns one row per distinct duration, which may be zero or negative. Subjects censored at a given
    duration still count as at risk at that duration.
    """
    counts_df = subjects_df.groupBy(*keys, "duration_us").agg(
        F.expr("count_if(observed) AS events"),
        F.expr("count_if(NOT observed) AS censored"),
    )
    cumulative_exits = running_sum(F.expr("events + censored"))
    at_risk_sql = "(subjects - coalesce(left_earlier, 0))"
    groups = (
        OrderedGroups.of(counts_df, keys)
        .scan(
            ["duration_us"],
            subjects=cumulative_exits.overall(),
            left_earlier=cumulative_exits.before(),
        )
        .scan(
            ["duration_us"],
            log_survival=running_sum(F.expr(f"log1p(-events / {at_risk_sql})")),
        )
    )
    return groups.rows().selectExpr(
        *keys,
        "duration_us",
        f"duration_us / {MONTH_US} AS months",
        f"{at_risk_sql} AS at_risk",
        "events",
        "censored",
        f"if(events = {at_risk_sql}, 0D, exp(log_survival)) AS survival",
    )


def survival_at(
    curves_df: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Evaluate survival curves at whole months. Curves are non-increasing, so take the minimum up to each month."""
    return (
        curves_df.withColumn("months", explode_literals(months))
        .groupBy(*keys, "months")
        .agg(
            F.expr(
                f"min(if(duration_us <= months * {MONTH_US}, survival, 1D)) AS survival"
            )
        )
    )
