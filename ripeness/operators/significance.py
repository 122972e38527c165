"""Two-sample tests and effect sizes, computed for many groups at once without cross-joining the samples."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripeness.functions.numeric import flush_to_zero, normal_tail
from ripeness.operators.grouping import explode_literals, union_all
from ripeness.operators.ordered import OrderedGroups, running_sum

# Conventional magnitude labels for Cliff's delta, each with its exclusive upper bound (Romano et al., 2006).
EFFECT_SIZES = (
    ("negligible", 0.147),
    ("small", 0.33),
    ("medium", 0.474),
    ("large", float("inf")),
)

_TIE_TOLERANCE = 1e-7

# By Hoeffding's bound, contingency tables more than 20 * sqrt(smallest margin) from the expected table have
# a total probability below 2 * exp(-800), which underflows to zero in double precision.
_FISHER_TAIL_CUTOFF = 20


def effect_label(
    delta: Column | str, thresholds: Sequence[tuple[str, float]] = EFFECT_SIZES
) -> Column:
    """Return the first label whose threshold exceeds the absolute value of Cliff's delta."""
    return F.coalesce(
        *(F.when(F.abs(delta) < threshold, label) for label, threshold in thresholds)
    )


def rank_test(
    df: DataFrame,
    keys: Sequence[str],
    is_sample_a: Column,
    thresholds: Sequence[tuple[str, float]] = EFFECT_SIZES,
) -> DataFrame:
    """Run a Mann-Whitney U test on `value` per group, comparing rows matching `is_sample_a` with the rest (sample B).

    Returns the sample sizes `n_a` and `n_b`, the smaller statistic `u`, Cliff's signed `delta` with its
    `effect` label, and the one-sided `p_value` and `p_two_sided` from the normal approximation, corrected for
    ties and continuity. Null values are excluded from both samples, but their group is still returned. Only
    the sizes are populated if a sample is empty, and the p-values are null if all values are tied.
    """
    has_value = F.isnotnull("value")
    counts_df = df.groupBy(*keys, "value").agg(
        F.count_if(has_value & is_sample_a).alias("a"),
        F.count_if(has_value & ~is_sample_a).alias("b"),
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, keys)
        .scan(["value"], b_so_far=running_sum("b"))
        .rows()
    )
    totals_df = cumulative_df.groupBy(*keys).agg(
        F.expr("sum(a) AS n_a"),
        F.expr("sum(b) AS n_b"),
        F.expr("sum(a * (b_so_far - b / 2)) AS a_wins"),
        F.expr("sum(pow(a + b, 3) - (a + b)) AS ties"),
        F.expr("count(value) AS distinct_values"),
    )
    stats_df = totals_df.selectExpr(
        "*",
        "nullif(double(n_a) * n_b, 0D) AS pairs",
        "double(n_a + n_b) AS n",
        "pairs / 2 - abs(a_wins - pairs / 2) AS u",
        "(2 * a_wins - pairs) / pairs AS delta",
        "if(distinct_values > 1, sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))), NULL) AS deviation",
        "abs(try_divide(abs(a_wins - pairs / 2) - 0.5D, deviation)) AS z",
    ).withColumn("tail", normal_tail("z"))
    p_value = flush_to_zero(F.col("tail"))
    return stats_df.select(
        *keys,
        "n_a",
        "n_b",
        "u",
        "delta",
        effect_label("delta", thresholds).alias("effect"),
        p_value.alias("p_value"),
        (p_value * 2).alias("p_two_sided"),
    )


def pairwise_rank_tests(
    df: DataFrame, metrics: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Run `rank_test` per `metric` for each pair from a small label set, output as `<label_col>_a` and `<label_col>_b`.

    Every listed metric gets a row for every pair, even without data.
    """
    col_a, col_b = f"{label_col}_a", f"{label_col}_b"
    label_pairs = F.lit([list(pair) for pair in combinations(labels, 2)]).cast(
        "array<array<string>>"
    )
    placeholders_df = df.sparkSession.range(1).select(
        explode_literals(metrics).alias("metric")
    )
    paired_df = (
        union_all([df, placeholders_df])
        .withColumn("pair", F.explode(label_pairs))
        .selectExpr("*", f"pair[0] AS {col_a}", f"pair[1] AS {col_b}")
        .filter(f"{label_col} IN ({col_a}, {col_b}) OR {label_col} IS NULL")
    )
    return rank_test(
        paired_df, ["metric", col_a, col_b], F.col(label_col) == F.col(col_a)
    )


def fisher_exact(
    contingency_df: DataFrame, a: str, b: str, c: str, d: str
) -> DataFrame:
    """Add `odds_ratio` and the two-sided Fisher's exact `p_value` to distinct rows of counts [[a, b], [c, d]].

    Contingency tables with the same margins are enumerated by their first cell, `x`. Each table's weight is
    derived from the previous one by a simple ratio, which avoids catastrophic cancellation of large
    log-factorials. The number of enumerated tables grows only with the square root of the counts.
    """
    keys = contingency_df.columns
    margins_df = contingency_df.selectExpr(
        "*",
        f"{a} + {b} AS first_row",
        f"{a} + {c} AS first_column",
        f"{d} - {a} AS diagonal_gap",
        f"bigint(double(first_row) * first_column / greatest({a} + {b} + {c} + {d}, 1)) AS expected",
        f"ceil({_FISHER_TAIL_CUTOFF} * sqrt(least(first_row, first_column))) + 1 AS reach",
        "greatest(0, -diagonal_gap, expected - reach) AS lowest",
        "least(first_row, first_column, expected + reach) AS highest",
    )
    table_window = Window.partitionBy(*keys)
    log_ratio = F.expr(
        "if(x = lowest, 0D, ln((first_row - x + 1) / x * (first_column - x + 1) / (diagonal_gap + x)))"
    )
    weighted_df = (
        margins_df.withColumn("x", F.explode(F.sequence("lowest", "highest")))
        .withColumn("log_weight", F.sum(log_ratio).over(table_window.orderBy("x")))
        .withColumns(
            {
                "weight": F.exp(
                    F.col("log_weight") - F.max("log_weight").over(table_window)
                ),
                "observed": F.expr(f"max(if(x = {a}, log_weight, NULL))").over(
                    table_window
                ),
            }
        )
    )
    p_value = F.expr(
        f"sum(if(log_weight <= observed + log1p({_TIE_TOLERANCE}), weight, 0)) / sum(weight)"
    )
    return weighted_df.groupBy(*keys).agg(
        F.expr(f"try_divide(double({a}) * {d}, double({b}) * {c}) AS odds_ratio"),
        flush_to_zero(p_value).alias("p_value"),
    )
