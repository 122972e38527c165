"""Tests that compare the distributed statistics with worked examples and brute-force results."""

from __future__ import annotations

import math
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripeness.functions.numeric import normal_tail
from ripeness.functions.times import MONTH_US
from ripeness.operators.distributions import box_summary, describe, letter_values
from ripeness.operators.significance import effect_label, fisher_exact, rank_test
from ripeness.operators.survival import kaplan_meier, survival_at
from tests.support import make_df, to_sorted_tuples


def _make_sample_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, rows, "name string, value double")


def _run_rank_test(spark, a, b):
    sample = _make_sample_df(spark, a=a, b=b).withColumn("test", F.lit(1))
    return rank_test(sample, ["test"], F.col("name") == "a").first()


def test_describe_interpolates_quartiles_and_skips_nulls(spark):
    four_value_stats, one_value_stats = to_sorted_tuples(
        describe(
            _make_sample_df(spark, four=[1, 2, None, 4, 10], one=[7], none=[None]),
            ["name"],
        )
    )
    assert four_value_stats == pytest.approx(
        ("four", 4, 4.25, 4.031129, 1, 1.75, 3, 5.5, 10)
    )
    assert one_value_stats == ("one", 1, 7, None, 7, 7, 7, 7, 7)


def test_letter_values_of_sliced_sample_match_numpy(strained_spark):
    rng = Random(1)
    values = [float(int(rng.gauss(0, 40))) for _ in range(700)]
    expected = [
        np.quantile(values, [0.5 ** (depth + 1), 1 - 0.5 ** (depth + 1)])
        for depth in range(1, 9)
    ]
    rows = to_sorted_tuples(
        letter_values(_make_sample_df(strained_spark, all=values), ["name"], 8),
        "depth",
        "low_value",
        "high_value",
    )
    np.testing.assert_allclose([row[1:] for row in rows], expected)


def test_whiskers_include_value_on_tukey_fence(spark):
    summary = box_summary(
        _make_sample_df(spark, all=[-20, 2, 2, 3, 3, 4, 4, 7, 7.5]), ["name"]
    )
    assert to_sorted_tuples(
        summary, "q1", "q3", "whisker_low", "whisker_high", "outliers"
    ) == [(2, 4, 2, 7, 2)]


def test_rank_test_corrects_for_ties_and_continuity(spark):
    result = _run_rank_test(spark, [1, 2, 2, 3, 5], [2, 3, 4, 6, 6, 7])
    assert (result.n_a, result.n_b, result.u, result.effect) == (5, 6, 5.5, "large")
    assert result.delta == pytest.approx(-19 / 30)
    assert (result.p_value, result.p_two_sided) == pytest.approx(
        (0.047852, 0.095705), abs=1e-6
    )


def test_cliffs_delta_of_sliced_sample_matches_brute_force(strained_spark):
    rng = Random(2)
    a, b = ([rng.randrange(60) + shift for _ in range(150)] for shift in (9, 0))
    expected_delta = sum((x > y) - (x < y) for x in a for y in b) / 150**2
    assert _run_rank_test(strained_spark, a, b).delta == pytest.approx(expected_delta)


def test_rank_test_returns_nulls_for_degenerate_samples(spark):
    assert tuple(_run_rank_test(spark, [1, 2], [None]))[1:] == (
        2,
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert tuple(_run_rank_test(spark, [3, 3], [3]))[1:] == (
        2,
        1,
        1.0,
        0.0,
        "negligible",
        None,
        None,
    )


def test_effect_size_lower_bounds_are_inclusive(spark):
    labels = {0.146: "negligible", 0.147: "small", 0.33: "medium", -0.474: "large"}
    assert (
        dict(
            to_sorted_tuples(
                _make_sample_df(spark, all=labels).select(
                    "value", effect_label("value")
                )
            )
        )
        == labels
    )


def test_normal_tail_is_accurate_up_to_extreme_z_scores(spark):
    z_scores = [0, 1e-9, 0.5, 1.99, 2, 2.01, 5, 12, 37]
    for z, tail in to_sorted_tuples(
        _make_sample_df(spark, all=z_scores).select("value", normal_tail("value"))
    ):
        assert math.isclose(tail, math.erfc(z / math.sqrt(2)) / 2, rel_tol=1e-12)


def _fisher_exact_p_value(a, b, c, d) -> float:
    weights = [
        math.comb(a + b, x) * math.comb(c + d, a + c - x) for x in range(a + c + 1)
    ]
    p = float(
        Fraction(
            sum(weight for weight in weights if weight <= weights[a]), sum(weights)
        )
    )
    return p if p >= 1e-300 else 0.0


def test_fisher_exact_matches_rational_arithmetic(spark):
    tables = [(8, 2, 1, 5), (5, 5, 5, 5), (3, 7, 7, 3), (0, 0, 4, 9), (0, 0, 0, 0)]
    tables += [(900, 700, 650, 950), (2000, 1, 2, 2000)]
    results = to_sorted_tuples(
        fisher_exact(
            make_df(spark, tables, "a long, b long, c long, d long"), "a", "b", "c", "d"
        )
    )
    assert len(results) == len(tables)
    for a, b, c, d, odds_ratio, p_value in results:
        assert odds_ratio == (pytest.approx(a * d / (b * c)) if b * c else None)
        assert math.isclose(p_value, _fisher_exact_p_value(a, b, c, d), rel_tol=1e-9)


def test_kaplan_meier_includes_censored_subjects_in_risk_set_and_reaches_zero(spark):
    subjects = [(0, True), (1, True), (2, False), (3, True), (3, False), (5, True)]
    rows = [(1, months * MONTH_US, observed) for months, observed in subjects]
    curve = kaplan_meier(
        make_df(spark, rows, "curve int, duration_us long, observed boolean"), ["curve"]
    )
    np.testing.assert_allclose(
        to_sorted_tuples(curve, "at_risk", "survival"),
        [(1, 0), (3, 4 / 9), (4, 4 / 6), (5, 4 / 6), (6, 5 / 6)],
    )
    survival_by_month = dict(
        to_sorted_tuples(
            survival_at(curve, ["curve"], [-1, 0, 4, 60]), "months", "survival"
        )
    )
    assert survival_by_month == pytest.approx({-1: 1, 0: 5 / 6, 4: 4 / 9, 60: 0})
