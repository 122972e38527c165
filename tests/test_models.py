"""Tests for forecasting, survival regression, segmentation and spam family detection."""

from __future__ import annotations

from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from ripeness import Dump, Registry, SpamRule, Study, definitions, queries
from ripeness.operators.weibull import ConvergenceError, fit_weibull
from ripeness.plans import forecasts
from ripeness.plans.segments import FEATURE_COLUMNS
from ripeness.plans.spam import spam_families
from tests.support import parse_utc, make_df, run_sql, to_sorted_tuples, write_dump

OUTCOME_SQL = {
    forecasts.CROSSING: (
        "bool_or(major > 0 AND year(month_end) = 2019)",
        "max(major) FILTER (year(month_end) < 2019) = 0",
    ),
    forecasts.INACTIVITY: (
        "NOT bool_or(year(month_end) = 2019)",
        "bool_or(year(month_end) = 2018)",
    ),
}


def _expected_outcomes(task: forecasts.ForecastTask, dump_dir: str) -> list[tuple]:
    outcome_sql, eligibility_sql = OUTCOME_SQL[task]
    releases_sql = definitions.build_statement("dated_releases")
    statement = f"SELECT ecosystem, package, {outcome_sql} FROM ({releases_sql}) GROUP BY 1, 2 HAVING {eligibility_sql}"
    return to_sorted_tuples(run_sql(statement, dump_dir))


@pytest.mark.parametrize(
    ("question", "least_area"),
    [(forecasts.CROSSING, 0.75), (forecasts.INACTIVITY, 0.72)],
)
def test_forecast_meets_minimum_auc_on_holdout_year(
    spark, data_dir, question, least_area
):
    dump_dir = str(data_dir / "sf0.1")
    predictions = forecasts.forecast(
        Registry.from_dump(Dump.from_parquet(spark, dump_dir)), question
    )
    rows = to_sorted_tuples(predictions)
    assert [row[:3] for row in rows] == _expected_outcomes(question, dump_dir)

    positives, negatives = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    auc = np.mean([(np.sign(score - negatives).mean() + 1) / 2 for score in positives])
    assert auc >= least_area
    assert forecasts.evaluate_forecast(
        predictions, question
    ).first().roc_area == pytest.approx(auc)


def test_forecast_has_no_leakage_from_holdout_year(spark, sample_dump):
    dump = Dump.from_parquet(spark, sample_dump)
    releases = Registry.from_dump(dump).releases.withColumnRenamed(
        "ecosystem", "platform"
    )

    def predict_probabilities(versions) -> dict:
        registry = Registry.from_dump(
            Dump.from_frames(versions, dump.dependencies, dump.projects)
        )
        return {
            row[:2]: row[3]
            for row in to_sorted_tuples(
                forecasts.forecast(registry, forecasts.INACTIVITY)
            )
        }

    pre_holdout_releases = releases.where(
        releases["published_at"] < parse_utc("2019-01-01")
    )
    assert predict_probabilities(pre_holdout_releases) == pytest.approx(
        predict_probabilities(releases), abs=1e-6
    )


@pytest.mark.parametrize(
    ("query", "question"),
    [
        (queries.predict_crossing, forecasts.CROSSING),
        (queries.predict_inactivity, forecasts.INACTIVITY),
    ],
)
def test_forecast_scores_every_package_with_limited_training_data(
    strained_spark, awkward_dump, query, question
):
    rows = to_sorted_tuples(query(strained_spark, awkward_dump))
    assert [row[:3] for row in rows] == _expected_outcomes(question, awkward_dump)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_forecast_metrics_match_hand_computed_values(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.6), (False, 0.0)]
    metrics = forecasts.evaluate_forecast(
        make_df(spark, rows, "crossed boolean, probability double"), forecasts.CROSSING
    )
    # Of the six positive-negative pairs, the positive scores higher in four and ties in one.
    expected = {
        "positives": 2,
        "negatives": 3,
        "roc_area": 4.5 / 6,
        "mean_probability": 0.5,
        "brier_score": 0.87 / 5,
    }
    assert metrics.first().asDict() == pytest.approx({"outcome": "crossed", **expected})


def test_forecast_respects_training_years_and_logs_missing_class(
    spark, tmp_path, caplog
):
    history = {
        "old": {"0.1.0": 2011, "1.0.0": 2012},
        "a": {"0.1.0": 2017, "0.2.0": 2018, "1.0.0": 2019},
        "b": {"0.1.0": 2018},
    }
    versions = [
        ("NPM", name, version, parse_utc(f"{year}-06-01"))
        for name, releases in history.items()
        for version, year in releases.items()
    ]
    registry = Registry.from_dump(
        Dump.from_parquet(spark, write_dump(tmp_path, dump_versions=versions))
    )

    # The only training example since 2015 is "a" in 2018, negative for both outcomes, so both rates are smoothed to 1/3.
    scores = to_sorted_tuples(forecasts.forecast_scores(registry))
    assert scores == [
        pytest.approx((outcome, 1, 1, 0.5, 1 / 3, 5 / 18))
        for outcome in ("crossed", "went_quiet")
    ]
    assert caplog.text.count("no model can be fitted") == 2

    # "old" in 2012 has the same features as "a" in 2018 but reached 1.0.0, so a model trained on both predicts 0.5.
    for years in (7, None):
        probabilities = to_sorted_tuples(
            forecasts.forecast(registry, forecasts.CROSSING, training_years=years),
            "probability",
        )
        assert (
            probabilities == [pytest.approx((0.5,))] * 2
            and caplog.text.count("no model can be fitted") == 2
        )


def test_regression_raises_when_not_converged_within_max_passes(spark):
    rows = [
        (1.0, True, 0.0),
        (3.0, True, 0.0),
        (2.0, True, 1.0),
        (9.0, True, 1.0),
        (4.0, False, 1.0),
    ]
    subjects = make_df(
        spark, rows, "duration double, observed boolean, x double"
    ).coalesce(1)
    with pytest.raises(ConvergenceError):
        fit_weibull(subjects, ["x"], max_passes=2)


def test_regression_maximises_weibull_likelihood(spark, sample_dump):
    subjects = run_sql(
        f"""SELECT (epoch(coalesce(first_post_at, TIMESTAMPTZ '2020-01-12 00:00:00+00'))
                    - epoch(first_pre_at)) / 2592e3 AS t,
                   post_releases > 0 AS observed, 1 AS intercept, ecosystem = 'NPM' AS NPM,
                   ecosystem = 'Packagist' AS Packagist, ecosystem = 'Rubygems' AS Rubygems,
                   (epoch(first_pre_at) - epoch(TIMESTAMP '2015-01-01')) / 31536e3 AS start_years
            FROM ({definitions.build_statement("package_summary")}) WHERE t > 0""",
        sample_dump,
    ).to_pandas()
    rows = queries.time_to_stable_regression(spark, sample_dump).collect()
    design_matrix = subjects[[row.term for row in rows]].to_numpy(float)

    def log_likelihood(params: np.ndarray) -> float:
        residuals = (np.log(subjects.t) - design_matrix @ params[:-1]) / params[-1]
        return np.sum(
            subjects.observed * (residuals - np.log(params[-1])) - np.exp(residuals)
        )

    fitted_params = np.array([*np.log([row.factor for row in rows]), rows[0].sigma])
    assert {(row.packages, row.events) for row in rows} == {
        (len(subjects), subjects.observed.sum())
    }
    perturbations = np.vstack([np.eye(6), -np.eye(6)]) * 1e-5
    assert all(
        log_likelihood(fitted_params + delta) < log_likelihood(fitted_params)
        for delta in perturbations
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [(1.0, True, 0.0), (3.0, True, 0.0), (2.0, False, 1.0)],
            id="a group without events",
        ),
        pytest.param(
            [(1.0, True, 1.0), (3.0, True, 1.0), (2.0, False, 1.0)],
            id="a constant feature",
        ),
        pytest.param(
            [(2.0, True, 0.0), (5.0, True, 1.0), (1.0, False, 1.0)], id="a perfect fit"
        ),
    ],
)
def test_regression_returns_none_without_unique_maximum(spark, rows):
    subjects = make_df(
        spark, rows, "duration double, observed boolean, x double"
    ).coalesce(1)
    assert fit_weibull(subjects, ["x"]) is None


def test_regression_is_null_if_an_ecosystem_has_no_crossing(spark, awkward_dump):
    assert (
        to_sorted_tuples(
            queries.time_to_stable_regression(spark, awkward_dump), "factor", "sigma"
        )
        == [(None, None)] * 5
    )


def _standardised_features(dump_dir: str) -> tuple[list[tuple], np.ndarray]:
    rows = to_sorted_tuples(
        run_sql(
            f"""SELECT ecosystem, package, phase, {", ".join(f"max({name})" for name in FEATURE_COLUMNS)}
                FROM ({definitions.build_statement("curate_repositories")})
                JOIN ({definitions.build_statement("package_summary")}) USING (ecosystem, package) GROUP BY ALL""",
            dump_dir,
        )
    )
    points = np.log1p(np.maximum([row[3:] for row in rows], 0))
    return [row[:3] for row in rows], (points - points.mean(axis=0)) / points.std(
        axis=0, ddof=1
    )


def _reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(200):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == segment].mean(axis=0)
                for segment in range(5)
            ]
        )
    return squared_distances.min(axis=1).sum()


def _run_and_verify_segmentation(
    spark, dump_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify the segmentation output and return the points, their segments and their distances to every centroid."""
    keys, points = _standardised_features(dump_dir)
    rows = to_sorted_tuples(queries.repository_segments(spark, dump_dir))
    segments = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row[:3] for row in rows] == keys
    np.testing.assert_allclose(
        [row[4] for row in rows], distances[np.arange(len(rows)), segments], atol=1e-9
    )
    return points, segments, distances


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, sample_dump):
    points, segments, distances = _run_and_verify_segmentation(spark, sample_dump)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    cost = np.sum(distances[np.arange(len(points)), segments] ** 2)
    assert cost <= 1.05 * min(
        _reference_kmeans_cost(points, seed) for seed in range(10)
    )


def test_segmentation_handles_duplicate_records_and_negative_counts(
    spark, awkward_dump
):
    _, segments, _ = _run_and_verify_segmentation(spark, awkward_dump)
    assert set(segments) == set(range(5))


@pytest.mark.parametrize("stars", [[1], [1, 1, 500]])
def test_segmentation_assigns_one_segment_per_distinct_point_when_fewer_than_k(
    spark, tmp_path, stars
):
    dump_dir = write_dump(
        tmp_path,
        dump_versions=[
            ("NPM", f"p{i}", "1.0.0", parse_utc("2019-01-01"))
            for i in range(len(stars))
        ],
        dump_projects=[
            (
                "NPM",
                f"p{i}",
                "GitHub",
                "https://forge.example/a",
                parse_utc("2018-01-01"),
                1,
                1,
                star_count,
                *[1] * 5,
            )
            for i, star_count in enumerate(stars)
        ],
    )
    segments, distances = zip(
        *to_sorted_tuples(
            queries.repository_segments(spark, dump_dir), "segment", "distance"
        )
    )
    assert (len(set(segments)), distances) == (len(set(stars)), (0.0,) * len(stars))


@pytest.mark.parametrize(
    "query",
    [
        queries.repository_segments,
        queries.forecast_scores,
        queries.spam_family_discovery,
    ],
)
def test_empty_dump_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_dump(tmp_path)).collect() == []


def test_synthetic_spam_families_are_detected_and_usable_as_rules(spark, tmp_path):
    # The package names are synthetic.
    rng = Random(8)
    versions = [("NPM", None, "1.0.0", None), ("NPM", "undated-utils", None, None)]
    dependencies = []
    for i in range(40):
        word = "".join(rng.choices("abcdefgh", k=8))
        organic_name = f"{word}-utils"
        spam_published_at = parse_utc("2018-05-05") + timedelta(seconds=i)
        for minor in range(rng.randrange(1, 4)):
            versions.append(
                (
                    "NPM",
                    organic_name,
                    f"0.{minor}.0",
                    parse_utc("2014-01-01") + timedelta(days=45 * i + minor),
                )
            )
        dependencies.append(
            (
                "NPM",
                organic_name,
                "0.0.0",
                rng.choice(versions)[1],
                "runtime",
                "*",
                "NPM",
            )
        )
        for name in (f"freebie-{word}", f"promo.{i}x", f"cool-{word}"):
            versions += [("NPM", name, "1.0.0", spam_published_at)] * 2
            dependencies.append(
                ("NPM", name, "1.0.0", "tracker", "runtime", "*", "NPM")
            )
    dump = Dump.from_parquet(
        spark,
        write_dump(tmp_path, dump_versions=versions, dump_dependencies=dependencies),
    )

    assert to_sorted_tuples(
        spam_families(dump), "verdict", "kind", "family", "packages"
    ) == [
        ("known_spam", "prefix", "cool-", 40),
        ("organic", "suffix", "-utils", 41),
        ("suspect", "prefix", "freebie-", 40),
        ("suspect", "prefix", "promo.", 40),
        ("suspect", "whole_name_pattern", r"promo\.\d+x", 40),
    ]
    rule = SpamRule(
        "NPM", prefixes=("cool-", "freebie-"), whole_name_patterns=(r"promo\.\d+x",)
    )
    assert Registry.from_dump(dump, Study(spam=(rule,))).latest.count() == 40


def test_spam_batches_are_detected_by_shared_token_without_false_positives(
    strained_spark, tmp_path
):
    # Maps each synthetic package name pattern to (publish interval in minutes, dependency targets by package index).
    batch_specs = {
        "{}-Plugin": (120, lambda i: [i, i + 1, i + 2]),
        "bare{}": (1, lambda i: []),
        "cool-{}": (1, lambda i: [0]),
        "mixed.{}": (1, lambda i: [i]),
        "slow-{}": (121, lambda i: [0]),
        "again-{}": (1, lambda i: [0]),
    }
    versions = [
        ("NPM", None, "1.0.0", parse_utc("2018-05-05")),
        ("NPM", "bare99", "1.0.0", None),
    ]
    dependencies = []
    for (pattern, (interval_minutes, get_targets)), i in product(
        batch_specs.items(), range(20)
    ):
        name = pattern.format(i)
        versions += [
            (
                "NPM",
                name,
                "1.0.0",
                parse_utc("2018-05-05") + timedelta(minutes=interval_minutes * i),
            )
        ] * 2
        dependencies += [
            ("NPM", name, "1.0.0", f"t{target}", "runtime", "*", "NPM")
            for target in get_targets(i)
        ] * 2
    existing_versions = [
        ("NPM", name, "0.1.0", parse_utc("2015-01-01") + timedelta(days=i))
        for i in range(20)
        for name in (f"again-{i}", f"plugin-{i}")
    ]
    dump_dir = write_dump(
        tmp_path,
        dump_versions=existing_versions,
        backfill_versions=versions,
        backfill_dependencies=dependencies,
    )

    batches = queries.backfill_spam_batches(strained_spark, dump_dir)

    assert to_sorted_tuples(
        batches, "word", "packages", "example", "similarity", "verdict"
    ) == [
        ("bare", 20, "bare0", 1.0, "suspect"),
        ("cool", 20, "cool-0", 1.0, "known_spam"),
        ("mixed", 20, "mixed.0", 0.0, "unrelated"),
        ("plugin", 20, "0-Plugin", 0.5, "suspect"),
    ]
