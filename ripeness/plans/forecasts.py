"""One-year package forecasts, trained on earlier years and evaluated on a later, held-out year.

Point-in-time features are computed for each package as of January 1 of each year, using only earlier releases
and their dependencies. The model is trained on the years before the test year, so every training label was
known when the test year began.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.functions.times import elapsed_days, utc_year
from ripeness.operators.grouping import explode_literals, union_all
from ripeness.operators.scratch import checkpoint, scratch_table
from ripeness.operators.significance import rank_test
from ripeness.plans.keys import PACKAGE_KEY, SOURCE_TARGET_KEY
from ripeness.plans.registry import Registry

log = logging.getLogger(__name__)

# Versioning practices drift over time, so by default train on only this many recent years.
TRAINING_YEARS = 4

# L2 penalty weight, in training rows: it stabilizes small samples and has little effect on large ones.
_PRIOR_STRENGTH = 5.0

# Aggregates over a package's releases; `days_ago` is positive for releases before the start of the year.
_HISTORY_AGGREGATES = {
    "releases": "count(*)",
    "age_days": "max(days_ago)",
    "idle_days": "min(days_ago)",
    "last_month": "count_if(days_ago <= 30)",
    "last_quarter": "count_if(days_ago <= 91)",
    "last_year": "count_if(days_ago <= 365)",
    "feature_releases": "count_if(patch = 0)",
    "highest_major": "max(major)",
    "highest_minor": "max(minor)",
    "lowest_minor": "min(minor)",
}
_FEATURES = (
    "log1p(releases)",
    "log1p(age_days)",
    "log1p(idle_days)",
    "log1p(last_month)",
    "log1p(last_quarter)",
    "log1p(last_year)",
    "log1p(feature_releases)",
    "sqrt(idle_days)",
    "log1p((age_days - idle_days) / releases)",
    "log1p(idle_days * releases / (age_days - idle_days + 30))",
    "double(releases = 1)",
    "double(highest_major > 0)",
    "log1p(least(highest_minor, 100))",
    "double(lowest_minor = 0)",
    "log1p(coalesce(dependents, 0))",
)


@dataclass(frozen=True)
class ForecastTask:
    """A prediction task, with SQL for the eligibility filter (`asked_of`) and the year-end label (`answer`)."""

    outcome: str
    asked_of: str
    answer: str


CROSSING = ForecastTask(
    "crossed", asked_of="highest_major = 0", answer="stable_releases_ahead > 0"
)
INACTIVITY = ForecastTask(
    "went_quiet", asked_of="released_in_previous_year", answer="releases_ahead = 0"
)


def _explode_years(df: DataFrame, years: range) -> DataFrame:
    """Explode each row into one per `year`, adding `days_ago` from `published_at` to the start of that year."""
    year_start = F.expr("make_timestamp(year, 1, 1, 0, 0, 0, 'UTC')")
    return df.withColumn("year", explode_literals(years)).withColumn(
        "days_ago", elapsed_days("published_at", year_start)
    )


def _get_train_test_years(registry: Registry, training_years: int | None) -> range:
    """Return the training years followed by the test year."""
    test_year = registry.study.last_full_year
    if training_years is None:
        (first_year,) = registry.release_rows.agg(
            F.min(utc_year("published_at"))
        ).first()
        training_years = max(test_year - (first_year or test_year), 1)
    if training_years < 1:
        raise ValueError("a forecast needs at least one year to learn from")
    return range(test_year - training_years, test_year + 1)


def _build_package_years(registry: Registry, years: range) -> DataFrame:
    """Build one row per year and package existing at its start, with history aggregates, dependents and outcomes."""
    releases = _explode_years(
        registry.releases.withColumn("released_in", utc_year("published_at")), years
    )
    histories = (
        releases.filter("released_in <= year")
        .groupBy(*PACKAGE_KEY, "year")
        .agg(
            *(
                F.expr(f"{aggregate} FILTER (WHERE days_ago > 0) AS {name}")
                for name, aggregate in _HISTORY_AGGREGATES.items()
            ),
            F.expr("bool_or(released_in = year - 1) AS released_in_previous_year"),
            F.expr("count_if(released_in = year) AS releases_ahead"),
            F.expr(
                "count_if(released_in = year AND major > 0) AS stable_releases_ahead"
            ),
        )
    )
    edges_by_pair = registry.declared_by(registry.releases).groupBy(SOURCE_TARGET_KEY)
    dependents = (
        _explode_years(
            edges_by_pair.agg(F.min("published_at").alias("published_at")), years
        )
        .filter("days_ago > 0")
        .groupBy(F.col("target").alias("package"), "ecosystem", "year")
        .agg(F.count("*").alias("dependents"))
    )
    return histories.filter("releases > 0").join(
        dependents, [*PACKAGE_KEY, "year"], "left"
    )


def _build_labeled_examples(
    registry: Registry, task: ForecastTask, package_years: DataFrame
) -> DataFrame:
    """Build `features` and `label` for each package and year eligible for the task."""
    features = ", ".join(
        [
            *_FEATURES,
            *(
                f"double(ecosystem = '{name}')"
                for name in registry.study.ecosystems[1:]
            ),
        ]
    )
    return package_years.filter(task.asked_of).selectExpr(
        *PACKAGE_KEY,
        "year",
        f"array({features}) AS features",
        f"double({task.answer}) AS label",
    )


def forecast(
    registry: Registry,
    task: ForecastTask,
    training_years: int | None = TRAINING_YEARS,
    package_years: DataFrame | None = None,
) -> DataFrame:
    """Return each package's actual outcome and predicted `probability` for the study's last full year.

    Fits a logistic regression on the preceding `training_years`, or on all earlier years if None. Features always
    cover a package's full history. If either class is missing from the training data, no model is fitted: a warning
    is logged and every package gets the smoothed base rate of the training years. Pass a precomputed `package_years`
    to reuse it across forecasts over the same years.
    """
    test_year = registry.study.last_full_year
    if package_years is None:
        package_years = _build_package_years(
            registry, _get_train_test_years(registry, training_years)
        )
    examples = checkpoint(_build_labeled_examples(registry, task, package_years))
    positives, negatives = (
        examples.filter(F.col("year") < test_year)
        .selectExpr("count_if(label = 1)", "count_if(label = 0)")
        .first()
    )
    features_df = examples.withColumn("features", array_to_vector(F.col("features")))
    test_df = features_df.filter(F.col("year") == test_year)
    if not (positives and negatives):
        log.warning(
            "%s: no model can be fitted to %d examples with and %d without it",
            task.outcome,
            positives,
            negatives,
        )
        predictions = test_df.withColumn(
            "probability", F.lit((positives + 1) / (positives + negatives + 2))
        )
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_STRENGTH / (positives + negatives), tol=1e-4
        )
        model = estimator.fit(features_df.filter(F.col("year") < test_year))
        predictions = model.transform(test_df).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return predictions.selectExpr(
        "ecosystem", "package", f"label = 1 AS {task.outcome}", "probability"
    )


def evaluate_forecast(predictions: DataFrame, task: ForecastTask) -> DataFrame:
    """Return one row of metrics for a `forecast`, including class counts, exact ROC AUC and Brier score."""
    scores = predictions.selectExpr(
        f"'{task.outcome}' AS outcome",
        f"{task.outcome} AS happened",
        "probability AS value",
    )
    rank_stats = rank_test(scores, ["outcome"], F.col("happened"))
    calibration = scores.groupBy("outcome").agg(
        F.expr("avg(value) AS mean_probability"),
        F.expr("avg(pow(value - double(happened), 2)) AS brier_score"),
    )
    return rank_stats.selectExpr(
        "outcome", "n_a AS positives", "n_b AS negatives", "(delta + 1) / 2 AS roc_area"
    ).join(calibration, "outcome")


def forecast_and_evaluate(
    registry: Registry, task: ForecastTask, training_years: int | None = TRAINING_YEARS
) -> DataFrame:
    """Run `forecast` and log its test-year metrics if INFO logging is enabled."""
    predictions = forecast(registry, task, training_years)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "quality on the held-out year: %s",
            evaluate_forecast(predictions, task).first(),
        )
    return predictions


def predict_crossing(
    registry: Registry, training_years: int | None = TRAINING_YEARS
) -> DataFrame:
    """Predict which packages still below 1.0.0 will reach it within the year."""
    return forecast_and_evaluate(registry, CROSSING, training_years)


def predict_inactivity(
    registry: Registry, training_years: int | None = TRAINING_YEARS
) -> DataFrame:
    """Predict which packages with a release in the previous year will have none in the test year."""
    return forecast_and_evaluate(registry, INACTIVITY, training_years)


def forecast_scores(
    registry: Registry, training_years: int | None = TRAINING_YEARS
) -> DataFrame:
    """Evaluate both forecasts on the test year."""
    package_years = scratch_table(
        _build_package_years(registry, _get_train_test_years(registry, training_years))
    )
    tasks = (CROSSING, INACTIVITY)
    return union_all(
        evaluate_forecast(forecast(registry, task, training_years, package_years), task)
        for task in tasks
    )
