"""Weibull accelerated failure time (AFT) regression using Newton's method.

Each iteration is one aggregation that returns the gradient and Hessian, so a fit takes about eight passes
over the data. The Hessian also reveals when no unique maximum exists, which a first-order solver such as
Spark ML's `AFTSurvivalRegression` cannot report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

MAX_ITERATIONS = 100

_STEP_TOLERANCE = 1e-7
_MAX_CONDITION_NUMBER = 1e11


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the iteration limit."""


@dataclass(frozen=True)
class WeibullFit:
    """log(duration) = intercept + coefficients . features + sigma * standard minimum extreme-value error."""

    intercept: float
    coefficients: dict[str, float]
    sigma: float


@dataclass(frozen=True)
class _Likelihood:
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_weibull(
    subjects_df: DataFrame, features: Sequence[str], max_passes: int = MAX_ITERATIONS
) -> WeibullFit | None:
    """Fit a Weibull AFT model, or return None if the likelihood has no unique maximum.

    `subjects_df` should be materialized, with a positive `duration` and the event indicator `observed`.
    The parameters are the intercept and coefficients divided by sigma, followed by 1 / sigma. The log-likelihood
    is concave in these, so halving any step that does not improve it guarantees convergence. If no unique
    finite maximum exists, the Hessian becomes singular. Exceeding `max_passes` raises `ConvergenceError`.
    """
    (mean_duration,) = subjects_df.selectExpr(
        "try_divide(sum(duration), count_if(observed))"
    ).first()
    if mean_duration is None:
        return None
    design_terms = [
        "-1D",
        *(f"-double(`{feature}`)" for feature in features),
        "ln(duration)",
    ]
    params = np.array([np.log(mean_duration), *np.zeros(len(features)), 1.0])
    step = np.zeros_like(params)
    best_log_likelihood = -np.inf

    for _ in range(max_passes):
        trial_params = params + step
        likelihood = (
            _compute_likelihood(subjects_df, design_terms, trial_params)
            if trial_params[-1] > 0
            else None
        )
        if (
            likelihood is None
            or not likelihood.value
            >= best_log_likelihood - 1e-12 * abs(best_log_likelihood)
        ):
            step /= 2
            continue
        if np.linalg.cond(likelihood.information) > _MAX_CONDITION_NUMBER:
            return None
        params = trial_params
        best_log_likelihood = likelihood.value
        step = np.linalg.solve(likelihood.information, likelihood.gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            *scaled_coefficients, inverse_sigma = (params + step).tolist()
            intercept, *coefficients = (
                value / inverse_sigma for value in scaled_coefficients
            )
            return WeibullFit(
                intercept, dict(zip(features, coefficients)), 1 / inverse_sigma
            )
    raise ConvergenceError(
        f"the Weibull fit has not converged in {max_passes} passes; allow more"
    )


def _compute_likelihood(
    subjects_df: DataFrame, design_terms: Sequence[str], params: np.ndarray
) -> _Likelihood:
    residual_sql = " + ".join(
        f"({weight!r}D) * ({term})"
        for weight, term in zip(params.tolist(), design_terms)
    )
    information_sql = ", ".join(
        f"sum(hazard * ({a}) * ({b}))" for a in design_terms for b in design_terms
    )
    gradient_sql = ", ".join(
        f"sum((event - hazard) * ({term}))" for term in design_terms
    )
    event_count, value, gradient, information = (
        subjects_df.selectExpr(
            "*",
            "double(observed) AS event",
            f"{residual_sql} AS error",
            "exp(error) AS hazard",
        )
        .selectExpr(
            "sum(event)",
            "sum(event * error - hazard)",
            f"array({gradient_sql})",
            f"array({information_sql})",
        )
        .first()
    )
    inverse_sigma = params[-1]
    gradient = np.array(gradient)
    information = np.array(information).reshape(len(design_terms), len(design_terms))
    gradient[-1] += event_count / inverse_sigma
    information[-1, -1] += event_count / inverse_sigma**2
    return _Likelihood(
        value + event_count * np.log(inverse_sigma), gradient, information
    )
