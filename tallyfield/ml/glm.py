"""Log-linear count regression with an offset: negative binomial, or Poisson when the dispersion is 0.

MLlib has no negative binomial family. Each Newton step here is one distributed aggregation of the gradient and
Hessian (McCullagh and Nelder, 1989), whose size depends only on the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double
from tallyfield.functions.numbers import standardized_weighted_sum
from tallyfield.operators.distribution import aggregate_duplicate_rows
from tallyfield.operators.matrices import (
    aggregate_blocks,
    to_matrix_row,
    compute_moments,
)
from tallyfield.session import materialize

MAX_ITERATIONS = 100
TOLERANCE = 1e-9
SINGULARITY_THRESHOLD = 1e-13
NO_EVENTS_INTERCEPT = -50


@dataclass(frozen=True)
class CountRegression:
    """A fitted count regression. Coefficients and their standard errors refer to the standardised features."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    standard_errors: list[float]
    intercept: float
    offset: str
    dispersion: float
    converged: bool

    def prediction(self) -> Column:
        """Return a column with the expected count, resolving features and offset by name."""
        linear_terms = standardized_weighted_sum(
            self.features, self.means, self.scales, self.coefficients
        )
        return F.expr(f"exp({self.offset} + {double(self.intercept)} + {linear_terms})")


def fit_count_regression(
    df: DataFrame, features: Sequence[str], label: str, offset: str, dispersion: float
) -> CountRegression:
    """Fit by unregularised maximum likelihood, assuming a variance of mean + ``dispersion`` * mean^2.

    Constant features get a coefficient of 0, and collinear features share their effect.
    """
    # For rows with identical features, the likelihood depends only on their row count and mean label.
    offset_df = df.selectExpr("*", f"{offset} AS _offset")
    grouped_df = materialize(
        aggregate_duplicate_rows(
            offset_df, ["_offset", *features], sums={"events": label}
        )
    )
    value_exprs = ["events / n_rows", "exp(_offset)", *features]
    moments = compute_moments(grouped_df, value_exprs, weight="n_rows")
    mean_count, mean_exposure = moments.mean[:2]
    means = moments.mean[2:]
    scales = moments.scale[2:]
    has_variance = moments.varies[2:]

    initial_beta = np.zeros(1 + len(features))
    initial_beta[0] = (
        np.log(mean_count / mean_exposure) if mean_count > 0 else NO_EVENTS_INTERCEPT
    )
    matrix_df = grouped_df.select(to_matrix_row(["n_rows", *value_exprs]).alias("row"))
    beta, hessian, converged = _solve_newton(
        matrix_df,
        partial(
            _likelihood_and_derivatives, means=means, scales=scales, alpha=dispersion
        ),
        initial_beta,
    )
    standard_errors = np.sqrt(
        np.abs(np.diag(np.linalg.pinv(hessian, SINGULARITY_THRESHOLD, hermitian=True)))
    )
    return CountRegression(
        features=list(features),
        means=means.tolist(),
        scales=scales.tolist(),
        coefficients=np.where(has_variance, beta[1:], 0).tolist(),
        standard_errors=np.where(has_variance, standard_errors[1:], 0).tolist(),
        intercept=float(beta[0]),
        offset=offset,
        dispersion=dispersion,
        converged=converged,
    )


def _likelihood_and_derivatives(
    block: np.ndarray,
    beta: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Return a block's log-likelihood, gradient and negated Hessian, concatenated into one flat array."""
    n_rows, observed, exposure = block[:, :3].T
    design_matrix = np.column_stack(
        [np.ones(len(block)), (block[:, 3:] - means) / scales]
    )
    log_mean = np.minimum(np.log(exposure) + design_matrix @ beta, 200)
    mean = np.exp(log_mean)
    variance_ratio = 1 + alpha * mean
    log_likelihood = n_rows @ (
        observed * log_mean
        - ((observed + 1 / alpha) * np.log1p(alpha * mean) if alpha else mean)
    )
    gradient = (n_rows * (observed - mean) / variance_ratio) @ design_matrix
    hessian = (
        design_matrix.T * (n_rows * mean * (1 + alpha * observed) / variance_ratio**2)
    ) @ design_matrix
    return np.concatenate([[log_likelihood], gradient, hessian.ravel()])


def _solve_newton(
    matrix_df: DataFrame, objective_fn: partial, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Maximise the likelihood with Newton's method, halving any step that decreases it."""
    n_params = len(beta)
    best_log_likelihood = -np.inf
    step = np.zeros(n_params)
    hessian = np.zeros((n_params, n_params))
    for _ in range(MAX_ITERATIONS):
        totals = aggregate_blocks(
            matrix_df,
            partial(objective_fn, beta=beta + step),
            np.add,
            np.zeros(1 + n_params + n_params**2),
        )
        if not totals[0] >= best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step = step / 2
            continue
        beta, best_log_likelihood = beta + step, totals[0]
        gradient = totals[1 : 1 + n_params]
        hessian = totals[1 + n_params :].reshape(n_params, n_params)
        step = np.linalg.pinv(hessian, SINGULARITY_THRESHOLD, hermitian=True) @ gradient
        if gradient @ step < TOLERANCE:
            return beta + step, hessian, True
    return beta, hessian, False
