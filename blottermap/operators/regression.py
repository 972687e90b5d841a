"""Model fitting from Spark aggregates. Only small matrices are collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import varies

# A matrix whose condition number exceeds this threshold is treated as singular.
MAX_CONDITION = 1e12

# Newton's method converges quadratically, so the final error is roughly the square of this step tolerance.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 200
LIKELIHOOD_NOISE_PER_EVENT = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, feature means and population covariance. Constant features have exactly zero covariance."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def centered(self, features: Sequence[Column]) -> list[Column]:
        return [feature - float(mean) for feature, mean in zip(features, self.mean)]

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix, whose columns map centered features to uncorrelated, unit-variance components.

        Constant and collinear features contribute no column, so the number of columns is the rank.
        """
        stddev = np.sqrt(np.diag(self.covariance))
        scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance * np.outer(scale, scale)
        )
        is_nonzero = eigenvalues * MAX_CONDITION > 1
        return (
            scale[:, None]
            * eigenvectors[:, is_nonzero]
            / np.sqrt(eigenvalues[is_nonzero])
        )


def feature_moments(df: DataFrame, features: Sequence[Column]) -> Moments:
    """Compute the row count, means and covariance in a single pass. Features must be non-null."""
    count, means, is_varying, covariances = df.select(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(varies, features)),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(features, 2))
        ),
    ).first()
    covariance = _to_symmetric_matrix(
        [value or 0.0 for value in covariances], len(features)
    )
    is_varying = np.array(is_varying, dtype=bool)
    return Moments(
        count,
        np.array([mean or 0.0 for mean in means]),
        covariance * np.outer(is_varying, is_varying),
    )


def weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        (value * float(weight) for value, weight in zip(values, weights)), F.lit(0.0)
    )


def fit_poisson_rate(
    df: DataFrame, count_col: str, exposure_col: str, features: Sequence[Column]
) -> Column:
    """Fit ``count ~ Poisson(exposure * exp(a + b . features))`` by maximum likelihood, without regularization.

    Return the fitted rate as an expression of the features. It is unique even if they are collinear, and
    null if the likelihood has no finite maximum. Each iteration rescans ``df``, so materialize it first.
    """
    moments = feature_moments(df, features)
    terms = [
        F.lit(1.0),
        *(
            weighted_sum(moments.centered(features), weights)
            for weights in moments.whitening().T
        ),
    ]
    design = df.select(
        F.col(count_col).cast("double").alias("y"),
        F.col(exposure_col).cast("double").alias("exposure"),
        *(term.alias(f"x{i}") for i, term in enumerate(terms)),
    )
    coefficients = _maximize_likelihood(design, len(terms))
    return (
        F.lit(None).cast("double")
        if coefficients is None
        else F.exp(weighted_sum(terms, coefficients))
    )


def _maximize_likelihood(design: DataFrame, n_terms: int) -> np.ndarray | None:
    """Estimate the coefficients using Newton's method with step halving.

    Return None if there is no finite maximum, which is detected as zero events or a near-singular Hessian.
    """
    n_events, exposure = design.selectExpr("sum(y)", "sum(exposure)").first()
    if not n_events:
        return None
    coefficients = np.log(n_events / exposure) * np.eye(n_terms)[0]
    step = np.zeros(n_terms)
    best_loglik = -np.inf
    for _ in range(MAX_ITERATIONS):
        loglik, gradient, neg_hessian = _likelihood_with_derivatives(
            design, coefficients + step
        )
        if not loglik >= best_loglik - LIKELIHOOD_NOISE_PER_EVENT * n_events:
            step = step / 2
            continue
        if np.linalg.cond(neg_hessian) > MAX_CONDITION:
            return None
        coefficients = coefficients + step
        best_loglik = loglik
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefficients + step
    raise ArithmeticError(f"The Poisson fit did not settle in {MAX_ITERATIONS} steps")


def _likelihood_with_derivatives(
    design: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    names = [f"x{i}" for i in range(len(coefficients))]
    log_rate = weighted_sum([F.col(name) for name in names], coefficients)
    fitted_df = design.withColumns(
        {"log_rate": log_rate, "mean": F.col("exposure") * F.exp(log_rate)}
    )
    loglik, *sums = fitted_df.selectExpr(
        "sum(y * log_rate - mean)",
        *(f"sum((y - mean) * {name})" for name in names),
        *(
            f"sum(mean * {left} * {right})"
            for left, right in combinations_with_replacement(names, 2)
        ),
    ).first()
    return (
        loglik,
        np.array(sums[: len(names)]),
        _to_symmetric_matrix(sums[len(names) :], len(names)),
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
