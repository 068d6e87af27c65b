"""Linear models fitted in a single pass, with mean imputation for null features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from bootroom.functions.sqltext import array_of, literal
from bootroom.operators.moments import compute_moments

# Ridge penalty, as a fraction of each variance, which keeps the weights of collinear features small.
_RIDGE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A model that computes ``(features - centre) @ weights + offsets``, imputing nulls with ``centre``."""

    features: Sequence[str]
    centre: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self) -> Column:
        """Return each row's scores as an array of doubles."""
        centre = self.centre
        weights = self.weights
        intercepts = self.offsets

        @arrow_udf("array<double>")
        def score_batch(vectors: pa.Array) -> pa.Array:
            values = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(centre))
            )
            scores = np.nan_to_num(values - centre) @ weights + intercepts
            return pa.FixedSizeListArray.from_arrays(
                scores.ravel(), len(intercepts)
            ).cast(pa.list_(pa.float64()))

        return score_batch(
            expr(array_of(f"int({feature})" for feature in self.features))
        )


def fit_regression(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit least squares to a non-null ``target`` (magnitude below 100, rounded to 3 decimals). Return None if empty."""
    moments = compute_moments(df, [*features, f"rint(1000 * ({target}))"])
    if moments.count == 0:
        return None
    weights = _solve_ridge(moments.covariance[:-1, :-1], moments.covariance[:-1, -1:])
    return LinearModel(
        features, moments.mean[:-1], weights / 1000, moments.mean[-1:] / 1000
    )


def fit_discriminant(
    df: DataFrame, features: Sequence[str], label: str, classes: Sequence[str]
) -> LinearModel | None:
    """Fit a linear discriminant that scores each class by its log odds up to a constant. Return None if empty."""
    moments = compute_moments(
        df, [*features, *(f"{label} = {literal(name)}" for name in classes)]
    )
    if moments.count == 0:
        return None
    num_features = len(features)
    priors = moments.mean[num_features:]
    has_samples = priors > 0
    class_means = moments.covariance[:num_features, num_features:] / np.where(
        has_samples, priors, 1
    )
    within_class_cov = (
        moments.covariance[:num_features, :num_features]
        - (class_means * priors) @ class_means.T
    )
    weights = _solve_ridge(within_class_cov, class_means)
    log_priors = np.log(priors, out=np.full(len(classes), -np.inf), where=has_samples)
    return LinearModel(
        features,
        moments.mean[:num_features],
        weights,
        log_priors - (class_means * weights).sum(axis=0) / 2,
    )


def _solve_ridge(covariance: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        covariance + _RIDGE * np.diag(np.diag(covariance) + 1e-2), rhs
    )
