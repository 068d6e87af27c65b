"""A multivariate Gaussian over integer features that supports nulls in both fitting and scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from bootroom.functions.sqltext import array_of
from bootroom.operators.moments import compute_moments

# Features are integers, so they are only precise to about one unit.
_MIN_VARIANCE = 0.25
_ROWS_PER_BATCH = 1024


class _AnomalyScores(NamedTuple):
    """Each row's score, most anomalous feature, that feature's expected value, and deviations from the mean.

    ``completed`` holds the deviations, with nulls imputed by their conditional expectations. ``doubts``
    holds, per batch, the row indices, the indices of their null features and those features' covariances.
    """

    score: np.ndarray
    suspect: np.ndarray
    expected: np.ndarray
    completed: np.ndarray
    doubts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Gaussian:
    """The mean and covariance of the ``features``. The covariance is positive semi-definite by construction."""

    features: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def rough(cls, df: DataFrame, features: Sequence[str]) -> "Gaussian":
        """Fit an initial model from pairwise sums. Nulls attenuate correlations; all-null features are uncorrelated."""
        moments = compute_moments(df, features)
        scale = np.sqrt(moments.count / np.maximum(moments.value_counts, 1))
        return cls(features, moments.mean, moments.covariance * np.outer(scale, scale))

    def refit(self, df: DataFrame, max_score: float) -> "Gaussian":
        """Run one expectation-maximisation step over the rows that this model scores at most ``max_score``."""
        num_terms = len(self.features) + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_terms, num_terms))
            for batch in batches:
                scores = self._appraise(batch[0])
                is_inlier = scores.score <= max_score
                terms = np.column_stack([scores.completed, np.ones(len(batch))])[
                    is_inlier
                ]
                sums += terms.T @ terms
                for row_idx, missing_idx, covariances in scores.doubts:
                    block_idx = (missing_idx[:, :, None], missing_idx[:, None, :])
                    np.add.at(
                        sums, block_idx, covariances * is_inlier[row_idx, None, None]
                    )
            yield pa.record_batch(
                {"place": np.arange(num_terms * num_terms), "total": sums.ravel()}
            )

        sums = np.zeros((num_terms, num_terms))
        partial_sums = df.select(self._vector()).mapInArrow(
            sum_partition, "place BIGINT, total DOUBLE"
        )
        for flat_idx, total in partial_sums.groupBy("place").sum("total").collect():
            sums.flat[flat_idx] = total
        moments = sums / max(sums[-1, -1], 1)
        shift = moments[-1, :-1]
        return Gaussian(
            self.features, self.mean + shift, moments[:-1, :-1] - np.outer(shift, shift)
        )

    def fit_of_rows(self) -> Column:
        """Return each row's anomaly ``score``, ``suspect`` feature index and that feature's ``expected`` value.

        The score, in standard deviations, is the larger of the joint deviation of the non-null features and
        the largest deviation of one feature given the others. The struct is null if all features are null.
        """

        @arrow_udf("score DOUBLE, suspect INT, expected DOUBLE")
        def score_batch(vectors: pa.Array) -> pa.Array:
            score, suspect_idx, expected, *_ = self._appraise(vectors)
            columns = [score.round(6), suspect_idx.astype(np.int32), expected.round(2)]
            return pa.StructArray.from_arrays(
                columns,
                ["score", "suspect", "expected"],
                mask=pa.array(np.isnan(score)),
            )

        return score_batch(self._vector())

    def _vector(self) -> Column:
        return expr(array_of(f"int({name})" for name in self.features)).alias("vector")

    def _appraise(self, vectors: pa.Array) -> _AnomalyScores:
        num_features = len(self.features)
        precision = np.linalg.inv(
            self.covariance + _MIN_VARIANCE * np.eye(num_features)
        )
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_features)
            .astype(float)
        )
        is_missing = np.isnan(values)
        deviations = np.nan_to_num(values - self.mean)
        gradient = deviations @ precision
        conditional_precision = np.tile(np.diag(precision), (len(values), 1))
        # Marginalise out null features with a Schur complement, batching rows that have the same null count.
        null_counts = is_missing.sum(axis=1)
        missing_covariances = []
        for count in np.unique(null_counts[null_counts > 0]):
            group_idx = np.flatnonzero(null_counts == count)
            for row_idx in np.array_split(
                group_idx, len(group_idx) // _ROWS_PER_BATCH + 1
            ):
                missing_idx = np.nonzero(is_missing[row_idx])[1].reshape(-1, count)
                covariances = np.linalg.inv(
                    precision[missing_idx[:, :, None], missing_idx[:, None, :]]
                )
                deviations[row_idx[:, None], missing_idx] = -np.einsum(
                    "rmn,rn->rm", covariances, gradient[row_idx[:, None], missing_idx]
                )
                conditional_precision[row_idx] -= np.einsum(
                    "rmf,rmf->rf",
                    precision[missing_idx],
                    covariances @ precision[missing_idx],
                )
                missing_covariances.append((row_idx, missing_idx, covariances))
        gradient = deviations @ precision
        residuals = np.divide(
            gradient,
            conditional_precision,
            out=np.zeros_like(gradient),
            where=~is_missing,
        )
        squared_z_scores = residuals * gradient
        num_observed = np.maximum(num_features - null_counts, 1)
        suspect_idx = squared_z_scores.argmax(axis=1)
        # The Wilson-Hilferty transform maps a chi-squared distance to an approximately standard normal score.
        joint_score = (
            np.cbrt((deviations * gradient).sum(axis=1) / num_observed)
            - 1
            + 2 / (9 * num_observed)
        ) / np.sqrt(2 / (9 * num_observed))
        # Correct for multiple comparisons: the maximum over many features is inflated by chance alone.
        feature_score = np.sqrt(
            np.maximum(squared_z_scores.max(axis=1) - 2 * np.log(num_observed), 0)
        )
        score = np.where(
            null_counts < num_features, np.maximum(joint_score, feature_score), np.nan
        )
        return _AnomalyScores(
            score,
            suspect_idx,
            (values - residuals)[np.arange(len(values)), suspect_idx],
            deviations,
            missing_covariances,
        )
