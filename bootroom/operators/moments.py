"""Single-pass sufficient statistics of integer features, for correlations and linear models.

Each task computes partial sums of products with NumPy, and Spark aggregates the small results. The
sums are exact integers, so nothing derived from them depends on row order or partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bootroom.functions.sqltext import array_of

_SUMS = ("pair_count", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def pair_sums(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count and sums for each pair of feature indices ``a <= b``, over rows where both are non-null.

    Features are SQL expressions with integer values below 100,000 in magnitude.
    """
    num_features = len(features)
    output_cols = ["a", "b", *_SUMS]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros(
            (4, num_features, num_features), np.int64
        )
        for batch in batches:
            values = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .astype(float)
                .reshape(-1, num_features)
            )
            non_null = np.isfinite(values).astype(float)
            values = np.nan_to_num(values)
            counts += (non_null.T @ non_null).astype(np.int64)
            sums += (values.T @ non_null).astype(np.int64)
            squares += (np.square(values).T @ non_null).astype(np.int64)
            products += (values.T @ values).astype(np.int64)
        upper_idx = np.triu_indices(num_features)
        matrices = (counts, sums, sums.T, squares, squares.T, products)
        yield pa.record_batch(
            [*upper_idx, *(matrix[upper_idx] for matrix in matrices)], names=output_cols
        )

    vectors = df.selectExpr(
        f"{array_of(f'int({feature})' for feature in features)} AS features"
    )
    partial_sums = vectors.mapInArrow(
        sum_partition, ", ".join(f"{name} BIGINT" for name in output_cols)
    )
    return partial_sums.groupBy("a", "b").agg(
        *(expr(f"sum(cast({name} AS DECIMAL(28, 0))) AS {name}") for name in _SUMS)
    )


@dataclass(frozen=True)
class Moments:
    """Row count, per-feature non-null counts and means, and population covariance with nulls imputed by the mean."""

    count: int
    value_counts: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, features: Sequence[str]) -> Moments:
    """Compute the moments of the features, collecting only one row per feature pair to the driver."""
    num_terms = len(features) + 1
    counts, sums, products = np.zeros((3, num_terms, num_terms))
    for pair in pair_sums(df, ["1", *features]).collect():
        counts[pair.a, pair.b] = counts[pair.b, pair.a] = pair.pair_count
        products[pair.a, pair.b] = products[pair.b, pair.a] = pair.sum_ab
        sums[pair.a, pair.b], sums[pair.b, pair.a] = pair.sum_a, pair.sum_b
    mean = np.diag(sums) / np.maximum(np.diag(counts), 1)
    scatter = products - sums * mean - (sums * mean).T + counts * np.outer(mean, mean)
    count = int(counts[0, 0])
    return Moments(
        count, np.diag(counts)[1:], mean[1:], scatter[1:, 1:] / max(count, 1)
    )
