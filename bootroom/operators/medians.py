"""Exact medians from value counts, without shuffling all of a group's values to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

# Order-preserving logarithmic buckets with a relative width of about 0.1%. All 32-bit ints and
# floats fall into fewer than 200,000 buckets.
_LOG_BUCKET = "floor(signum(number) * least(log1p(abs(double(number))), 1e3) * 1000)"
_CONTAINS_MEDIAN = (
    "before < value_count DIV 2 + 1 AND before + occurrences >= (value_count + 1) DIV 2"
)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null value per group, returning the keys, ``number`` and ``occurrences``."""
    counts = df.groupBy(*keys, col(value_col).alias("number")).agg(
        count(value_col).alias("occurrences")
    )
    return counts.filter("occurrences > 0")


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's median from ``count_values`` output, for any number of distinct values.

    Bucket totals locate the median, so only the one or two buckets that contain it need to be
    sorted. Keys must not be null. The result has the keys, ``value_count``,
    ``lower_median`` (the ceil(n/2)-th smallest value) and ``median`` (the mean of the middle two).
    """
    bucketed = counts.withColumn("band", expr(_LOG_BUCKET))
    bucket_counts = bucketed.groupBy(*keys, "band").agg(
        F.sum("occurrences").alias("occurrences")
    )
    median_buckets = _filter_median_rows(bucket_counts, keys, "band").selectExpr(
        *keys, "band", "before AS before_band", "value_count"
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "band").orderBy("number")
    )
    median_rows = (
        bucketed.join(median_buckets, [*keys, "band"])
        .withColumn("before", col("before_band") + running_count - col("occurrences"))
        .filter(_CONTAINS_MEDIAN)
    )
    return _aggregate_medians(median_rows, keys)


def bounded_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``medians`` with fewer shuffles, for columns whose validation rule guarantees low cardinality."""
    return _aggregate_medians(_filter_median_rows(counts, keys, "number"), keys)


def _filter_median_rows(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "before": F.sum("occurrences").over(group_window.orderBy(order_by))
            - col("occurrences"),
            "value_count": F.sum("occurrences").over(group_window),
        }
    ).filter(_CONTAINS_MEDIAN)


def _aggregate_medians(median_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return median_rows.groupBy(*keys, "value_count").agg(
        F.min("number").alias("lower_median"), avg("number").alias("median")
    )
