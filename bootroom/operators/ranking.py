"""Select the latest row or the top N rows per group, for groups of any size.

Both operators apply the limit within each input partition before the shuffle, so a hot key
shuffles only one row (or ``limit`` rows) per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from bootroom.functions.sqltext import quoted


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest."""
    latest_first = [desc_nulls_last(quoted(name)) for name in order_by]
    return top_per_group(df, keys, latest_first, 1).drop("rank_no")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit on both sides of the shuffle as long as it is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank = row_number().over(Window.partitionBy(*map(quoted, keys)).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {int(limit)}")
