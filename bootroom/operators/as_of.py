"""An as-of join by calendar day, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last

from bootroom.operators.skew import join_lookup


def join_as_of(
    events: DataFrame, records: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join each event to its key's latest ``record`` on or before its ``day``, taking the maximum on ties.

    Both sides are first aggregated to one row per key and day, so even a hot key's window is bounded
    by the number of days. Events with a null key or day, or with no record by that day, get a null.
    ``spread_by`` is a column that distinguishes events, used to spread hot keys in the join.
    """
    join_keys = [key, "day"]
    timeline = (
        records.select(*join_keys, "record")
        .unionByName(events.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("record").alias("record"))
    )
    window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "record", last("record", ignorenulls=True).over(window)
    )
    return join_lookup(events, forward_filled, join_keys, spread_by)
