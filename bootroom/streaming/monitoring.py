"""Monitor the update feed for format changes and implausible rating jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from bootroom.functions.times import utc_day
from bootroom.operators import cells
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.ranking import keep_latest
from bootroom.operators.skew import join_lookup, shuffle_parallelism
from bootroom.operators.snapshots import keyed_rows
from bootroom.sources.folders import Folder, escape_glob
from bootroom.sources.published import PublishedTable
from bootroom.sources.scratch import materialize_bucketed
from bootroom.streaming.running import start, state_layout

MESSAGES_PER_FOLDER = 1 << 20

_ALERT_SCHEMA = """update_id BIGINT, id STRING, scraped_at TIMESTAMP_LTZ,
            overall_rating INT, stored_rating INT, rating_change INT"""


def count_daily_quality(
    raw_updates_df: DataFrame,
    table: PublishedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of missing, rejected and kept cells in ``table``, per column and UTC day of ``scraped_at``.

    The running counts are held in checkpointed state, one row per day and column regardless of feed
    volume. Each batch publishes the complete totals, so a retried batch doesn't double-count.
    """
    dated_df = raw_updates_df.filter("scraped_at IS NOT NULL").selectExpr(
        "*", f"{utc_day('scraped_at')} AS scrape_day"
    )
    counts_df = cells.with_column_names(
        cells.count_outcomes(dated_df, by=["scrape_day"]),
        cells.columns_with_rules(dated_df),
    )
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, _: table.publish(totals_df)
    )
    with state_layout(raw_updates_df.sparkSession, partitions=4, on_disk=False):
        return start(writer, checkpoint, every)


def stored_ratings(raw_df: DataFrame) -> DataFrame:
    """Return each player's latest non-null overall rating as ``stored_rating``.

    The result is bucketed by ``id``, so a lookup join shuffles only the micro-batch side.
    """
    rated_df = keyed_rows(raw_df, "overall_rating").filter("overall_rating IS NOT NULL")
    latest_df = keep_latest(rated_df, ["id"], ["update_version", "row_id"])
    ratings_df = latest_df.selectExpr("id", "overall_rating AS stored_rating")
    return materialize_bucketed(
        ratings_df, "stored-ratings", "id", shuffle_parallelism(raw_df.sparkSession)
    )


def detect_rating_jumps(
    updates_df: DataFrame, ratings_df: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return the cleaned updates whose rating differs from the stored rating by at least ``threshold``."""
    joined_df = join_lookup(
        updates_df, ratings_df, ["id"], spread_by="update_id", how="inner"
    ).selectExpr(
        *updates_df.columns,
        "stored_rating",
        "overall_rating - stored_rating AS rating_change",
    )
    return joined_df.filter(f"abs(rating_change) >= {int(threshold)}")


def raise_rating_alerts(
    raw_updates_df: DataFrame,
    ratings_df: DataFrame,
    path: str,
    checkpoint: str,
    threshold: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``detect_rating_jumps`` against ``stored_ratings`` and append each alert once to a Parquet table.

    Alerts are anti-joined against the output table, so neither a duplicate update nor a retried batch
    raises one again. The table is partitioned into ranges of ``MESSAGES_PER_FOLDER`` update IDs, and
    each batch reads only the partitions covering its own IDs.
    """

    def append_new_alerts(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        cleaned_df = select_cleaned(
            batch_df, "update_id", "id", "scraped_at", "overall_rating"
        )
        updates_df = cleaned_df.dropna(subset=["id", "overall_rating"]).distinct()
        updates_df = updates_df.withColumn(
            "id_range", expr(f"update_id DIV {MESSAGES_PER_FOLDER}")
        ).persist()
        try:
            alerts_df = detect_rating_jumps(updates_df, ratings_df, threshold)
            partition_names = [
                f"id_range={id_range}"
                for (id_range,) in updates_df.select("id_range").distinct().collect()
            ]
            if existing_paths := [
                escape_glob(f"{path}/{name}")
                for name in filter(Folder(spark, path).exists, partition_names)
            ]:
                alerts_df = alerts_df.join(
                    spark.read.schema("update_id BIGINT").parquet(*existing_paths),
                    "update_id",
                    "left_anti",
                )
            alerts_df.hint("rebalance", "id_range").write.mode("append").partitionBy(
                "id_range"
            ).parquet(path)
        finally:
            updates_df.unpersist()

    return start(
        raw_updates_df.writeStream.foreachBatch(append_new_alerts), checkpoint, every
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all alerts written by ``raise_rating_alerts``."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(escape_glob(path)).drop("id_range")
