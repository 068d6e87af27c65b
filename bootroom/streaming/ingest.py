"""Clean streaming records and write them to tables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from bootroom.operators.cleaning import clean_table
from bootroom.operators.ranking import keep_latest
from bootroom.operators.snapshots import UPDATE_ORDER, get_latest_updates
from bootroom.sources.published import PublishedTable
from bootroom.streaming.running import start, state_layout


def clean_stream(
    raw_df: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean incoming rows and append them to a Parquet table.

    The file sink logs which files belong to each batch, so readers see each row exactly once
    even if a batch is retried.
    """
    return start(
        clean_table(raw_df).writeStream.format("parquet").option("path", path),
        checkpoint,
        every,
    )


def store_deduplicated_updates(
    raw_updates_df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate updates by ``update_id``, then clean and append them.

    Duplicates can arrive arbitrarily late, so every ID seen is kept in RocksDB state, by default with one
    partition per core. Before the shuffle, each task statelessly deduplicates within each Arrow batch,
    so a heavily duplicated update doesn't skew a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["update_id"].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    spark = raw_updates_df.sparkSession
    deduplicated_df = raw_updates_df.mapInArrow(
        deduplicate_within_batches, raw_updates_df.schema
    ).dropDuplicates(["update_id"])
    with state_layout(
        spark, state_partitions or spark.sparkContext.defaultParallelism, on_disk=True
    ):
        return clean_stream(deduplicated_df, path, checkpoint, every)


class LivePlayers:
    """A merge-on-read table of each player's latest update.

    Each batch appends only its latest update per player to the ``recent`` layer, and reads select each
    player's latest row. Every ``max_writes`` batches the recent layer is compacted into one write. It is
    merged into the ``base`` layer only once it reaches a quarter of that layer's row count.
    """

    def __init__(self, spark: SparkSession, path: str, max_writes: int = 32) -> None:
        self.table = PublishedTable(spark, path, partition_by="layer")
        self._max_writes = max_writes

    def follow(
        self, raw_updates_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts raw updates into the table."""
        return start(
            raw_updates_df.writeStream.foreachBatch(
                lambda batch_df, _: self.upsert(batch_df)
            ),
            checkpoint,
            every,
        )

    def upsert(self, raw_updates_df: DataFrame) -> None:
        """Upsert a batch. The latest update wins regardless of arrival order, so replays are idempotent."""
        self.table.append(
            get_latest_updates(raw_updates_df).withColumn("layer", lit("recent"))
        )
        if self.table.partition_values().count("recent") >= self._max_writes:
            self.compact()

    def compact(self) -> None:
        """Drop superseded rows from the recent layer, or from the whole table if that layer is large."""
        df = self.table.read()
        row_counts = dict(df.groupBy("layer").count().collect())
        layers = (
            ["base", "recent"]
            if 4 * row_counts.get("recent", 0) >= row_counts.get("base", 0)
            else ["recent"]
        )
        latest_df = keep_latest(
            df.filter(col("layer").isin(layers)), ["id"], UPDATE_ORDER
        )
        self.table.append(
            latest_df.withColumn("layer", lit(layers[0])), instead_of=layers
        )

    def read(self) -> DataFrame:
        """Return each player's latest row as of the last completed batch. Filters on ``id`` are pushed down."""
        return keep_latest(self.table.read().drop("layer"), ["id"], UPDATE_ORDER)
