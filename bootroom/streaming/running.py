"""Helpers for starting streaming queries and configuring their state stores."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"1 minute"``, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def state_layout(spark: SparkSession, partitions: int, on_disk: bool) -> Iterator[None]:
    """Configure the state store for streaming queries started inside this block.

    A query copies the session config at startup, and its checkpoint pins these settings permanently.
    Tune them for the state size rather than for batch shuffles. The session config is restored on exit.
    """
    overrides = {
        "spark.sql.shuffle.partitions": str(partitions),
        **(_ROCKSDB_STATE_SETTINGS if on_disk else {}),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
