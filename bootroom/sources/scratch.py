"""Working storage that outlives any executor: folders under ``spark.checkpoint.dir``."""

import functools
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bootroom.sources.folders import Folder, escape_glob

# Paths of the DataFrames that this process has materialized and not yet dropped.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="bootroom-")


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/bootroom/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, for reuse or to truncate lineage in a loop.

    The written table survives executor loss, and Spark plans later joins using its actual size.
    """
    path = new_scratch_path(df.sparkSession, label)
    materialized_df = write_table(df, path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that won't be read again. Raises ``ValueError`` for any other DataFrame."""
    for df in dfs:
        if df not in _MATERIALIZED_PATHS:
            raise ValueError("Only a table that materialize returned can be discarded")
        Folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df)).remove()


def materialize_bucketed(
    df: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that joins on that key don't shuffle it.

    Spark supports bucketing only for catalog tables, so the files are registered under a unique table name.
    """
    spark = df.sparkSession
    table_name = f"bootroom_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    return spark.table(table_name)
