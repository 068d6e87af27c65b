"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels(doc_id, quality, toxic)`` as ``(doc_id, is_target)``.

    ``is_target`` is true for high-quality documents, false for low-quality ones, and null for high-quality but toxic ones.
    """
    is_target = "CASE WHEN quality = 0 THEN false WHEN quality = 1 AND toxic IS DISTINCT FROM 1 THEN true END"
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{is_target} AS is_target"
    )
