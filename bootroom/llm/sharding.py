"""Partition a corpus into size-bounded shards using extendible hashing.

A row's address is a 62-bit hash. A *bucket* holds the rows whose addresses share a prefix. Its id is
a 1 bit followed by that prefix, so bucket 1 is the root and bucket b splits into 2b and 2b + 1.
Only oversized buckets split, so as a corpus grows, shards still within the limit keep their ids
and their rows. The *directory* maps each *slot* (a prefix at the maximum depth in use) to its shard.
Empty slots are omitted so that one very deep bucket doesn't grow the directory exponentially.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from bootroom.llm.batches import to_utf8
from bootroom.operators.skew import broadcast_if_small, shuffle_parallelism
from bootroom.sources.folders import escape_glob
from bootroom.sources.scratch import drop_materialized, materialize, write_table

SHARD_BYTES = 16 << 20

_ADDRESS_BITS = 62
_BITS_PER_PASS = 6
_BYTES_PER_TASK = 256 << 20
_TOTAL_AGGREGATES = (
    "sum(n_docs) AS n_docs",
    "sum(n_bytes) AS n_bytes",
    "min(least) AS least",
    "max(greatest) AS greatest",
)


def _hash_to_deepest_bucket(*keys: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _ADDRESS_BITS) + (
        1 << _ADDRESS_BITS
    )


def _bucket_address() -> Column:
    """Return the id of a row's deepest possible bucket."""
    return _hash_to_deepest_bucket(col("doc_id").cast("long"), to_utf8())


class ShardDirectory(NamedTuple):
    """Hash directory: global ``depth``, ``slots(slot, shard)`` and ``shards(shard, depth, n_docs, n_bytes, oversized)``.

    ``rows(row, address, n_bytes)`` is the corpus the directory was built for.
    """

    depth: int
    slots: DataFrame
    shards: DataFrame
    rows: DataFrame

    def route(self) -> DataFrame:
        """Return each corpus row as the struct ``row`` with its ``shard``. No shard is split across partitions."""
        n_shards, n_bytes = self.shards.selectExpr(
            "count(*)", "nvl(sum(n_bytes), 0)"
        ).first()
        n_partitions = max(
            min(
                n_shards,
                max(
                    2 * shuffle_parallelism(self.rows.sparkSession),
                    n_bytes // _BYTES_PER_TASK,
                ),
            ),
            1,
        )
        slot = shiftright("address", _ADDRESS_BITS - self.depth).alias("slot")
        rows = self.rows.select("row", slot).join(
            broadcast_if_small(self.slots), "slot"
        )
        # Addresses are uniformly distributed, so equal-width ranges give balanced partitions.
        range_start = expr("shard / pow(2, length(bin(shard)) - 1) - 1")
        return rows.repartitionById(
            n_partitions, (range_start * n_partitions).cast("int")
        ).select("shard", "row")


def _compute_bucket_totals(
    rows: DataFrame, must_split: Column, max_bytes: int
) -> tuple[int, DataFrame]:
    """Return a depth at which no bucket needs splitting, and the per-bucket totals at that depth."""
    sizes = materialize(rows.select("address", "n_bytes"), "sizes")
    row_stats = sizes.selectExpr(
        "1 AS n_docs", "n_bytes", "address AS least", "address AS greatest"
    )
    depth = math.ceil(
        (sizes.agg(F.sum("n_bytes")).first()[0] or 0) / max_bytes
    ).bit_length()
    cells = None
    while cells is None or not cells.filter(must_split).isEmpty():
        depth = min(depth + _BITS_PER_PASS, _ADDRESS_BITS)
        by_cell = row_stats.groupBy(
            shiftright("least", _ADDRESS_BITS - depth).alias("cell")
        )
        cells = materialize(by_cell.agg(*map(expr, _TOTAL_AGGREGATES)), "cells")
    drop_materialized(sizes)
    return depth, cells


def _salt_hot_addresses(rows: DataFrame, hot_addresses: DataFrame) -> DataFrame:
    """Salt each row at a hot ``address``. The salt is nondeterministic, so the salted rows are materialized."""
    hot_addresses = broadcast_if_small(hot_addresses)
    salted_address = _hash_to_deepest_bucket("address", monotonically_increasing_id())
    salted = materialize(
        rows.join(hot_addresses, "address", "left_semi").withColumn(
            "address", salted_address
        ),
        "repeats",
    )
    return rows.join(hot_addresses, "address", "left_anti").unionByName(salted)


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split ``docs(doc_id, text)`` into buckets until each holds at most ``max_bytes`` of UTF-8 text.

    Sizes are first aggregated per *cell*, a bucket deep enough to need no split. This resolves many levels
    of splits in one pass: a cell's shard is its shallowest enclosing bucket that also needs no split.

    Null text counts as zero bytes, and a null id is hashed like any other. Duplicate rows (same id and text)
    stay together if they fit in a shard, and are otherwise salted across all shards. A single text can't be
    split; if it exceeds the limit, it gets its own shard marked ``oversized``. Empty buckets produce no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.select(
        struct("*").alias("row"),
        _bucket_address().alias("address"),
        length(to_utf8()).alias("n_bytes"),
    )
    must_split = expr(f"n_bytes > {max_bytes} AND least < greatest")
    depth, cells = _compute_bucket_totals(rows, must_split, max_bytes)
    hot_addresses = cells.filter(f"n_bytes > {max_bytes} AND n_docs > 1").selectExpr(
        "least AS address"
    )
    if not hot_addresses.isEmpty():
        rows = _salt_hot_addresses(rows, hot_addresses)
        depth, cells = _compute_bucket_totals(rows, must_split, max_bytes)
    buckets = (
        cells.withColumn("depth", explode(sequence(lit(0), lit(depth))))
        .groupBy(expr(f"shiftright(least, {_ADDRESS_BITS} - depth) AS shard"), "depth")
        .agg(*map(expr, _TOTAL_AGGREGATES))
    )
    child_buckets = buckets.filter(must_split).selectExpr(
        "explode(array(2 * shard, 2 * shard + 1)) AS shard"
    )
    shards = buckets.filter(~must_split).join(
        child_buckets.union(docs.sparkSession.range(1, 2)), "shard", "left_semi"
    )
    shards = shards.selectExpr(
        "shard", "depth", "n_docs", "n_bytes", f"n_bytes > {max_bytes} AS oversized"
    )
    return _assemble_directory(materialize(shards, "shards"), cells, rows)


def _assemble_directory(
    shards: DataFrame, cells: DataFrame, rows: DataFrame
) -> ShardDirectory:
    depths = [row.depth for row in shards.select("depth").distinct().collect()] or [0]
    slots = cells.select(
        shiftright("least", _ADDRESS_BITS - max(depths)).alias("slot")
    ).distinct()
    ancestors = slots.withColumn(
        "shard",
        explode(array(*(shiftright("slot", max(depths) - depth) for depth in depths))),
    )
    return ShardDirectory(
        max(depths),
        materialize(ancestors.join(shards, "shard", "left_semi"), "slots"),
        shards,
        rows,
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under ``<path>/data``, and return the directory's ``shards``.

    The files contain all columns of ``docs``. The shard manifest, ``<path>/shards``, is written last and
    serves as the completion marker. Fails if the path already contains shards.
    """
    directory = build_directory(docs, max_bytes)
    partition_col = _unique_shard_column(docs.columns)
    rows = directory.route().select(col("shard").alias(partition_col), "row.*")
    rows.write.mode("errorifexists").partitionBy(partition_col).parquet(f"{path}/data")
    return write_table(
        directory.shards.withMetadata("shard", {"row_schema": docs.schema.toDDL()}),
        f"{path}/shards",
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_shards`` output as ``shard`` and the struct ``row``. Filtering on ``shard`` prunes partitions."""
    shards = spark.read.parquet(escape_glob(f"{path}/shards"))
    schema = StructType.fromDDL(shards.schema["shard"].metadata["row_schema"])
    partition_col = _unique_shard_column(schema.names)
    df = spark.read.schema(schema.add(partition_col, "long")).parquet(
        escape_glob(f"{path}/data")
    )
    return df.selectExpr(
        f"{partition_col} AS shard", f"struct(* EXCEPT ({partition_col})) AS row"
    )


def _unique_shard_column(columns: list[str]) -> str:
    """Return ``shard``, with underscores appended until it doesn't collide with any of ``columns``."""
    name = "shard"
    while name in map(str.lower, columns):
        name += "_"
    return name
