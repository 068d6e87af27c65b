"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Rows are salted by a high-cardinality column, so a hot key is spread across the shuffle partitions.
The other side is replicated only to the salts on which its key actually occurs: once for a rare key,
and at most once per salt for a hot one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, lit, pmod, xxhash64

from bootroom.functions.sqltext import quoted
from bootroom.sources.scratch import materialize

BROADCAST_ROWS = 1_000_000

_SALT = "_salt"
_BLOOM_FILTER_WORDS = 1 << 22


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def count_input_splits(scan: DataFrame) -> int:
    """Return the number of input partitions of a scan, without triggering a Spark job."""
    return scan.select().rdd.getNumPartitions()


def ensure_parallelism(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan if it has too few input splits to use half the cores.

    The shuffle is worthwhile before processing every value, which costs several times as much as reading.
    An input with enough splits, such as any large Parquet table, is returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 2 * count_input_splits(scan) >= cores
        else scan.repartition(cores, *keys)
    )


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    # Salts hash to arbitrary partitions, so a shuffle with few partitions needs more salts than partitions.
    return rows.withColumn(
        _SALT,
        pmod(xxhash64(spread_by), lit(max(shuffle_parallelism(rows.sparkSession), 32))),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Salt ``rows`` and join them to a ``lookup`` table with one row per key; ``how`` is ``left`` or ``inner``."""
    salted = _add_salt(rows, spread_by)
    salted_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggregates: Mapping[str, tuple[Callable, Column]],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    ``aggregates`` maps each new column to ``F.min``, ``F.max`` or ``F.sum`` and its operand; these support
    two-stage aggregation, first per salt and then across salts. Rows with a null key get nulls.
    """
    salted = _add_salt(rows, spread_by)
    partial_aggs = (
        agg_func(operand).alias(name)
        for name, (agg_func, operand) in aggregates.items()
    )
    per_salt = salted.groupBy(*keys, _SALT).agg(*partial_aggs)
    group_window = Window.partitionBy(*keys)
    totals = per_salt.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    # Force a sort-merge join: the totals can have as many rows as the input, so a broadcast is unsafe.
    return salted.join(totals.hint("merge"), [*keys, _SALT], "left").drop(_SALT)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Add each group's minimum ``member_col`` as ``group_min`` and its row count as ``group_size``."""
    return with_group_aggregates(
        rows,
        keys,
        member_col,
        {"group_min": (F.min, col(member_col)), "group_size": (F.sum, lit(1))},
    )


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to a materialized ``lookup`` without shuffling them. May return false positives.

    The lookup is reduced to a Bloom filter with 16 bits per row, in which each key sets three bits of one
    word. The filter is capped at ``_BLOOM_FILTER_WORDS`` words, so it can always be broadcast.
    """
    num_words = min(lookup.count() // 4 + 1, _BLOOM_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_idx = f"pmod(shiftright({key_hash}, 18), {num_words}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = (
        lookup.selectExpr(word_idx, f"{bitmask} AS bits")
        .groupBy("_word")
        .agg(bit_or("bits").alias("_set_bits"))
    )
    candidates = (
        rows.selectExpr("*", word_idx)
        .join(broadcast(bloom_filter), "_word")
        .filter(f"(({bitmask}) & ~_set_bits) = 0")
    )
    return candidates.drop("_word", "_set_bits")


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows that have duplicate keys, with their ``group_size``.

    Duplicates are detected from the key columns alone, so few non-duplicate rows are shuffled in full.
    """
    salted = _add_salt(rows, spread_by)
    per_salt = salted.groupBy(*keys, _SALT).count()
    group_sizes = per_salt.withColumn(
        "group_size", F.sum("count").over(Window.partitionBy(*keys))
    )
    duplicate_keys = materialize(
        group_sizes.filter("group_size > 1").drop("count"), "repeated-keys"
    )
    return (
        bloom_semi_join(salted, duplicate_keys, keys)
        .join(duplicate_keys, [*keys, _SALT])
        .drop(_SALT)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of a few numeric columns, for joining to a much larger one.

    The table is counted, then broadcast if it has at most ``BROADCAST_ROWS`` rows, which avoids shuffling
    the other side. Otherwise a sort-merge join is used, with the same result.
    """
    return df.hint("broadcast" if df.count() <= BROADCAST_ROWS else "merge")
