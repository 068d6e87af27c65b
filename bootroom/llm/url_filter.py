"""Allow or block URLs by host and path rules, using a sort-merge range join.

A sort key is the reversed host, a separator and the path: ``example.net/en/`` becomes ``net.example?/en/``,
and the keys with that prefix form one interval. A URL has one key for each domain it belongs to. Rules and
keys are range-partitioned on the same boundaries and sorted together. Prefix intervals are either nested
or disjoint, so the sweep needs only a stack, with the longest matching rule on top.

Neither side is broadcast, and partition boundaries can split runs of equal keys, so both millions
of rules and a skewed host with a third of the pages are distributed across the cluster.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    rand,
    regexp_extract,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    translate,
    xxhash64,
)

from bootroom.llm.arrays import concat_ranges
from bootroom.operators.skew import shuffle_parallelism

VERDICTS = ("allow", "block")

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLE_PER_RANGE = 32
_TRUNCATE_BYTES = 512
_COPIES_AT_ONCE = 1 << 12


def _lower_ascii(text: Column) -> Column:
    return translate(text, _A_TO_Z, _A_TO_Z.lower())


def _reversed_labels(host: str) -> Column:
    return reverse(split(host, r"\."))


def _build_sort_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("?"), "path").cast("binary").alias("key")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased ``host`` after the first ``://`` and the ``path`` up to ``?`` or ``#``; empty if no match."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's ``key``, host ``depth`` and a ``rule`` struct that sorts by precedence."""
    valid_rules = rules.filter(
        col("verdict").isin(*VERDICTS) & col("host").rlike(r"\A[^/?#]+\z")
    )
    grouped = valid_rules.groupBy(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    )
    return grouped.agg(F.max("verdict").alias("verdict")).select(
        _build_sort_key(_reversed_labels("host")),
        size(_reversed_labels("host")).alias("depth"),
        expr(
            "struct(len(host || path) AS size, len(host) AS host_size, host || path AS name, verdict) AS rule"
        ),
    )


def _build_page_points(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Build a key per page for each domain depth used by the rules, plus one at depth 0 for counting rows.

    Each page is tagged with its input partition id so that heavily duplicated rows don't all land in one task.
    """
    parsed = pages.select("page_id", *split_url("url")).withColumn(
        "labels", _reversed_labels("host")
    )
    page_depths = F.filter(lit([0, *depths]), lambda depth: depth <= size("labels"))
    page = struct("page_id", "host", "path", spark_partition_id().alias("split")).alias(
        "page"
    )
    return parsed.withColumn("depth", explode(page_depths)).select(
        _build_sort_key(F.slice("labels", 1, "depth")), "depth", page
    )


def _into_ranges(rows: DataFrame) -> DataFrame:
    """Range-partition points by ``(key, tie)`` and replicate each interval to every partition it overlaps."""
    n_partitions = shuffle_parallelism(rows.sparkSession)
    sort_keys = rows.select(substring("key", 1, _TRUNCATE_BYTES).alias("key"), "tie")
    sample = sort_keys.orderBy(rand(seed=0)).take(_SAMPLE_PER_RANGE * n_partitions)
    sorted_sample = sorted((bytes(key), tiebreaker) for key, tiebreaker in sample)
    boundaries = [
        sorted_sample[len(sorted_sample) * i // n_partitions]
        for i in range(1, n_partitions)
        if sorted_sample
    ]

    def get_partition_span(
        key: bytes, tiebreaker: int, is_rule: bool
    ) -> tuple[int, int]:
        if is_rule:
            return bisect_left(boundaries, (key,)), bisect_right(
                boundaries, key, key=lambda boundary: boundary[0][: len(key)]
            )
        return (bisect_right(boundaries, (key, tiebreaker)),) * 2

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = map(
                get_partition_span,
                batch["key"].to_pylist(),
                batch["tie"].to_pylist(),
                batch["rule"].is_valid().to_pylist(),
            )
            first, last = np.array(list(spans), np.int64).reshape(-1, 2).T
            replicated = batch.take(np.repeat(np.arange(len(batch)), last - first + 1))
            yield replicated.append_column(
                "range", pa.array(concat_ranges(first, last - first + 1), pa.int32())
            )

    assigned = rows.mapInArrow(assign_partitions, f"{rows.schema.toDDL()}, range INT")
    return assigned.repartitionById(n_partitions, "range").drop("range", "tie")


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each point in a sorted partition to the innermost rule interval that contains it."""
    stack = []
    for batch in batches:
        matched_rules = []
        for key, rule in zip(batch["key"].to_pylist(), batch["rule"].to_pylist()):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule:
                stack.append((key, rule))
            else:
                matched_rules.append(stack[-1][1] if stack else None)
        points = batch.filter(batch["rule"].is_null())
        yield points.set_column(
            points.schema.get_field_index("rule"),
            "rule",
            pa.array(matched_rules, batch["rule"].type),
        )


def _repeat_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in two steps to avoid building one huge array."""
    chunks = rows.withColumn(
        "left", explode(sequence(n_copies, lit(1), lit(-_COPIES_AT_ONCE)))
    )
    return chunks.withColumn(
        "copy", explode(sequence(lit(1), least("left", lit(_COPIES_AT_ONCE))))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate each row of ``pages(page_id, url)`` against ``rules(host, path, verdict)``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, then the one with the longer host, then ``block``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path; null if none matches) and ``verdict`` (the rule's, otherwise ``default``).

    A null URL or one without ``://`` has an empty host and path, and matches no rule. Null ids and duplicate
    pages pass through. A null rule path is treated as empty; rules with an invalid host or verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    intervals = _build_rule_intervals(rules)
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    combined = _build_page_points(pages, depths).unionByName(
        intervals, allowMissingColumns=True
    )
    ordered = _into_ranges(
        combined.withColumn("tie", xxhash64("page"))
    ).sortWithinPartitions("key", isnull("rule"))
    matches_by_page = ordered.mapInArrow(_sweep_intervals, ordered.schema).groupBy(
        "page"
    )
    best_matches = matches_by_page.agg(
        F.max("rule").alias("rule"), count_if(col("depth") == 0).alias("rows")
    )
    verdict = coalesce("rule.verdict", lit(default)).alias("verdict")
    return _repeat_rows(best_matches, col("rows")).select(
        "page.page_id",
        "page.host",
        "page.path",
        col("rule.name").alias("rule"),
        verdict,
    )
