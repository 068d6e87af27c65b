"""Exact nearest-string search within edit distance 2, using equi-joins instead of pairwise comparison.

A *pattern* is a string in which wildcards replace characters or are inserted between them. Two strings
are within ``k`` edits if and only if they share a pattern with ``k`` wildcards. Each pattern therefore
needs only its best target, regardless of how many strings are similar.

A string of length ``n`` has about ``2 n^2`` patterns, but most can be pruned. The first edit between two
strings can always be placed at the end of their common prefix, and the last at the start of their common
suffix. Wildcards are therefore placed only at *branch points* (the ``*_forks`` columns): positions where
a string diverges from some string on the other side of the join, scanning forwards or backwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, expr, length, lit, xxhash64

from bootroom.functions.sqltext import eval_once
from bootroom.operators.skew import with_group_aggregates, shuffle_parallelism
from bootroom.sources.scratch import materialize

_PATTERN_KEY = ["distance", "hash_1", "hash_2"]


def find_nearest_texts(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its edit ``distance`` for each distinct ``text``.

    ``targets`` has a ``text`` and an integer ``target``; ties resolve to the largest target. Both
    results are null if no target is within two insertions, deletions or substitutions.
    """
    combined = texts.selectExpr("text", "true AS is_sought").unionByName(
        targets, allowMissingColumns=True
    )
    distinct = combined.groupBy("text").agg(
        F.max("is_sought").alias("is_sought"), F.max("target").alias("target")
    )
    # Each string explodes into many rows, so key them by a fixed-size digest instead of the full text.
    distinct = distinct.selectExpr(
        "*", "target IS NOT NULL AS is_target", "unhex(sha2(text, 256)) AS digest"
    )
    distinct = materialize(distinct, "texts")
    # Exact matches skip the fuzzy search.
    exact_matches = distinct.filter("is_sought AND is_target").selectExpr(
        "text", "0 AS distance", "target"
    )
    fuzzy_matches = distinct.filter("NOT is_target").join(
        _find_best_matches(_filter_by_length(distinct)), "digest", "left"
    )
    return exact_matches.union(
        fuzzy_matches.selectExpr("text", "-best.closeness AS distance", "best.target")
    )


def _filter_by_length(texts: DataFrame) -> DataFrame:
    """Drop strings too long to match anything on the other side, such as oversized malformed values."""
    max_length_df = texts.selectExpr(
        "least(max(if(is_target, length(text), 0)), max(if(is_target, 0, length(text))))"
    )
    return texts.filter(length("text") <= (max_length_df.first()[0] or 0) + 2)


def _find_best_matches(texts: DataFrame) -> DataFrame:
    """Return the ``best`` (closeness, target) struct per ``digest`` for non-target strings that have a match."""
    branch_points = materialize(
        texts.join(_find_branch_points(texts), "digest"), "forks"
    )
    best_per_pattern = (
        _hash_wildcard_patterns(branch_points.filter("is_target"))
        .groupBy(*_PATTERN_KEY)
        .agg(F.max("target").alias("target"))
    )
    # Spark estimates an exploded table's size from its input, so without the hint it might broadcast a huge one.
    matches = (
        _hash_wildcard_patterns(branch_points.filter("NOT is_target"))
        .drop("target")
        .join(best_per_pattern.hint("merge"), _PATTERN_KEY)
    )
    return matches.groupBy("digest").agg(
        expr("max(struct(-distance AS closeness, target)) AS best")
    )


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before an explode, which can turn even a tiny input into work for the whole cluster."""
    return df.repartition(shuffle_parallelism(df.sparkSession))


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return each string's branch points as zero-based offsets in ``front_forks`` and ``back_forks``.

    ``stem`` is a running hash of the characters scanned so far, which keeps the cost linear in string length.
    """
    scans = _repartition_for_explode(texts).selectExpr(
        "*", "stack(2, true, text, false, reverse(text)) AS (from_front, reading)"
    )
    prefix_window = (
        Window.partitionBy("digest", "from_front")
        .orderBy("read")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        scans.selectExpr("*", f"{eval_once('length(text)')} AS length")
        .selectExpr(
            "*",
            "posexplode(array_append(regexp_extract_all(reading, '(?s).', 0), '')) AS (read, next)",
        )
        .selectExpr(
            "digest",
            "is_target",
            "from_front",
            "read",
            "next",
            "if(from_front, read, length - read) AS cut",
        )
        .withColumn(
            "stem",
            coalesce(bit_xor(xxhash64("read", "next")).over(prefix_window), lit(0)),
        )
    )
    next_char_bounds = {
        f"{side}_{agg_func.__name__}": (agg_func, expr(f"if({condition}, next, NULL)"))
        for side, condition in (("target", "is_target"), ("text", "NOT is_target"))
        for agg_func in (F.min, F.max)
    }
    other_side_differs = "if(is_target, next != text_min OR next != text_max, next != target_min OR next != target_max)"
    return (
        with_group_aggregates(
            prefixes, ["from_front", "stem"], "digest", next_char_bounds
        )
        .filter(other_side_differs)
        .groupBy("digest")
        .agg(
            expr("collect_list(cut) FILTER (WHERE from_front) AS front_forks"),
            expr("collect_list(cut) FILTER (WHERE NOT from_front) AS back_forks"),
        )
    )


def _hash_wildcard_patterns(branch_points: DataFrame) -> DataFrame:
    """Generate each string's patterns with one or two wildcards, as 128-bit hashes.

    Even slots are gaps between characters and odd slots are characters. A wildcard has ``slot DIV 2``
    characters before it, and the string resumes after ``(slot + 1) DIV 2``. The second wildcard may also
    directly follow the first, which is required when the common prefix and suffix overlap.
    """

    def filter_valid_slots(slots: str, min_slot: str) -> str:
        return f"array_distinct(filter({slots}, slot -> slot >= {min_slot} AND slot <= last_slot))"

    first_slots = filter_valid_slots(
        "flatten(transform(front_forks, cut -> array(2 * cut, 2 * cut + 1)))",
        min_slot="0",
    )
    suffix_slots = "flatten(transform(back_forks, cut -> array(2 * cut - 1, 2 * cut)))"
    second_slots = filter_valid_slots(
        f"array_append({suffix_slots}, first + 2 * (first % 2))",
        min_slot="first + first % 2",
    )
    with_first_slot = branch_points.selectExpr(
        "*", "2 * length(text) AS last_slot"
    ).selectExpr("*", f"explode({first_slots}) AS first")
    segments = (
        _repartition_for_explode(with_first_slot)
        .selectExpr("*", f"explode(array_append({second_slots}, int(NULL))) AS second")
        .selectExpr(
            "*", "(first + 1) DIV 2 AS resumed", "nvl(second, last_slot) AS stop"
        )
        .selectExpr(
            "digest",
            "target",
            "if(second IS NULL, 1, 2) AS distance",
            "left(text, first DIV 2) AS head",
            "substring(text, resumed + 1, stop DIV 2 - resumed) AS middle",
            "substring(text, (stop + 1) DIV 2 + 1) AS tail",
        )
    )
    hash_inputs = "octet_length(head), octet_length(tail), head, middle, tail"
    hash_exprs = (f"xxhash64({seed}, {hash_inputs}) AS hash_{seed}" for seed in (1, 2))
    return segments.selectExpr("digest", "target", "distance", *hash_exprs)
