"""Tests comparing generic operators with brute-force results on skewed keys, ties and long chains."""

import itertools
import random
import statistics
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from bootroom.operators.components import component_roots
from bootroom.operators.edit_match import find_nearest_texts
from bootroom.operators.medians import bounded_medians, count_values, medians
from bootroom.operators.moments import compute_moments
from bootroom.operators.neighbours import nearest_neighbours
from bootroom.operators.pagerank import pagerank
from bootroom.operators.ranking import keep_latest
from bootroom.operators.skew import (
    join_lookup,
    bloom_semi_join,
    ensure_parallelism,
    with_group_stats,
    filter_duplicate_keys,
)
from tests.support import make_df, get_executed_plan, collect_sorted_rows, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_share(df):
    partition_sizes = Counter(
        collect_sorted_rows(df.select("*", spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture
def mostly_one_key(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5000 THEN id END AS key"
    )


def test_lookup_join_avoids_skew_on_hot_and_null_keys(spark, mostly_one_key):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = join_lookup(
            mostly_one_key,
            make_df(spark, "key BIGINT, name STRING", [(0, "a"), (4001, "b")]),
            ["key"],
            "id",
        )
        assert Counter(collect_sorted_rows(joined_df, "name")) == {
            ("a",): 4000,
            ("b",): 1,
            (None,): 1999,
        }
        assert largest_partition_share(joined_df) < 0.3


def test_group_stats_avoid_skew_on_hot_key(spark, mostly_one_key):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        stats_df = with_group_stats(mostly_one_key, ["key"], "id")
        assert collect_sorted_rows(
            stats_df.filter("id IN (3999, 4000, 5000)"), "id", "group_min", "group_size"
        ) == [
            (3999, 0, 4000),
            (4000, 4000, 1),
            (5000, None, None),
        ]
        assert largest_partition_share(stats_df) < 0.3


def test_duplicate_keys_are_prefiltered_before_shuffle_without_skew(
    spark, mostly_one_key
):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        duplicates_df = filter_duplicate_keys(mostly_one_key, ["key"], "id")
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(duplicates_df).split("Exchange hashpartitioning")[1]
        )
        assert collect_sorted_rows(duplicates_df, "id", "group_size") == [
            (row_id, 4000) for row_id in range(4000)
        ]
        assert largest_partition_share(duplicates_df) < 0.3


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 20), ["id"]
    )
    assert (
        filtered_df.filter("id % 20 = 0").count() == 5000 and filtered_df.count() < 6500
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        2 * ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        >= parallelism
    )


def test_keep_latest_preserves_whole_row_and_deduplicates_before_shuffle(spark):
    df = make_df(
        spark,
        "key INT, at INT, no INT, note STRING",
        [(1, None, 9, "a"), (1, 1, 2, None), (1, 1, 1, "b")],
    )
    latest_df = keep_latest(df, ["key"], ["at", "no"])
    assert "Partial" in get_executed_plan(latest_df).split("Exchange")[1]
    assert collect_sorted_rows(latest_df) == [(1, 1, 2, None)]


@pytest.mark.parametrize("method", [medians, bounded_medians])
def test_medians_match_statistics_module(spark, method):
    rng = random.Random(0)
    groups = [
        [5.0],
        [1.0, 1000.0],
        [-1.0, 0.0, 0.0, 1.0],
        [-float("inf"), 2.0, float("inf"), float("inf"), float("inf")],
        [7.0] * 500 + [rng.uniform(-1e9, 1e9) for _ in range(1000)],
        [2e9 + rng.randrange(1000) for _ in range(1000)],
        [rng.uniform(-3, 1) for _ in range(1001)],
    ]
    df = make_df(
        spark,
        "key INT, x DOUBLE",
        [(key, x) for key, values in enumerate([*groups, []]) for x in [*values, None]],
    )
    assert collect_sorted_rows(method(count_values(df, ["key"], "x"), ["key"])) == [
        (key, len(values), statistics.median_low(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(2000), 2000)
    chain = nodes[:300]
    star = nodes[300:1900]
    cycle = nodes[1900:1903]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.permutations(cycle, 2),
    ]
    roots_df = component_roots(
        make_df(spark, "node INT, other INT", [*edges, (nodes[-1], nodes[-1])])
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    )


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def nearest_by_brute_force(text, targets):
    distance, negated_id = min(
        (edit_distance(text, target_text), -target_id)
        for target_id, target_text in targets
    )
    return (text, distance, -negated_id) if distance <= 2 else (text, None, None)


def assert_nearest_matches(spark, targets, expected):
    texts_df = make_df(spark, "text STRING", expected)
    assert collect_sorted_rows(
        find_nearest_texts(texts_df, make_df(spark, "target INT, text STRING", targets))
    ) == sorted(expected)


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(5)):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("lengths", [(1, 2, 3, 5, 8, 12), (46, 47, 48, 49, 70)])
def test_fuzzy_match_agrees_with_brute_force(spark, lengths):
    rng, alphabet = random.Random(0), "ab?é👟"
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths] + [
        "a" * lengths[-1]
    ]
    targets = list(
        enumerate(
            [
                *base_texts,
                *(add_typos(rng, base_text, alphabet) for base_text in base_texts * 2),
            ]
        )
    )
    texts = {add_typos(rng, base_text, alphabet) for base_text in base_texts * 40}
    assert_nearest_matches(
        spark, targets, [nearest_by_brute_force(text, targets) for text in texts]
    )


def test_fuzzy_match_on_all_short_string_pairs_in_isolation(spark):
    """Use a disjoint alphabet per pair so that other strings cannot introduce extra branch points."""
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("ab", repeat=length)
    ]
    targets, expected = [], []
    for pair_id, pair in enumerate(itertools.product(words, repeat=2)):
        translation_table = {
            ord("a"): 0x4E00 + 3 * pair_id,
            ord("b"): 0x4E01 + 3 * pair_id,
        }
        text, target = (
            chr(0x4E02 + 3 * pair_id) * 3 + word.translate(translation_table)
            for word in pair
        )
        targets.append((pair_id, target))
        expected.append(nearest_by_brute_force(text, targets[-1:]))
    assert_nearest_matches(spark, targets, expected)


def test_fuzzy_match_handles_many_strings_with_long_common_prefix(spark):
    def make_name(target_id):
        return f"{'very ' * 20}long {target_id:04} name"

    targets = [(target_id, make_name(target_id)) for target_id in range(2000)]
    assert_nearest_matches(
        spark,
        targets,
        [(f"!{make_name(target_id)}!", 2, target_id) for target_id in range(2000)],
    )


def test_fuzzy_match_handles_null_targets_and_oversized_strings(spark):
    assert_nearest_matches(
        spark,
        [(None, "abc"), (7, "abd")],
        [("abc", 1, 7), ("abd" * 1_000_000, None, None)],
    )


def test_fuzzy_match_compares_long_strings_without_truncation(spark):
    base_text = "".join(random.Random(0).choices("abc", k=7000))
    texts = [f"x{base_text}y", f"x{base_text[:3000]}z{base_text[3000:]}y"]
    matches_df = find_nearest_texts(
        make_df(spark, "text STRING", zip(texts)),
        make_df(spark, "target INT, text STRING", [(1, base_text)]),
    )
    assert collect_sorted_rows(matches_df) == [(texts[0], 2, 1), (texts[1], None, None)]


def test_fuzzy_match_scales_linearly_with_string_length(spark):
    target_text, unrelated_text = (
        "".join(random.Random(seed).choices("abcé", k=200_000)) for seed in (1, 2)
    )
    start_time = time.monotonic()
    assert_nearest_matches(
        spark,
        [(1, target_text)],
        [
            (unrelated_text, None, None),
            (f"{target_text[:1000]}x{target_text[1000:-1]}", 2, 1),
        ],
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    ("graph", "edges_per_shard"),
    [
        ("one edge", 1000),
        ("two-cycle", 1000),
        ("chain", 1000),
        ("hub", 1000),
        ("hub", 20),
    ],
)
def test_pagerank_matches_linear_system_solution(spark, graph, edges_per_shard):
    rng = random.Random(0)
    edges = {
        "one edge": [(0, 1)],
        "two-cycle": [(0, 1), (1, 0)],
        "chain": [*itertools.pairwise(range(12)), (11, 10)],
        "hub": [(0, node) for node in range(1, 100)]
        + [tuple(rng.sample(range(80), 2)) for _ in range(400)],
    }[graph]
    num_nodes = max(map(max, edges)) + 1
    weights = np.zeros((num_nodes, num_nodes), int)
    for edge in edges:
        weights[edge] = rng.randint(1, 9)
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = make_df(
        spark,
        "source INT, target INT, weight BIGINT",
        [(*edge, weights[edge]) for edge in set(edges)],
    )
    nodes, weight_in, weight_out, scores = zip(
        *collect_sorted_rows(pagerank(edges_df, edges_per_shard=edges_per_shard))
    )
    assert (nodes, weight_in, weight_out) == (
        tuple(range(num_nodes)),
        tuple(weights.sum(axis=0)),
        tuple(row_sums.ravel()),
    )
    np.testing.assert_allclose(scores, expected, rtol=1e-7)


def test_pagerank_does_not_broadcast_tables(spark):
    edges_df = make_df(
        spark,
        "source INT, target INT, weight BIGINT",
        [(node, (node + 1) % 4, 2) for node in range(4)],
    )
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        np.testing.assert_allclose(
            collect_sorted_rows(pagerank(edges_df), "score"), [[0.25]] * 4, rtol=1e-7
        )


def test_moments_impute_nulls_with_column_mean(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((500, 3)) < 0.2, np.nan, rng.integers(-100, 100, (500, 3))
    )
    rows = [
        [None if np.isnan(value) else int(value) for value in row] for row in values
    ]
    moments = compute_moments(
        make_df(spark, "a INT, b INT, c INT", rows).repartition(5),
        ["a", "b", "c", "NULL"],
    )
    imputed = np.column_stack(
        [np.where(np.isnan(values), np.nanmean(values, axis=0), values), np.zeros(500)]
    )
    assert moments.count == 500
    np.testing.assert_allclose(moments.mean, imputed.mean(axis=0))
    np.testing.assert_allclose(moments.covariance, np.cov(imputed.T, bias=True))


def assert_valid_neighbours(neighbour_rows, ids, vectors, k=5, recall=0.9):
    """Check neighbour counts, distances, ordering and minimum recall, with no duplicates or self-matches."""
    index_by_id = {point_id: i for i, point_id in enumerate(ids)}
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    expected_count = min(k, len(ids) - 1)
    assert [row[:2] for row in neighbour_rows] == [
        (point_id, rank)
        for point_id in sorted(ids)
        for rank in range(1, expected_count + 1)
    ]
    hits = 0
    for point_id, rows in itertools.groupby(neighbour_rows, key=lambda row: row[0]):
        matches = [(distance, neighbour_id) for _, _, neighbour_id, distance in rows]
        true_distances = distances[index_by_id[point_id]]
        assert matches == sorted(
            {
                (true_distances[index_by_id[neighbour_id]], neighbour_id)
                for _, neighbour_id in matches
                if neighbour_id != point_id
            }
        )
        hits += sum(
            distance <= np.sort(true_distances)[expected_count]
            for distance, _ in matches
        )
    assert hits >= recall * len(neighbour_rows)


@pytest.mark.parametrize(
    ("distinct", "copies"), [(1, 0), (3, 0), (6, 0), (1, 30), (1000, 500)]
)
def test_nearest_neighbours_on_uniform_and_duplicate_points(spark, distinct, copies):
    vectors = np.random.default_rng(0).integers(0, 101, (distinct, 34))
    vectors = np.vstack([vectors, np.tile(vectors[0], (copies, 1))])
    ids = [str(i) for i in range(len(vectors))]
    points_df = make_df(
        spark, "id STRING, vector ARRAY<INT>", zip(ids, vectors.tolist())
    )
    assert_valid_neighbours(
        collect_sorted_rows(nearest_neighbours(points_df, 5, tile_points=40)),
        ids,
        vectors,
    )


@pytest.mark.parametrize(
    ("shape", "caution", "recall"),
    [("clusters", 1.5, 0.9), ("sheet", 1.5, 0.9), ("sheet", 6, 1)],
)
def test_nearest_neighbours_on_clustered_and_low_rank_points(
    spark, shape, caution, recall
):
    rng = np.random.default_rng(0)
    vectors = {
        "clusters": rng.integers(20, 80, (12, 34))[rng.integers(0, 12, 2000)]
        + rng.normal(0, 5, (2000, 34)),
        "sheet": 50 + rng.normal(0, 3, (2000, 3)) @ rng.normal(0, 3, (3, 34)),
    }[shape].astype(int)
    ids = [str(i) for i in range(len(vectors))]
    points_df = make_df(
        spark, "id STRING, vector ARRAY<INT>", zip(ids, vectors.tolist())
    )
    assert_valid_neighbours(
        collect_sorted_rows(nearest_neighbours(points_df, 5, caution)),
        ids,
        vectors,
        recall=recall,
    )
