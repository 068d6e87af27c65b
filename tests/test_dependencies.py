"""Test functional dependency profiling against brute force and check its shuffle size. All rows are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from bootroom.functions.sqltext import string_schema
from bootroom.operators import value_pairs
from bootroom.plans.quality.dependencies import profile_functional_dependencies
from tests.support import make_df, collect_sorted_rows, settings


def brute_force_dependency_stats(pairs):
    groups = defaultdict(Counter)
    for determinant, dependent in pairs:
        if determinant is not None and dependent is not None:
            groups[determinant][dependent] += 1
    pair_count = sum(group.total() for group in groups.values())
    mode_row_count = sum(max(group.values()) for group in groups.values())
    return (
        pair_count,
        len(groups),
        sum(len(group) > 1 for group in groups.values()),
        pair_count - mode_row_count,
    )


def sum_shuffle_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("common_values", [1, 40, 10_000])
def test_counts_match_brute_force_regardless_of_common_values_setting(
    spark, monkeypatch, common_values
):
    monkeypatch.setattr(value_pairs, "COMMON_VALUES", common_values)
    monkeypatch.setattr(value_pairs, "CELLS_PER_BUCKET", 3000)
    monkeypatch.setattr(value_pairs, "CELLS_PER_CHUNK", 1000)
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        "\0",
        "\1",
        "a",
        "A",
        "a\1",
        "\0" * 15,
        "\0" * 16,
        "x" * 15,
        "x" * 16,
        "é" * 8,
    ]
    value_pools = {
        "odd": edge_cases,
        "rare": [*edge_cases, *map(str, range(900))],
        "long": [f"https://example.com/{i}" for i in range(300)],
        "hot": ["hot"] * 500 + [None] * 100 + [str(i) * (i % 9) for i in range(400)],
        "none": [None],
    }
    column_values = {
        name: rng.choices(pool, k=2000) for name, pool in value_pools.items()
    }
    df = make_df(
        spark, string_schema(*column_values), zip(*column_values.values())
    ).repartition(3)
    expected = [
        (a, b, *brute_force_dependency_stats(zip(column_values[a], column_values[b])))
        for a, b in itertools.permutations(column_values, 2)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        assert [
            row[:-1]
            for row in collect_sorted_rows(
                profile_functional_dependencies(df, list(column_values))
            )
        ] == sorted(expected)


def test_shuffle_bytes_per_cell_pair_are_bounded(spark):
    cardinalities = [10**6] * 4 + [30] * 16
    df = spark.range(5000).selectExpr(
        *(
            f"pmod(hash(id, {i}), {cardinality}) AS c{i}"
            for i, cardinality in enumerate(cardinalities)
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        dependencies_df = profile_functional_dependencies(df, df.columns)
        pair_count = sum(row.pair_count for row in dependencies_df.collect()) // 2
        assert (
            0
            < sum_shuffle_bytes(dependencies_df._jdf.queryExecution().executedPlan())
            < 6 * pair_count
        )
