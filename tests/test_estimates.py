"""Test that sketches and samples stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from bootroom import clean_table
from bootroom.columns import AMOUNTS, SOURCE_COLUMNS
from bootroom.plans.quality import profiling, rejections
from bootroom.sources.tables import read_player_rows
from tests.support import make_df, collect_sorted_rows

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sf0.01", "hostile"], indirect=True
)


def collect_raw_and_cleaned(spark, data_dir):
    raw_df = read_player_rows(spark, data_dir)
    return [
        df.toArrow().sort_by("row_id").to_pydict()
        for df in (raw_df, clean_table(raw_df))
    ]


def drop_nulls(values):
    return [value for value in values if value is not None]


@parametrize_tables
def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    raw, cleaned = collect_raw_and_cleaned(spark, tables)
    estimates = collect_sorted_rows(profiling.approx_distinct_values(spark, tables))
    assert [row[0] for row in estimates] == sorted(SOURCE_COLUMNS)
    for name, raw_count, cleaned_count, raw_distinct, cleaned_distinct in estimates:
        for table, count, distinct_count in (
            (raw, raw_count, raw_distinct),
            (cleaned, cleaned_count, cleaned_distinct),
        ):
            assert count == len(drop_nulls(table[name]))
            assert distinct_count == pytest.approx(
                len(set(drop_nulls(table[name]))), rel=0.05, abs=2
            )


def test_approx_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    raw_df = spark.range(300_000).selectExpr(
        "string(id) AS id", "'' AS full_name", "'x' AS age", "string(NULL) AS wage"
    )
    expected_distinct = pytest.approx(300_000, rel=0.03)
    assert collect_sorted_rows(profiling.estimate_distinct(raw_df)) == [
        ("age", 300_000, 0, 1, 0),
        ("full_name", 300_000, 300_000, 1, 1),
        ("id", 300_000, 300_000, expected_distinct, expected_distinct),
        ("wage", 0, 0, 0, 0),
    ]


@parametrize_tables
def test_approx_frequent_values_are_within_tolerance(spark, tables):
    raw = read_player_rows(spark, tables).toArrow().to_pydict()
    exact_counts = {name: Counter(drop_nulls(raw[name])) for name in SOURCE_COLUMNS}
    estimates = collect_sorted_rows(profiling.approx_frequent_values(spark, tables))
    for name, text, total, estimate in estimates:
        assert total == exact_counts[name].total()
        assert (
            abs(estimate - exact_counts[name][text])
            <= 0.01 * total
            <= exact_counts[name][text]
        )
    for name, value_counts in exact_counts.items():
        heavy_hitters = {
            (name, text)
            for text, count in value_counts.most_common(50)
            if count >= 0.02 * value_counts.total()
        }
        assert heavy_hitters <= {row[:2] for row in estimates}


def test_finds_frequent_value_in_high_cardinality_column(spark):
    raw_df = spark.range(200_000).selectExpr(
        "if(id % 50 = 0, '', if(id % 101 = 0, 'just rare', string(id))) AS text"
    )
    assert collect_sorted_rows(profiling.estimate_frequent_items(raw_df, ["text"])) == [
        ("text", "", 200_000, pytest.approx(4000, abs=400))
    ]


@parametrize_tables
def test_approx_money_quantiles_are_within_rank_tolerance(spark, tables):
    _, cleaned = collect_raw_and_cleaned(spark, tables)
    amounts = defaultdict(list)
    for name in AMOUNTS:
        for version, amount in zip(cleaned["update_version"], cleaned[name]):
            if version and amount:
                amounts[version, name].append(amount)
    estimates = collect_sorted_rows(profiling.approx_money_quantiles(spark, tables))
    assert [row[:3] for row in estimates] == [
        (*key, p) for key in sorted(amounts) for p in (10, 25, 50, 75, 90, 99)
    ]
    for version, name, percentile, count, amount in estimates:
        sorted_amounts = sorted(amounts[version, name])
        assert count == len(sorted_amounts)
        rank_tolerance = 0.005 * count + 1
        assert amount in {
            value
            for rank, value in enumerate(sorted_amounts, 1)
            if abs(rank - count * percentile / 100) <= rank_tolerance
        }


@parametrize_tables
def test_stratified_sample_covers_every_stratum_uniformly(spark, tables):
    raw, cleaned = collect_raw_and_cleaned(spark, tables)
    strata = defaultdict(list)
    for name in SOURCE_COLUMNS:
        for row_id, text, value in zip(raw["row_id"], raw[name], cleaned[name]):
            if text is not None:
                strata[name, "rejected" if value is None else "kept"].append(
                    (row_id, text)
                )
    sample = set(collect_sorted_rows(rejections.sample_cells_for_review(spark, tables)))
    assert Counter((row[0], row[2]) for row in sample) == {
        key: min(20, len(cells)) for key, cells in strata.items()
    }
    assert all(
        size == len(strata[name, outcome]) for name, _, outcome, _, size in sample
    )
    in_first_half = [
        strata[name, outcome].index((row_id, text)) < size / 2
        for name, row_id, outcome, text, size in sample
    ]
    assert 0.45 < sum(in_first_half) / len(in_first_half) < 0.55


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(row_id, str(row_id % 100)) for row_id in range(2000)]

    def draw_sample(rows, seed):
        return collect_sorted_rows(
            rejections.sample_cells(
                make_df(spark, "row_id BIGINT, age STRING", rows), size=3, seed=seed
            )
        )

    assert (
        draw_sample(rows, seed=1)
        == draw_sample(rows[::-1], seed=1)
        != draw_sample(rows, seed=2)
    )


def test_resamples_when_sample_is_too_small(spark):
    raw_df = make_df(
        spark,
        "row_id BIGINT, age STRING",
        [(row_id, str(row_id % 100)) for row_id in range(2000)],
    )
    sample = collect_sorted_rows(
        rejections.sample_cells(raw_df, size=9, seed=0, contenders=1)
    )
    assert len(sample) == 18 and sample == collect_sorted_rows(
        rejections.sample_cells(raw_df, size=9, seed=0)
    )
