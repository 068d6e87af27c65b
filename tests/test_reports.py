"""Tests for reports, history tables and data repairs on small, hand-verifiable datasets."""

import pytest

from bootroom.columns import SOURCE_COLUMNS
from bootroom.plans.quality import consistency, profiling, structure
from bootroom.plans.repair import gaps, identities
from bootroom.plans.reports.players import join_sheets_as_of, find_pareto_frontier
from bootroom.plans.warehouse import history
from tests.support import make_raw_table, records, collect_sorted_rows, utc


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_pareto_frontier_retains_ties(spark, broadcast_rows):
    tied_rows = [("ST", "80", "€5M", "25"), ("st", "80", "€5000K", "25")]
    frontier_rows = [*tied_rows, ("ST", "60", "€9M", "16"), ("GK", "1", "€9M", "65")]
    excluded_rows = [
        ("ST", "79", "€5M", "25"),
        ("ST", "80", "€6M", "25"),
        ("ST", "80", "€5M", "26"),
        ("ST", "99", "€0", "16"),
    ]
    raw_df = records(
        spark, "best_position overall_rating value age", frontier_rows + excluded_rows
    )
    assert collect_sorted_rows(find_pareto_frontier(raw_df, broadcast_rows), "id") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_as_of_join_matches_latest_record_through_end_of_utc_day(spark):
    timestamps = [
        utc(2020, 7, 1, 23, 59, 59),
        utc(2020, 7, 1, 23, 59, 59),
        utc(2020, 7, 2),
        utc(2020, 7, 1),
        None,
    ]
    raw_df = records(
        spark, "id scraped_at", [("7", timestamp) for timestamp in timestamps]
    )
    sheet_dates = ["Jun 30, 2020", "Jul 1, 2020", "Jul 9, 2020", None]
    sheets_df = make_raw_table(
        spark,
        "scout_sheets",
        [{"id": "7", "date": sheet_date} for sheet_date in sheet_dates],
    )
    assert collect_sorted_rows(
        join_sheets_as_of(sheets_df, raw_df), "sheet_id", "row_id"
    ) == [(1, None), (2, 2), (3, 3), (4, None)]


def test_team_spells_ignore_blank_teams_and_restart_on_rejoining(spark):
    teams = ["A", " ", "A", "B", "A"]
    raw_df = records(
        spark,
        "id update_version team_name",
        [("7", f"00000{version}", team) for version, team in enumerate(teams)],
    )
    assert collect_sorted_rows(history.compute_team_spells(raw_df).drop("id")) == [
        ("000000", "000002", "A", "000003", 2),
        ("000003", "000003", "B", "000004", 1),
        ("000004", "000004", "A", None, 1),
    ]


def test_identity_resolution_links_ids_transitively(spark):
    url_a = "http://example.com/1"
    url_b = "http://example.com/2"
    identity_rows = [
        ("9", "Ana", url_a),
        ("8", "ANA", url_a),
        ("8", "Bo", url_b),
        ("10", "bo", url_b),
        ("1", "Ana", url_b),
    ]
    raw_df = records(
        spark,
        "id full_name picture_url",
        [*identity_rows, ("2", "", url_a), ("3", "", url_a), ("4", "Ana", None)],
    )
    assert collect_sorted_rows(
        identities.resolve_identities(raw_df).filter("id_count > 1")
    ) == [("10", "10", 3), ("8", "10", 3), ("9", "10", 3)]


def test_imputation_falls_back_from_position_median_to_global_median(spark):
    observed_rows = [
        ("GK", "10"),
        ("gk", "20"),
        (None, "30"),
        (None, "40"),
        (None, "50"),
    ]
    raw_df = records(
        spark,
        "best_position pac",
        [*observed_rows, ("GK", None), ("ST", None), (None, "x")],
    )
    imputed_df = gaps.fill_with_position_medians(raw_df).filter("imputed_count > 0")
    assert collect_sorted_rows(imputed_df, "id", "pac", "sho") == [
        ("6", 10, None),
        ("7", 30, None),
        ("8", 30, None),
    ]


def test_values_equal_after_cleaning_do_not_conflict(spark):
    raw_df = records(
        spark,
        "id wage preferred_foot",
        [("7", "€1M", "Left"), ("7 ", "€1000K", "LEFT"), ("7", None, None)],
    )
    assert collect_sorted_rows(consistency.find_conflicting_values(raw_df)) == [
        ("7", "200001", "preferred_foot", 2, 3)
    ]


def test_summary_stats_are_exact_for_large_values_with_low_variance(spark):
    raw_df = records(
        spark, "index", [("2147483645",), ("2147483646",), ("2147483647",), (None,)]
    )
    stats_df = profiling.describe_numeric_columns(raw_df, ["index", "age"])
    assert collect_sorted_rows(
        stats_df,
        "column_name",
        "value_count",
        "null_count",
        "median_value",
        "stddev_value",
    ) == [
        ("age", 0, 4, None, None),
        ("index", 3, 1, 2147483646, 1),
    ]


def test_detects_empty_header_and_truncated_records(spark):
    truncated_rows = [
        ["1"] * (79 - missing_count) + [None, "", "  "] * 26
        for missing_count in (1, 2, 3, 4, 5, 6, 78)
    ]
    well_formed_rows = [["1"] * 79, [None] * 78 + ["1"]]
    rows = [
        [None] * 79,
        [""] * 79,
        ["  "] * 79,
        SOURCE_COLUMNS,
        *truncated_rows,
        *well_formed_rows,
    ]
    malformed_df = structure.find_malformed_records(
        records(spark, " ".join(SOURCE_COLUMNS), rows)
    )
    assert collect_sorted_rows(malformed_df.drop("load_date")) == [
        *((row_id, "empty", None, 79, True) for row_id in (1, 2, 3)),
        (4, "header_copy", "phy", 0, True),
        (5, "cut_short", "def_", 1, False),
        (6, "cut_short", "dri", 2, False),
        (7, "cut_short", "pas", 3, False),
        (8, "cut_short", "sho", 4, False),
        (9, "cut_short", "pac", 5, False),
        (10, "cut_short", "international_reputation", 6, True),
        (11, "cut_short", "index", 78, True),
    ]
