"""Test tie-breaking, null handling and boundaries in audits and reports against hand-computed expected values."""

from datetime import date

from pytest import approx

from bootroom import clean_table
from bootroom.columns import SKILL_GROUPS
from bootroom.plans.models import skills
from bootroom.plans.quality import consistency, profiling, rejections
from bootroom.plans.quality.dependencies import profile_functional_dependencies
from bootroom.plans.repair import gaps
from bootroom.plans.repair.deduction import deduce_cells
from bootroom.plans.reports import teams, transfers
from bootroom.plans.reports.players import (
    get_top_players_by_position,
    summarise_by_position_and_age,
)
from bootroom.plans.warehouse import history
from bootroom.plans.warehouse.consolidation import consolidate
from tests.support import players, make_raw_table, records, collect_sorted_rows, utc

V1, V2, V3 = "200001", "200002", "210001"


def test_column_quality_does_not_count_blank_strings_as_missing(spark):
    raw_df = records(
        spark,
        "age full_name",
        [("20", ""), ("", "  "), ("15", None), ("x", "A"), (None, None)],
    )
    report_df = rejections.compute_column_quality(raw_df)
    assert report_df.count() == 79
    assert collect_sorted_rows(
        report_df.filter("column_name IN ('age', 'full_name', 'pac')")
    ) == [
        ("age", 1, 3, 1, 0.75),
        ("full_name", 2, 0, 3, 0),
        ("pac", 5, 0, 0, None),
    ]


def test_list_rejections_reports_reason_per_cell(spark):
    cases = [
        ("pac", "  ", "blank"),
        ("pac", "\t", "format"),
        ("pac", " 101", "range"),
        ("pac", "1000", "format"),
        ("age", "15", "range"),
        ("age", "5", "format"),
        ("height", "241cm", "range"),
        ("total_skill", "2147483648", "range"),
        ("joined", "Feb 29, 2021", "format"),
    ]
    raw_df = players(
        spark,
        [
            *({name: text} for name, text, _ in cases),
            {"pac": "100", "full_name": " ", "age": "16"},
        ],
    )
    assert collect_sorted_rows(rejections.list_rejections(raw_df)) == [
        (row_id, *case) for row_id, case in enumerate(cases, 1)
    ]


def test_rejected_values_rank_by_count_then_code_point(spark):
    raw_df = records(spark, "pac", zip([*"zzzzz", *"abcdefghi", "B", "", "50", None]))
    assert collect_sorted_rows(
        rejections.get_top_rejected_values(raw_df).drop("column_name")
    ) == [
        (1, "z", 5, 5 / 16),
        *(
            (rank, text, 1, 1 / 16)
            for rank, text in enumerate(["", "B", *"abcdefg"], 2)
        ),
    ]


def test_text_patterns_preserve_spaces_and_use_min_value_as_example(spark):
    raw_df = records(
        spark, "wage", zip(["€67.5M", "€1.25k", "€9.0K", " €5", "", "été 9９", None])
    )
    assert collect_sorted_rows(
        profiling.profile_text_patterns(raw_df)
        .filter("column_name = 'wage'")
        .drop("column_name")
    ) == [
        ("", 1, 1, ""),
        (" €9", 1, 0, " €5"),
        ("a 9９", 1, 1, "été 9９"),
        ("€9.9a", 3, 1, "€1.25k"),
    ]


def test_proposed_limits_are_inclusive(spark):
    rows = [
        ("14", "0", "149cm"),
        ("15", "1", "150cm"),
        ("50", "99", "210cm"),
        ("51", "100", "211cm"),
        ("015", "x"),
    ]
    impact_df = rejections.compare_limits(
        records(spark, "age pac height", rows), rejections.PROPOSED_LIMITS
    )
    assert impact_df.count() == 50
    expected = [("age", 2, 2, 1, 1), ("height", 4, 2, 0, 2), ("pac", 4, 2, 0, 2)]
    assert collect_sorted_rows(impact_df.filter("kept_before > 0")) == expected


def test_totals_are_checked_only_when_complete_and_may_exceed_32_bits(spark):
    components = {"marking": "1", "standing_tackle": "2", "sliding_tackle": "3"}
    overflow_row = {**dict.fromkeys(SKILL_GROUPS, "2000000000"), "total_stats": "1"}
    rows = [
        {**components, "total_defending": "6.9"},
        {**components, "total_defending": "7"},
    ]
    raw_df = players(spark, [*rows, {**rows[1], "marking": "x"}, overflow_row])
    assert collect_sorted_rows(
        consistency.find_total_mismatches(clean_table(raw_df))
    ) == [
        (2, "total_defending", 7, 6),
        (4, "total_stats", 1, 14_000_000_000),
    ]


def test_equal_values_and_nulls_pass_consistency_checks(spark):
    columns = "overall_rating potential growth best_overall team_contract joined loan_date_end value release_clause"
    boundary_row = (
        "70",
        "70",
        "0",
        "70",
        "2020~2020",
        "Jul 1, 2020",
        "Jul 1, 2020",
        "€1M",
        "€1000K",
    )
    invalid_row = (
        "70",
        "69",
        "0",
        "69",
        "2021~2020",
        "Jul 2, 2020",
        "Jul 1, 2020",
        "€1M",
        "€990K",
    )
    partial_row = (None, "1", "9", "1", "2021~", None, "Jul 1, 2020", "€1M", "€0")
    violations_df = consistency.find_check_violations(
        clean_table(records(spark, columns, [boundary_row, invalid_row, partial_row]))
    )
    checks = "best_below_overall clause_below_value contract_reversed growth_mismatch loan_before_joined"
    assert collect_sorted_rows(violations_df) == [
        (2, name) for name in [*checks.split(), "potential_below_overall"]
    ]


def test_drift_is_max_distance_between_empirical_cdfs(spark):
    baseline_rows = [
        (player_id, V1, pac)
        for player_id, pac in zip("11234", ["99", "0", "20", "30", "100"])
    ]
    raw_df = records(
        spark,
        "id update_version pac",
        [*baseline_rows, ("1", V2, "30"), ("2", V2, "30"), ("1", V3, "x")],
    )
    drift_df = consistency.compute_distribution_drift(raw_df, ["pac"])
    assert collect_sorted_rows(drift_df) == [
        (V2, "pac", V1, 2, 4, 0.5),
        (V3, "pac", V2, 0, 2, None),
    ]


def test_outliers_differ_from_lower_median_by_more_than_32x(spark):
    wages = ["€1K", "€2K", "€64K", "€65K", "€2048K", "€2049K", "€0", "€0"]
    raw_df = records(
        spark,
        "overall_rating wage",
        [*(("70", wage) for wage in wages), (None, "€1"), ("71", "€9M")],
    )
    assert collect_sorted_rows(consistency.find_amount_outliers(raw_df)) == [
        (1, "wage", "1", 70, 1, 64),
        (6, "wage", "6", 70, 2049, 64),
    ]


def test_forward_fill_uses_last_non_null_value_after_deduplication(spark):
    rows = [
        ("7", V1, "170cm", "Left"),
        ("7", V1, "180cm", None),
        ("7", V3, "x", None),
        ("7", V2, None, "Right"),
    ]
    raw_df = records(
        spark,
        "id update_version height preferred_foot",
        [*rows, ("007", V3, None, None)],
    )
    assert collect_sorted_rows(
        gaps.forward_fill(raw_df),
        "id",
        "update_version",
        "height",
        "preferred_foot",
        "filled_count",
    ) == [
        ("007", V3, None, None, 0),
        ("7", V1, 180, None, 0),
        ("7", V2, 180, "Right", 1),
        ("7", V3, 180, "Right", 2),
    ]


def test_late_arriving_older_version_does_not_replace_latest_record(spark):
    rows = [
        ("7", V2, "20"),
        ("7 ", V2, None),
        ("7", V1, "19"),
        ("007", V1, "30"),
        ("x", V3, "40"),
    ]
    latest_df = history.get_latest_records(
        records(spark, "id update_version age", rows), ["age"]
    )
    assert collect_sorted_rows(latest_df) == [
        ("007", 4, V1, 30, V1, 1, False),
        ("7", 2, V2, None, V1, 2, True),
    ]


def test_change_log_compares_cleaned_values_with_null_safe_equality(spark):
    rows = [
        ("7", V1, "1", "70", "€1M", "Left"),
        ("7", V2, "2", "1", None, None),
        ("7", V2, "3", "070", "€1000K", "Left"),
        ("7", V3, "4", "68", None, "LEFT"),
    ]
    raw_df = records(
        spark, "id update_version index overall_rating wage preferred_foot", rows
    )
    assert collect_sorted_rows(history.build_change_log(raw_df)) == [
        ("7", V3, V2, 3, "overall_rating,preferred_foot,wage", -2)
    ]


def test_team_dimension_selects_urls_by_frequency_then_code_point(spark):
    url_a, url_b = "http://a.com", "http://b.com"
    rows = [
        ("T", "1", V2, url_b, url_b),
        (" T", "1", V1, url_b, url_a),
        ("T", None, "x", url_a, "x"),
        ("T", "2", V1, None, "x"),
    ]
    other_rows = [("t", None, None, None, None), (" ", "3", V1, url_a, url_a)]
    raw_df = records(
        spark,
        "team_name id update_version team_profile_url team_picture_url",
        rows + other_rows,
    )
    assert collect_sorted_rows(history.build_team_dimension(raw_df)) == [
        ("T", url_b, url_a, V1, V2, 2, 4),
        ("t", None, None, None, None, 0, 1),
    ]


def test_squad_summary_includes_zeros_and_skips_nulls_and_superseded_records(spark):
    squad_rows = [
        ("1", "T", "20", "€0", "Jul 1, 2020"),
        ("2", "T", "25", "€1.5M", "soon"),
        ("3", "T", None, None, None),
    ]
    former_player_rows = [("4", "T", "60", "€9M", None), ("4", "", "60", "€9M", None)]
    raw_df = records(
        spark, "id team_name age value loan_date_end", squad_rows + former_player_rows
    )
    assert collect_sorted_rows(teams.summarise_squads(raw_df)) == [
        (V1, "T", 3, 1, 22.5, None, 1.5, None)
    ]


def test_league_rollup_uses_latest_page_per_team(spark):
    pages = [
        ("A", "North", "Old"),
        (" A ", "North", "First"),
        ("B", "North", None),
        ("", "South", "First"),
    ]
    pages = make_raw_table(
        spark,
        "team_pages",
        [dict(zip(("team_name", "country", "league"), page)) for page in pages],
    )
    raw_df = records(
        spark,
        "team_name value",
        [("A", "€1M"), ("A", "€2M"), ("B", None), ("a", "€4M"), ("", None)],
    )
    assert collect_sorted_rows(
        teams.roll_up_leagues(raw_df, pages).drop("update_version")
    ) == [
        ("all", None, None, 5, 3, 7),
        ("country", None, None, 2, 1, 4),
        ("country", "North", None, 3, 2, 3),
        ("league", None, None, 2, 1, 4),
        ("league", "North", None, 1, 1, None),
        ("league", "North", "First", 2, 1, 3),
    ]


def test_top_players_break_ties_by_potential_then_lexicographic_id(spark):
    tied_rows = [
        ("1", "st", "80", None),
        ("9", "ST", "80", "85"),
        ("10", "St", "80", "85"),
        ("5", "ST", "80", "86"),
    ]
    lower_rated_rows = [(f"2{i}", "ST", f"7{i}", "99") for i in range(7)]
    raw_df = records(
        spark,
        "id best_position overall_rating potential",
        [*tied_rows, *lower_rated_rows, ("3", "GK", None, "99")],
    )
    expected_ids = ["5", "10", "9", "1", "26", "25", "24", "23", "22", "21"]
    assert collect_sorted_rows(
        get_top_players_by_position(raw_df), "rank_no", "id"
    ) == list(enumerate(expected_ids, 1))


def test_position_and_age_summary_uses_median_of_positive_values(spark):
    rows = [
        ("1", V1, "gk", "60", "€1M"),
        ("1", V2, "GK", None, "€2M"),
        ("2", V1, "GK", "65", "€0"),
        ("3", V1, "?"),
    ]
    raw_df = records(
        spark,
        "age id update_version best_position overall_rating value",
        [("20", *row) for row in rows],
    )
    assert collect_sorted_rows(summarise_by_position_and_age(raw_df)) == [
        ("GK", 20, 3, 2, 62.5, None, 1.5)
    ]


def test_contract_expiry_accumulates_by_end_year_including_reversed_ranges(spark):
    rows = [
        ("2025~2020", None),
        ("~2022", "€1M"),
        ("2019 ~ 2022", "€2M"),
        ("2019~2023", "€0"),
        ("Free", "€9M"),
    ]
    raw_df = records(
        spark, "team_name team_contract value", [("T", *row) for row in rows]
    )
    expiry_df = teams.summarise_contract_expiry(raw_df).drop(
        "update_version", "team_name"
    )
    assert collect_sorted_rows(expiry_df) == [
        (2020, 1, None, 0.25),
        (2022, 2, 3, 0.75),
        (2023, 1, 0, 1),
    ]


def test_transfers_skip_versions_without_team_and_use_post_transfer_value(spark):
    team_history = [
        ("A", "€9M"),
        ("", "€9M"),
        ("B", "€1M"),
        ("B", "€9M"),
        ("A", None),
        ("B", "€2M"),
    ]
    rows = [("7", f"20000{i}", *row) for i, row in enumerate(team_history)]
    raw_df = records(spark, "id update_version team_name value", rows)
    assert collect_sorted_rows(transfers.count_transfers(raw_df)) == [
        ("A", "B", 2, 1, 3),
        ("B", "A", 1, 1, None),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    raw_df = records(
        spark,
        "curve vision volleys",
        [("1", "1", "5"), ("2", "3", None), ("3", "2", "5"), ("9", None, "5")],
    )
    assert collect_sorted_rows(
        skills.compute_correlations(clean_table(raw_df), ["volleys", "vision", "curve"])
    ) == [
        ("curve", "vision", 3, approx(0.5)),
        ("curve", "volleys", 3, None),
        ("vision", "volleys", 2, None),
    ]


def test_deduction_is_transitive_and_skips_conflicting_or_out_of_range_values(spark):
    known_values = {
        **dict.fromkeys(list(SKILL_GROUPS)[:5], "100"),
        **dict.fromkeys(SKILL_GROUPS["total_goalkeeping"], "10"),
    }
    tackles = {"standing_tackle": "20", "sliding_tackle": "30"}
    transitive_row = {
        **known_values,
        **tackles,
        "total_stats": "640",
        "marking": "junk",
    }
    conflicting_row = {**transitive_row, "total_goalkeeping": "50", "marking": "41"}
    boundary_rows = [
        {**tackles, "total_defending": total} for total in ("49", "50", "150", "151")
    ]
    deduced_df = deduce_cells(
        clean_table(players(spark, [transitive_row, conflicting_row, *boundary_rows]))
    )
    assert collect_sorted_rows(
        deduced_df.selectExpr("row_id", "inline(deduced_cells)")
    ) == [
        (1, "marking", 40),
        (1, "total_defending", 90),
        (1, "total_goalkeeping", 50),
        (4, "marking", 0),
        (5, "marking", 100),
    ]
    assert collect_sorted_rows(
        deduced_df.filter("row_id < 3"), "marking", "total_defending"
    ) == [(40, 90), (41, None)]


def test_functional_dependencies_count_rows_differing_from_group_mode(spark):
    rows = [
        ("A", "20"),
        ("A", "20"),
        ("A", "21"),
        ("", "21"),
        ("", "21"),
        ("a", "22"),
        ("A", None),
    ]
    dependencies_df = profile_functional_dependencies(
        clean_table(records(spark, "team_name age", rows)), ["team_name", "age", "wage"]
    )
    assert collect_sorted_rows(dependencies_df.filter("determinant != 'wage'")) == [
        ("age", "team_name", 6, 3, 1, 1, approx(2 / 3)),
        ("age", "wage", 0, 0, 0, 0, None),
        ("team_name", "age", 6, 3, 1, 1, approx(2 / 3)),
        ("team_name", "wage", 0, 0, 0, 0, None),
    ]


def test_consolidate_coalesces_each_column_by_source_priority(spark):
    key = {"id": "7", "update_version": V1}
    timestamped_update = {
        **key,
        "update_id": 1,
        "scraped_at": utc(2023, 1, 1),
        "age": "21",
        "wage": "junk",
        "team_name": " ",
    }
    updates_df = make_raw_table(
        spark,
        "player_updates",
        [
            timestamped_update,
            timestamped_update,
            {**key, "age": "22", "team_contract": "Free"},
        ],
    )
    players_df = players(
        spark,
        [
            {**key, "wage": "€1K", "team_contract": "2019~2023"},
            {**key, "wage": "€2K", "age": "23"},
        ],
    )
    files = [
        (utc(2023, 2, 1), f"id,update_version,team_name\n7,{V1},A\n7,{V1},B"),
        (utc(2023, 1, 1), "id,pac\n7,1"),
    ]
    files = make_raw_table(
        spark,
        "player_files",
        [{"landed_at": landed_at, "content": content} for landed_at, content in files],
    )
    consolidated_row = consolidate(updates_df, players_df, files).first()
    columns = ("age", "wage", "team_name", "team_contract", "pac")
    assert [consolidated_row[name] for name in columns] == [21, 2, "B", "Free", None]
    assert [consolidated_row.cell_sources[name] for name in columns] == [
        "updates",
        "rows",
        "files",
        "updates",
        None,
    ]
    assert (consolidated_row.team_contract_end, consolidated_row.record_count) == (
        None,
        6,
    )
    assert consolidate(
        updates_df.limit(0), players_df, files
    ).first().team_contract_end == date(2023, 1, 1)
