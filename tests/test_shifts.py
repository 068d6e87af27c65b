"""Tests for realigning records with shifted fields. The shifts are synthetic."""

import pytest

from bootroom.columns import SKILL_GROUPS, SKILLS, SOURCE_COLUMNS, SUMMARIES
from bootroom.plans.repair.shifts import realign_shifted_fields, realign_shifted_rows
from bootroom.sources.tables import read_player_rows
from tests.support import (
    get_executed_plan,
    make_raw_table,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def record():
    ratings = {name: 30 + index for index, name in enumerate((*SKILLS, *SUMMARIES))}
    totals = {
        total: sum(ratings[skill] for skill in group)
        for total, group in SKILL_GROUPS.items()
    }
    profile_values = (
        *(
            "7",
            "https://example.com/p",
            "200001",
            "https://example.com/p.png",
            "Ana Test",
            "A. Test",
            "21",
            "70",
            "75",
        ),
        *(
            "Test FC",
            "https://example.com/t",
            "https://example.com/t.png",
            "2019 ~ 2023",
            "123",
            "180cm",
            "75kg",
        ),
        *("Left", "71", "ST", "5", "Jul 1, 2019", None, "€2M", "€9K", "€4M"),
    )
    values = {
        **dict(zip(SOURCE_COLUMNS, profile_values)),
        **ratings,
        **totals,
        "total_stats": sum(totals.values()),
        "base_stats": sum(ratings[name] for name in SUMMARIES),
        **{"weak_foot": 3, "skill_moves": 4, "international_reputation": 1},
        **{"attacking_work_rate": "High", "defensive_work_rate": "Low"},
    }
    return [values[name] and str(values[name]) for name in SOURCE_COLUMNS]


def run_realignment(spark, records):
    raw_df = make_raw_table(
        spark, "player_rows", [dict(zip(SOURCE_COLUMNS, values)) for values in records]
    )
    rows = collect_sorted_rows(
        realign_shifted_fields(raw_df),
        "row_id",
        "shift",
        "shifted_from",
        *SOURCE_COLUMNS,
    )
    return [(shift, shifted_from, values) for _, shift, shifted_from, *values in rows]


# A shift to the right of this column produces no invalid values, so it can only be flagged as suspect.
LAST_STAR_SCORE_INDEX = SOURCE_COLUMNS.index("international_reputation")
SHIFT_POSITIONS = range(LAST_STAR_SCORE_INDEX)


def test_removes_duplicated_field(spark, record):
    results = run_realignment(
        spark, [record[: pos + 1] + record[pos:] for pos in SHIFT_POSITIONS]
    )
    assert [(shift, values) for shift, _, values in results] == [
        (1, [*record[:-1], None])
    ] * len(SHIFT_POSITIONS)
    assert all(
        shifted_from in SOURCE_COLUMNS[pos : pos + 2]
        for pos, (_, shifted_from, _) in enumerate(results)
    )


def test_removes_extra_leading_field(spark, record):
    results = run_realignment(
        spark, [[extra_value, *record] for extra_value in ("", None, "junk")]
    )
    assert results == [(1, "index", [*record[:-1], None])] * 3


def test_missing_field_leaves_no_misaligned_values(spark, record):
    for shift, _, values in run_realignment(
        spark,
        [
            record[:pos] + record[pos + 1 :]
            for pos in [*SHIFT_POSITIONS, LAST_STAR_SCORE_INDEX]
        ],
    ):
        assert shift == -1
        assert all(value in (original, None) for value, original in zip(values, record))
        assert values.count(None) <= 8


def test_flags_shift_in_summary_columns_as_suspect(spark, record):
    right_shifted = [
        record[: pos + 1] + record[pos:] for pos in range(LAST_STAR_SCORE_INDEX, 78)
    ]
    left_shifted = [
        record[:pos] + record[pos + 1 :] for pos in range(LAST_STAR_SCORE_INDEX + 1, 78)
    ]
    raw_df = make_raw_table(
        spark,
        "player_rows",
        [
            dict(zip(SOURCE_COLUMNS, values))
            for values in [record, *right_shifted, *left_shifted]
        ],
    )
    assert collect_sorted_rows(
        realign_shifted_fields(raw_df), "row_id", "shift", "tail_is_suspect"
    ) == [(row_id, 0, row_id > 1) for row_id in range(1, 13)]


def test_leaves_unshifted_dirty_records_unchanged(spark, record):
    with_placeholders = [
        "N/A" if index % 3 == 0 else value for index, value in enumerate(record)
    ]
    out_of_range = [
        "185" if name in ("crossing", "dribbling") else value
        for name, value in zip(SOURCE_COLUMNS, record)
    ]
    non_numeric_score = [
        *record[:LAST_STAR_SCORE_INDEX],
        "Low",
        *record[LAST_STAR_SCORE_INDEX + 1 :],
    ]
    records = [
        record,
        with_placeholders,
        out_of_range,
        non_numeric_score,
        record[:20] + [None] * 59,
        [None] * 79,
        list(SOURCE_COLUMNS),
    ]
    assert run_realignment(spark, records) == [(0, None, values) for values in records]


def test_realigns_sample_table_and_preserves_row_count(spark, data_dir):
    raw_df = read_player_rows(spark, data_dir)
    shift_by_row_id = dict(
        collect_sorted_rows(realign_shifted_rows(spark, data_dir), "row_id", "shift")
    )
    shifted_rows = collect_sorted_rows(
        raw_df.filter("international_reputation IN ('Low', 'Medium', 'High')"), "row_id"
    )
    assert len(shift_by_row_id) == raw_df.count()
    assert shifted_rows and all(
        shift_by_row_id[row_id] == 1 for (row_id,) in shifted_rows
    )
    assert sum(map(abs, shift_by_row_id.values())) <= 1.2 * len(shifted_rows) + 1


def test_column_rules_are_excluded_from_whole_stage_codegen(spark, tmp_path):
    make_raw_table(spark, "player_rows", [{}]).write.parquet(
        f"{tmp_path}/player_rows.parquet"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        plan_lines = get_executed_plan(
            realign_shifted_rows(spark, str(tmp_path))
        ).splitlines()
    codegen_flags = [
        "*" in line.partition("Project [")[0]
        for line in plan_lines
        if "Project [" in line and "RLIKE" in line
    ]
    assert codegen_flags and not any(codegen_flags)
