"""Test cleaning rule selection by column name and the resulting query plans."""

from collections import Counter
from datetime import date

import pytest

from bootroom import clean_column, clean_table, columns_without_rule, select_columns
from bootroom.columns import SOURCE_COLUMNS
from bootroom.sources.tables import read_player_rows
from tests.support import make_df, get_executed_plan, collect_sorted_rows


def test_cleaned_full_export_has_expected_schema(spark, data_dir):
    cleaned_df = clean_table(read_player_rows(spark, data_dir).select(*SOURCE_COLUMNS))
    assert cleaned_df.columns == [
        *SOURCE_COLUMNS,
        "team_contract_start",
        "team_contract_end",
    ]
    assert Counter(dtype for _, dtype in cleaned_df.dtypes) == {
        "int": 58,
        "string": 14,
        "float": 5,
        "date": 4,
    }


def test_unknown_columns_are_logged_and_left_unchanged(spark, caplog):
    raw_df = make_df(
        spark,
        "Age STRING, def STRING, `a.b ``c``` STRING, def_ STRING",
        [(" 9 ", " 9 ", " 9 ", " 9 ")],
    )
    assert collect_sorted_rows(clean_table(raw_df)) == [(" 9 ", " 9 ", " 9 ", 9)]
    assert columns_without_rule(raw_df.columns) == ["Age", "def", "a.b `c`"]
    assert "['Age', 'def', 'a.b `c`']" in caplog.text
    assert collect_sorted_rows(select_columns(raw_df, "a.b `c`")) == [(" 9 ",)]


def test_duplicate_and_fully_invalid_rows_are_preserved(spark):
    raw_df = make_df(
        spark,
        "age STRING, id STRING",
        [("20", "1"), ("20", "1"), ("x", "y"), (None, None)],
    )
    assert collect_sorted_rows(clean_table(raw_df)) == [
        (None, None),
        (None, None),
        (20, "1"),
        (20, "1"),
    ]


@pytest.mark.parametrize("spelling", ["team_contract_end", "Team_Contract_End"])
def test_derived_column_overwrites_existing_column_in_place(spark, spelling):
    cleaned_df = clean_table(
        make_df(
            spark,
            f"{spelling} STRING, team_contract STRING",
            [("summer", "2019 ~ 2023")],
        )
    )
    assert cleaned_df.columns == [
        "team_contract_end",
        "team_contract",
        "team_contract_start",
    ]
    assert collect_sorted_rows(cleaned_df) == [
        (date(2023, 1, 1), "2019~2023", date(2019, 1, 1))
    ]


def test_non_string_columns_are_cast_to_string_before_cleaning(spark):
    assert collect_sorted_rows(
        clean_table(make_df(spark, "age INT, id BIGINT", [(15, 7), (30, -1)]))
    ) == [(None, "7"), (30, None)]


def test_clean_column_cleans_only_requested_column(spark, caplog):
    raw_df = make_df(
        spark, "wage STRING, age STRING, note STRING", [("€1.5M", " 20 ", "x")]
    )
    assert collect_sorted_rows(clean_column(raw_df, "wage")) == [(1500, " 20 ", "x")]
    assert not caplog.text
    assert clean_column(raw_df, "note") is raw_df
    assert "note" in caplog.text
    with pytest.raises(ValueError, match="height"):
        clean_column(raw_df, "height")


def test_cleaning_is_single_projection_without_shuffle_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(clean_table(read_player_rows(spark, data_dir)))
    assert plan.count("Project") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_cleaning_allows_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_executed_plan(
        clean_table(read_player_rows(spark, data_dir))
        .filter("row_id > 5")
        .select("age", "pac")
    )
    assert "ReadSchema: struct<row_id:bigint,age:string,pac:string>" in plan
    assert "GreaterThan(row_id,5)" in plan


@pytest.mark.parametrize("dropped", [[], ["phy"]])
def test_huge_method_limit_excludes_generated_methods_too_large_to_jit_compile(
    spark, data_dir, dropped
):
    cleaned_df = clean_table(read_player_rows(spark, data_dir)).drop(*dropped)
    max_method_size = (
        cleaned_df._jdf.queryExecution()
        .debug()
        .codegenToSeq()
        .head()
        ._3()
        .maxMethodCodeSize()
    )
    assert (
        int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        <= 8000
        < max_method_size
    )
