"""Test consolidation shuffle volume and edge cases. All records are synthetic."""

from datetime import date

from bootroom.columns import RATINGS, TOTALS
from bootroom.plans.warehouse.consolidation import consolidate
from tests.support import (
    files,
    players,
    make_raw_table,
    collect_sorted_rows,
    settings,
    utc,
)

V1 = "200001"
DEFAULT_NUMERIC_VALUES = dict.fromkeys((*RATINGS, *TOTALS), "50")


def make_updates(spark, *messages):
    return make_raw_table(
        spark,
        "player_updates",
        [{"update_version": V1, **message} for message in messages],
    )


def sum_shuffle_metric(spark, metric_name, *source_dfs):
    """Consolidate the sources and sum the given Spark metric over all shuffles."""

    def sum_subtree_metric(node):
        node_value = (
            node.metrics().apply(metric_name).value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_value + sum(
            sum_subtree_metric(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        consolidated_df = consolidate(*source_dfs)
        consolidated_df.collect()
        return sum_subtree_metric(consolidated_df._jdf.queryExecution().executedPlan())


def test_player_rows_shuffle_size_per_cell_is_bounded(spark):
    shuffle_bytes = sum_shuffle_metric(
        spark,
        "dataSize",
        make_updates(spark),
        players(spark, [DEFAULT_NUMERIC_VALUES] * 100),
        files(spark),
    )
    assert 0 < shuffle_bytes / 100 < 76 * 16 + 200


def test_hot_key_shuffles_one_row_per_task(spark):
    players_df = players(
        spark, [{"id": "7", **DEFAULT_NUMERIC_VALUES}] * 2000
    ).coalesce(2)
    files_df = files(spark, "id,update_version,age\n" + f"7,{V1},20\n" * 2000)
    assert (
        0
        < sum_shuffle_metric(
            spark, "shuffleRecordsWritten", make_updates(spark), players_df, files_df
        )
        <= 4
    )


def test_records_with_null_or_duplicate_record_ids_are_counted_and_merged(spark):
    message = {"update_id": 5, "id": "7", "age": "30"}
    updates_df = make_updates(
        spark,
        message,
        message,
        {**message, "wage": "€3K"},
        {"update_id": None, "id": "7", "age": "31"},
    )
    duplicate_row = {"row_id": -5, "id": "7", "pac": "2", "full_name": " "}
    players_df = players(
        spark,
        [
            duplicate_row,
            duplicate_row,
            {"row_id": None, "id": "7", "pac": "1", "full_name": "A"},
        ],
    )
    files_df = files(spark, f"id,update_version,full_name,sho\n7,{V1},B,3")
    columns = ("age", "wage", "pac", "full_name", "sho")
    (consolidated_row,) = consolidate(updates_df, players_df, files_df).collect()
    assert [consolidated_row[name] for name in (*columns, "record_count")] == [
        30,
        3,
        2,
        "A",
        3,
        7,
    ]
    assert [consolidated_row.cell_sources[name] for name in columns] == [
        "updates",
        "updates",
        "rows",
        "rows",
        "files",
    ]


def test_keeps_single_source_records_and_drops_incomplete_keys(spark):
    updates_df = make_updates(
        spark,
        {"id": "1", "scraped_at": utc(2023, 1, 1), "team_contract": "2020 ~ 2021"},
        {"id": None},
    )
    blank_contract_row = {"id": "4", "team_contract": ' "" '}
    players_df = players(
        spark,
        [
            {"id": " 2", "team_contract": '"2020~2022"'},
            blank_contract_row,
            {"id": None},
            {"update_version": "x"},
        ],
    )
    files_df = files(
        spark,
        f"id,update_version,team_contract\n3,{V1},~ 2023\n,{V1},Free",
        "id",
        "",
        None,
    )
    consolidated_df = consolidate(updates_df, players_df, files_df).selectExpr(
        "*", "cell_sources.team_contract AS source"
    )
    assert collect_sorted_rows(
        consolidated_df,
        "id",
        "team_contract",
        "team_contract_end",
        "source",
        "record_count",
    ) == [
        ("1", "2020~2021", date(2021, 1, 1), "updates", 1),
        ("2", "2020~2022", date(2022, 1, 1), "rows", 1),
        ("3", "~2023", date(2023, 1, 1), "files", 1),
        ("4", None, None, None, 1),
    ]
    assert consolidate(make_updates(spark), players(spark, []), files(spark)).isEmpty()
