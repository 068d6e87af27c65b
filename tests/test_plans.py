"""Tests for column pruning and shuffle counts in physical query plans."""

import re

import pytest

from bootroom.catalog import discover_queries
from bootroom.plans.cleaning.deliveries import align_records
from bootroom.sources.delivered_files import OVERSIZED_BYTES, read_cells
from bootroom.sources.tables import read_table
from tests.support import get_executed_plan, settings

# Simulate a large table: many input splits and no automatic broadcast joins.
LARGE_TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2048",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.debug.maxToStringFields": "200",
}

# Query name -> (number of columns read by each scan, number of shuffles).
PLAN_BUDGETS = {
    "clean_player_table": ([82], 0),
    "clean_ratings": ([45], 0),
    "clean_money": ([4], 0),
    "select_column": ([1], 0),
    "totals_mismatches": ([50], 0),
    "cross_field_violations": ([10], 0),
    "recover_rejected_cells": ([5], 0),
    "realign_shifted_rows": ([82], 0),
    "find_broken_records": ([81], 0),
    "column_quality_report": ([79], 1),
    "approx_distinct_values": ([79], 1),
    "approx_frequent_values": ([79], 1),
    "approx_money_quantiles": ([4], 1),
    "report_columns_without_rule": ([2], 1),
    "deduce_cells_from_totals": ([50], 0),
    "discover_column_dependencies": ([26], 3),
    "team_directory": ([5], 2),
    "team_squad_summary": ([9], 2),
    "top_players_by_position": ([9], 2),
    "fill_gaps_from_history": ([9], 2),
    "player_team_history": ([4], 2),
    "player_version_changes": ([79], 2),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_match_plan_budget(spark, data_dir, name):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_executed_plan(discover_queries()[name](spark, data_dir))
    scan_column_counts = [
        len(columns.split(","))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert (scan_column_counts, len(re.findall(r"\bExchange\b", plan))) == PLAN_BUDGETS[
        name
    ]


@pytest.mark.parametrize("read", [read_cells, align_records])
def test_only_oversized_delivered_files_are_shuffled(spark, data_dir, read):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_executed_plan(read(read_table(spark, data_dir, "player_files")))
    regular_plan, oversized_plan, _ = plan.split("FileScan")
    assert "Exchange" not in regular_plan and f"<= {OVERSIZED_BYTES}" in regular_plan
    assert f"> {OVERSIZED_BYTES}" in oversized_plan.partition("Exchange")[2]
