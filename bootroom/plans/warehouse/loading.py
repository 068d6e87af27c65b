"""Load cleaned records into warehouse tables. Every job is safe to rerun after an interruption."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from bootroom.columns import FEED_COLUMNS, SOURCE_COLUMNS
from bootroom.functions.sqltext import literal
from bootroom.operators.cleaning import clean_table
from bootroom.operators.snapshots import (
    current_players,
    get_latest_updates,
    get_snapshots,
)
from bootroom.plans.cleaning.whole_tables import pack_ratings
from bootroom.sources.published import PublishedTable
from bootroom.sources.scratch import new_scratch_path
from bootroom.sources.tables import (
    read_player_rows,
    read_player_rows_repartitioned,
    read_table,
)

logger = logging.getLogger(__name__)


def publish_snapshots(
    raw_df: DataFrame, path: str, version: str | None = None
) -> PublishedTable:
    """Publish one cleaned row per player and version, partitioned by version.

    Overwrites the partitions for the versions in ``raw_df``, or just ``version``; all others are untouched.
    """
    table = PublishedTable(raw_df.sparkSession, path, partition_by="update_version")
    snapshots = get_snapshots(raw_df, *SOURCE_COLUMNS)
    snapshots = (
        snapshots
        if version is None
        else snapshots.filter(col("update_version") == version)
    )
    # Rebalance to avoid small files: otherwise every task would write a file for every version.
    table.publish(snapshots.hint("rebalance", "update_version"))
    return table


def _load_date_filter(load_dates: list[str]) -> Column:
    date_literals = ", ".join(f"date({literal(load_date)})" for load_date in load_dates)
    return expr(f"load_date IN ({date_literals})" if load_dates else "false")


def load_new_deliveries(
    raw_df: DataFrame, table: PublishedTable, per_commit: int = 32
) -> list[str]:
    """Incrementally clean and load new deliveries into ``table``, which is partitioned by ``load_date``.

    Deliveries are committed in batches of ``per_commit`` and count as loaded only once committed.
    Uncommitted rows from an interrupted run are never read. Returns the dates loaded.
    """
    new_dates_df = (
        raw_df.filter(~_load_date_filter(table.partition_values()))
        .select("load_date")
        .distinct()
    )
    pending_dates = sorted(
        load_date
        for (load_date,) in new_dates_df.selectExpr("string(load_date)").collect()
    )
    for start in range(0, len(pending_dates), per_commit):
        batch_dates = pending_dates[start : start + per_commit]
        table.publish(clean_table(raw_df.filter(_load_date_filter(batch_dates))))
        logger.info("Loaded the deliveries of %s", batch_dates)
    return pending_dates


def compute_control_totals(loaded_df: DataFrame) -> DataFrame:
    """Compute control totals per delivery for reconciling a loaded table with its source."""
    return loaded_df.groupBy("load_date").agg(
        count("*").alias("row_count"),
        count_distinct("row_id").alias("distinct_row_ids"),
        expr("count(id, update_version) AS keyed_rows"),
        expr("nvl(sum(overall_rating), 0) AS rating_sum"),
    )


def publish_current_players(raw_df: DataFrame, path: str) -> PublishedTable:
    """Publish each player's latest record, with the update feed's columns, as the merge target."""
    table = PublishedTable(raw_df.sparkSession, path)
    table.publish(current_players(raw_df, *FEED_COLUMNS).drop("row_id"))
    return table


def merge_updates(table: PublishedTable, raw_updates: DataFrame) -> None:
    """Upsert each player's latest update into the table, unless its version is older than the stored one.

    ``outcome`` records what this merge did to each row: ``inserted``, ``updated`` or ``kept``. Both
    sides of the join have one row per id, so a frequently updated player cannot cause skew.
    """
    target_df = table.read().drop("outcome")
    record = f"struct({', '.join(target_df.columns)})"
    latest_updates = get_latest_updates(raw_updates)
    outcome = """CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN candidate.update_version >= stored.update_version THEN 'updated'
                      ELSE 'kept' END"""
    merged_df = (
        target_df.selectExpr("id", f"{record} AS stored")
        .join(latest_updates.selectExpr("id", f"{record} AS candidate"), "id", "full")
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr("if(outcome = 'kept', stored, candidate) AS winner", "outcome")
    )
    table.publish(merged_df.select("winner.*", "outcome"))


def publish_player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all versions, refresh the latest, and return the published table with packed ratings."""
    raw_df = read_player_rows_repartitioned(spark, data_dir)
    path = new_scratch_path(spark, "player-snapshots")
    table = publish_snapshots(raw_df, path)
    if versions := table.partition_values():
        publish_snapshots(raw_df, path, version=max(versions))
    return pack_ratings(table.read())


def merge_player_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest records, upsert the update feed into them, and return the merged table."""
    table = publish_current_players(
        read_player_rows(spark, data_dir), new_scratch_path(spark, "current-players")
    )
    merge_updates(table, read_table(spark, data_dir, "player_updates"))
    return table.read()
