"""Reports on the graph of player transfers between teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from bootroom.operators.pagerank import pagerank
from bootroom.plans.warehouse.history import with_previous_team
from bootroom.sources.tables import read_player_rows


def count_transfers(raw_df: DataFrame) -> DataFrame:
    """Aggregate transfers, distinct players and value on arrival (millions) by source and destination team."""
    transfers = with_previous_team(raw_df, "value").filter("previous_team != team_name")
    return transfers.groupBy(
        col("previous_team").alias("from_team"), col("team_name").alias("to_team")
    ).agg(
        count("*").alias("move_count"),
        count_distinct("id").alias("player_count"),
        F.sum("value").alias("total_value"),
    )


def rank_teams(flows: DataFrame) -> DataFrame:
    """Compute each team's transfers in and out and transfer-weighted PageRank from ``count_transfers`` output."""
    ranked_df = pagerank(
        flows.selectExpr(
            "from_team AS source", "to_team AS target", "move_count AS weight"
        )
    )
    return ranked_df.selectExpr(
        "node AS team_name", "weight_in AS moves_in", "weight_out AS moves_out", "score"
    )


def report_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and market value of transfers between each pair of teams."""
    return count_transfers(read_player_rows(spark, data_dir))


def report_team_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by PageRank in the transfer graph, where signings from high-scoring teams count more."""
    return rank_teams(report_transfer_flows(spark, data_dir))
