"""Squad, league and contract expiry reports per data version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, year

from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.ranking import keep_latest
from bootroom.operators.snapshots import get_snapshots
from bootroom.sources.tables import read_player_rows, read_table

_SQUAD_KEYS = ("update_version", "team_name")


def summarise_squads(raw_df: DataFrame) -> DataFrame:
    """Aggregate players, loans, mean age and rating, value (millions) and wages (thousands) by version and team."""
    players = get_snapshots(
        raw_df, "team_name", "loan_date_end", "age", "overall_rating", "value", "wage"
    )
    return (
        players.filter("team_name != ''")
        .groupBy(*_SQUAD_KEYS)
        .agg(
            count("*").alias("player_count"),
            count("loan_date_end").alias("loan_count"),
            avg("age").alias("mean_age"),
            avg("overall_rating").alias("mean_rating"),
            F.sum("value").alias("total_value"),
            F.sum("wage").alias("total_wage"),
        )
    )


def roll_up_leagues(raw_df: DataFrame, team_pages: DataFrame) -> DataFrame:
    """Roll up player count, team count and value per version at league, country and overall level.

    Country and league come from each team's latest page. Players are pre-aggregated by team, so even
    the largest team joins as one row per version, and counting teams needs no distinct.
    """
    squads = (
        get_snapshots(raw_df, "team_name", "value")
        .groupBy("update_version", expr("nullif(team_name, '') AS team_name"))
        .agg(count("*").alias("players"), F.sum("value").alias("value"))
    )
    pages = select_cleaned(team_pages, "team_page_id", "team_name", "country", "league")
    grouping_sets = [
        ["update_version", "country", "league"],
        ["update_version", "country"],
        ["update_version"],
    ]
    return (
        squads.join(
            keep_latest(pages, ["team_name"], ["team_page_id"]), "team_name", "left"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'league' WHEN 1 THEN 'country' ELSE 'all' END AS rollup_level"
            ),
            F.sum("players").alias("player_count"),
            count("team_name").alias("team_count"),
            F.sum("value").alias("total_value"),
        )
        .select(
            "update_version",
            "rollup_level",
            "country",
            "league",
            "player_count",
            "team_count",
            "total_value",
        )
    )


def summarise_contract_expiry(raw_df: DataFrame) -> DataFrame:
    """Aggregate player count, value and cumulative share of expired contracts by version, team and end year."""
    players = get_snapshots(raw_df, "team_name", "team_contract", "value")
    yearly_totals = (
        players.filter("team_name != '' AND team_contract_end IS NOT NULL")
        .groupBy(*_SQUAD_KEYS, year("team_contract_end").alias("end_year"))
        .agg(count("*").alias("player_count"), F.sum("value").alias("total_value"))
    )
    squad_window = Window.partitionBy(*_SQUAD_KEYS)
    sum_over = F.sum("player_count").over
    return yearly_totals.withColumn(
        "expired_share",
        sum_over(squad_window.orderBy("end_year")) / sum_over(squad_window),
    )


def team_squad_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report squad size, age, rating, value and wage bill per team and data version."""
    return summarise_squads(read_player_rows(spark, data_dir))


def report_league_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report player count, team count and market value, rolled up by league, country and version."""
    return roll_up_leagues(
        read_player_rows(spark, data_dir), read_table(spark, data_dir, "team_pages")
    )


def report_expiring_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and market value of players with expiring contracts, per team and year."""
    return summarise_contract_expiry(read_player_rows(spark, data_dir))
