"""Reports that compare players within their position and against scouting assessments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    upper,
)

from bootroom.functions.profile import PLAYER_PROFILE
from bootroom.functions.times import utc_day
from bootroom.operators.as_of import join_as_of
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.medians import count_values, medians
from bootroom.operators.ranking import top_per_group
from bootroom.operators.skew import join_lookup
from bootroom.operators.snapshots import get_snapshots
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_table

_MARKET_KEYS = ("update_version", "position_code")


def _get_players_with_position(raw_df: DataFrame, *columns: str) -> DataFrame:
    players = get_snapshots(raw_df, "best_position", *columns).filter(
        "best_position IS NOT NULL"
    )
    return players.withColumn("position_code", upper("best_position"))


def get_top_players_by_position(raw_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top players per version and position, ranked by rating, then potential, then id."""
    detail_cols = ("short_name", "team_name", "overall_rating", "potential", "value")
    rated_df = _get_players_with_position(raw_df, *detail_cols).filter(
        "overall_rating IS NOT NULL"
    )
    order = [desc("overall_rating"), desc_nulls_last("potential"), "id"]
    return top_per_group(rated_df, _MARKET_KEYS, order, limit).select(
        *_MARKET_KEYS, "rank_no", "id", *detail_cols
    )


def summarise_by_position_and_age(raw_df: DataFrame) -> DataFrame:
    """Aggregate player counts, mean ratings and median positive value by position and age, across all versions."""
    group_keys = ["position_code", "age"]
    players = _get_players_with_position(
        raw_df, "age", "overall_rating", "potential", "value"
    ).filter("age IS NOT NULL")
    players = materialize(players, "cohorts")
    means = players.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("player_count"),
        avg("overall_rating").alias("mean_rating"),
        avg("potential").alias("mean_potential"),
    )
    # Small enough to broadcast: at most 1,350 rows (27 positions by 50 ages).
    median_values = medians(
        count_values(players.filter("value > 0"), group_keys, "value"), group_keys
    )
    return means.join(
        broadcast(median_values.selectExpr(*group_keys, "median AS median_value")),
        group_keys,
        "left",
    )


def find_pareto_frontier(
    raw_df: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return the Pareto-optimal players per version and position: high rating, low price and low age.

    Only the minimum price for each rating and age can be non-dominated, which leaves a grid of at most
    101 by 50 candidates regardless of player count. Each candidate is exploded to its own age and every
    higher one, where a running minimum of price, ordered by rating, shows whether it is dominated.
    The frontier is joined back to the players, by broadcast if it has at most ``max_broadcast_rows`` rows.
    """
    grid_keys = [*_MARKET_KEYS, "overall_rating", "age"]
    players = materialize(
        _get_players_with_position(raw_df, "overall_rating", "value", "age")
        .dropna()
        .filter("value > 0"),
        "offers",
    )
    candidates = players.groupBy(*grid_keys).agg(F.min("value").alias("value"))
    frontier_by_age = _filter_non_dominated(candidates, "age")
    ages = sequence("age", lit(PLAYER_PROFILE["age"].high))
    frontier = _filter_non_dominated(
        frontier_by_age.withColumn("up_to_age", explode(ages)), "up_to_age"
    )
    frontier = materialize(
        frontier.filter("up_to_age = age").drop("up_to_age"), "frontier"
    )
    if frontier.count() <= max_broadcast_rows:
        frontier_players = players.join(broadcast(frontier), frontier.columns)
    else:
        frontier_players = join_lookup(
            players, frontier, frontier.columns, spread_by="id", how="inner"
        )
    return frontier_players.select(
        "update_version", "id", "position_code", "overall_rating", "value", "age"
    )


def _filter_non_dominated(candidates: DataFrame, age_col: str) -> DataFrame:
    """Keep candidates cheaper than all others in their group that are higher rated, or equally rated and younger."""
    preceding_window = (
        Window.partitionBy(*_MARKET_KEYS, age_col)
        .orderBy(desc("overall_rating"), "age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_min_df = candidates.withColumn(
        "rival_value", F.min("value").over(preceding_window)
    )
    return running_min_df.filter("rival_value IS NULL OR rival_value > value").drop(
        "rival_value"
    )


def join_sheets_as_of(sheets: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Join each scouting sheet to the player's latest record scraped on or before the observation date (UTC)."""
    observations = select_cleaned(
        sheets, "sheet_id", "id", "date", "performance"
    ).selectExpr("sheet_id", "id", "date AS day", "int(performance) AS mark")
    records = select_cleaned(
        raw_df, "id", "scraped_at", "row_id", "team_name", "overall_rating"
    ).selectExpr(
        "id",
        f"{utc_day('scraped_at')} AS day",
        "struct(scraped_at, row_id, team_name, overall_rating) AS record",
    )
    return join_as_of(observations, records, key="id", spread_by="sheet_id").selectExpr(
        "sheet_id",
        "id",
        "day AS seen_on",
        "mark",
        "record.row_id",
        "record.team_name",
        "record.overall_rating",
        "mark - record.overall_rating AS rating_gap",
    )


def top_players_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten players for each position in each data version."""
    return get_top_players_by_position(read_player_rows(spark, data_dir))


def report_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating and market value by age for each position."""
    return summarise_by_position_and_age(read_player_rows(spark, data_dir))


def report_value_for_money_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the players on each position's Pareto frontier of rating, price and age."""
    return find_pareto_frontier(read_player_rows(spark, data_dir))


def report_scout_sheets_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scouting score with the player's record as of the observation date."""
    return join_sheets_as_of(
        read_table(spark, data_dir, "scout_sheets"), read_player_rows(spark, data_dir)
    )
