"""Entity resolution: match misspelled team names to team pages and link reissued player ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.components import component_roots
from bootroom.operators.edit_match import find_nearest_texts
from bootroom.operators.skew import join_lookup, with_group_stats
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_table


def fuzzy_match_teams(raw_df: DataFrame, team_pages_df: DataFrame) -> DataFrame:
    """Match each team name to the closest page within edit distance 2, ignoring case; ties go to the later page."""
    team_counts_df = (
        select_cleaned(raw_df, "team_name")
        .filter("team_name != ''")
        .groupBy("team_name")
        .count()
    )
    names_df = materialize(
        team_counts_df.selectExpr(
            "team_name", "count AS row_count", "lower(team_name) AS text"
        ),
        "team-names",
    )
    pages_df = select_cleaned(team_pages_df, "team_page_id", "team_name").filter(
        "team_name != ''"
    )
    nearest_df = find_nearest_texts(
        names_df,
        pages_df.selectExpr("lower(team_name) AS text", "team_page_id AS target"),
    )
    nearest_df = materialize(
        nearest_df.withColumnRenamed("target", "team_page_id"), "nearest-pages"
    )
    page_lookup_df = join_lookup(
        nearest_df,
        pages_df.withColumnRenamed("team_name", "page_name"),
        ["team_page_id"],
        spread_by="text",
    )
    matched_df = join_lookup(names_df, page_lookup_df, ["text"], spread_by="team_name")
    return matched_df.select(
        "team_name", "row_count", "team_page_id", "page_name", "distance"
    )


def resolve_identities(raw_df: DataFrame) -> DataFrame:
    """Map each id to a ``person_id`` using connected components over matching picture URL and lowercase full name.

    Ids that share a match key are each linked to the group's minimum id, so a placeholder shared by
    millions of ids produces only one edge per id.
    """
    players_df = select_cleaned(raw_df, "id", "picture_url", "full_name").filter(
        "id IS NOT NULL"
    )
    # Valid URLs contain no spaces, so a space is a safe delimiter.
    match_key_expr = (
        "if(full_name != '', concat(picture_url, ' ', lower(full_name)), NULL) AS look"
    )
    match_keys_df = materialize(
        players_df.distinct().selectExpr("id", match_key_expr), "player-looks"
    )
    edges_df = with_group_stats(
        match_keys_df.filter("look IS NOT NULL"), ["look"], "id"
    )
    roots_df = component_roots(edges_df.selectExpr("id AS node", "group_min AS other"))
    id_mapping_df = (
        match_keys_df.selectExpr("id", "id AS root")
        .unionByName(roots_df.withColumnRenamed("node", "id"))
        .groupBy("id")
        .agg(F.min("root").alias("person_id"))
    )
    return with_group_stats(id_mapping_df, ["person_id"], "id").selectExpr(
        "id", "person_id", "group_size AS id_count"
    )


def match_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match players' team names to team pages, tolerating case differences and typos, and retain unmatched names."""
    return fuzzy_match_teams(
        read_player_rows(spark, data_dir), read_table(spark, data_dir, "team_pages")
    )


def link_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link original and reissued player ids that belong to the same person."""
    return resolve_identities(read_player_rows(spark, data_dir))
