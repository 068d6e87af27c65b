"""Player history tables and the team dimension derived from player records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead

from bootroom.columns import ATTRIBUTES, SNAPSHOT_KEY
from bootroom.functions.sqltext import literal, quoted
from bootroom.operators.cells import unpivot_cells, with_column_names
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.snapshots import career_window, get_snapshots, with_valid_keys
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned

CARD_COLUMNS = (
    "full_name",
    "team_name",
    "best_position",
    "age",
    "overall_rating",
    "potential",
    "value",
    "wage",
)


def get_latest_records(
    raw_df: DataFrame, columns: Sequence[str] = CARD_COLUMNS
) -> DataFrame:
    """Return each player's latest snapshot with their first version, version count and ``still_listed`` flag.

    The table is scanned once, each task shuffles one row per player, and only the latest records are cleaned.
    """
    record = f"struct(row_id, update_version, {', '.join(map(quoted, columns))})"
    aggregated_df = (
        with_valid_keys(raw_df)
        .groupBy("id")
        .agg(
            expr(f"max_by({record}, (update_version, row_id)) AS latest"),
            F.min("update_version").alias("first_version"),
            expr("bigint(size(collect_set(update_version))) AS version_count"),
        )
    )
    players = aggregated_df.select("id", "latest.*", "first_version", "version_count")
    players = materialize(select_cleaned(players, *players.columns), "latest-players")
    latest_version = players.agg(F.max("update_version")).scalar()
    return players.withColumn("still_listed", col("update_version") == latest_version)


def with_previous_team(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the snapshots that have a team, adding the player's ``previous_team``."""
    snapshots = get_snapshots(raw_df, "team_name", *columns).filter("team_name != ''")
    return snapshots.withColumn("previous_team", lag("team_name").over(career_window()))


def compute_team_spells(raw_df: DataFrame) -> DataFrame:
    """Group each player's consecutive versions at one team into spells. Returning to a team starts a new spell."""
    running_change_count = count_if(
        expr("team_name IS DISTINCT FROM previous_team")
    ).over(career_window())
    spells = (
        with_previous_team(raw_df)
        .withColumn("spell_no", running_change_count)
        .groupBy("id", "spell_no", "team_name")
        .agg(
            F.min("update_version").alias("from_version"),
            F.max("update_version").alias("last_version"),
            count("*").alias("version_count"),
        )
    )
    next_version = (
        lead("from_version")
        .over(Window.partitionBy("id").orderBy("spell_no"))
        .alias("next_version")
    )
    return spells.select(
        "id", "from_version", "last_version", "team_name", next_version, "version_count"
    )


def build_change_log(
    raw_df: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """List the columns that changed between a player's consecutive snapshots, using null-safe comparison."""
    records = get_snapshots(
        raw_df, *dict.fromkeys([*columns, "overall_rating"])
    ).selectExpr(*SNAPSHOT_KEY, "struct(*) AS now")
    pairs = records.withColumn("before", lag("now").over(career_window())).filter(
        "before IS NOT NULL"
    )
    diff_exprs = (
        f"if(now.{quoted(name)} <=> before.{quoted(name)}, NULL, {literal(name)})"
        for name in sorted(columns)
    )
    changes = pairs.selectExpr(
        *SNAPSHOT_KEY,
        "before.update_version AS previous_version",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_columns",
        "now.overall_rating - before.overall_rating AS rating_change",
    )
    return changes.filter("changed_columns != ''").selectExpr(
        *SNAPSHOT_KEY,
        "previous_version",
        "size(split(changed_columns, ',')) AS changed_count",
        "changed_columns",
        "rating_change",
    )


def build_team_dimension(raw_df: DataFrame) -> DataFrame:
    """Build one record per team name with its most frequent URLs, version range, player count and row count.

    The four attributes are first counted per distinct value. This spreads a large team across
    partitions, and the same counts yield both the modes and the distinct count.
    """
    attributes = ("team_profile_url", "team_picture_url", "update_version", "id")
    cleaned_df = select_cleaned(raw_df, "team_name", *attributes).filter(
        "team_name != ''"
    )
    counts = (
        unpivot_cells(cleaned_df, attributes, keep=["team_name"], value="fact")
        .groupBy("team_name", "column_no", "fact")
        .count()
    )

    def filtered_agg_expr(name: str, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE column_name = '{name}' AND fact IS NOT NULL)"

    mode_expr = "min_by(fact, (-count, fact))"
    return (
        with_column_names(counts, attributes)
        .groupBy("team_name")
        .agg(
            expr(filtered_agg_expr("team_profile_url", mode_expr)).alias(
                "team_profile_url"
            ),
            expr(filtered_agg_expr("team_picture_url", mode_expr)).alias(
                "team_picture_url"
            ),
            expr(filtered_agg_expr("update_version", "min(fact)")).alias(
                "first_version"
            ),
            expr(filtered_agg_expr("update_version", "max(fact)")).alias(
                "last_version"
            ),
            expr(filtered_agg_expr("id", "count(*)")).alias("player_count"),
            expr("sum(count) FILTER (WHERE column_name = 'id')").alias("row_count"),
        )
    )


def get_latest_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest cleaned record and the range of versions in which they appear."""
    return get_latest_records(read_player_rows(spark, data_dir))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team spells with their effective version ranges."""
    return compute_team_spells(read_player_rows(spark, data_dir))


def player_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of the columns that changed between each player's consecutive versions."""
    return build_change_log(read_player_rows_repartitioned(spark, data_dir))


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per team from the denormalised player table, resolving URL conflicts by frequency."""
    return build_team_dimension(read_player_rows(spark, data_dir))
