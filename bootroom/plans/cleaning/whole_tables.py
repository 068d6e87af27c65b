"""Clean stored tables by column name, using built-in or custom rules."""

from pyspark.sql import DataFrame, SparkSession

from bootroom.columns import RATINGS
from bootroom.functions.profile import MILLIONS, RATING, Profile, with_rules
from bootroom.functions.rules import BoundedInteger, Percentage
from bootroom.functions.sqltext import array_of, quoted
from bootroom.operators.cleaning import (
    clean_column,
    clean_table,
    select_cleaned,
    select_columns,
)
from bootroom.sources.tables import (
    read_player_rows,
    read_player_rows_repartitioned,
    read_table,
)

# Custom scouting rules: one override, one built-in rule mapped to a new column, and two new rules.
SCOUTING_RULES: Profile = {
    "price": MILLIONS,
    "def": RATING,
    "shirt_number": BoundedInteger(1, 99, digits=(1, 2), line_end=False),
    "pass_accuracy": Percentage(),
}


def pack_ratings(cleaned_df: DataFrame) -> DataFrame:
    """Collapse the 44 ratings into one trailing comma-separated column for display, with nulls as empty strings."""
    other_columns = (quoted(name) for name in cleaned_df.columns if name not in RATINGS)
    return cleaned_df.selectExpr(
        *other_columns,
        f"array_join(cast({array_of(RATINGS)} AS ARRAY<STRING>), ',', '') AS ratings",
    )


def clean_player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full player table and pack its ratings for display.

    ``bootroom.clean_table`` returns the same table with a separate int column for each rating.
    """
    return pack_ratings(clean_table(read_player_rows_repartitioned(spark, data_dir)))


def clean_selected_columns(
    spark: SparkSession,
    data_dir: str,
    column_names: tuple[str, ...] = ("wage", "update_id"),
) -> DataFrame:
    """Clean only the given columns of the update feed; columns without a rule are left unchanged."""
    updates_df = read_table(spark, data_dir, "player_updates")
    for name in column_names:
        updates_df = clean_column(updates_df, name)
    return updates_df


def select_column(
    spark: SparkSession, data_dir: str, column_name: str = "team_name"
) -> DataFrame:
    """Select one raw column of the player table, including duplicates."""
    return select_columns(read_player_rows(spark, data_dir), column_name)


def clean_scout_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scouting sheets, which use generic rule names as column names."""
    return clean_table(read_table(spark, data_dir, "scout_sheets"))


def clean_team_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the name and URL columns of the team pages with the same rules as the player table."""
    return clean_table(read_table(spark, data_dir, "team_pages"))


def clean_with_custom_rules(
    spark: SparkSession, data_dir: str, rules: Profile = SCOUTING_RULES
) -> DataFrame:
    """Clean and return each sheet's player id and the columns covered by the custom rules."""
    sheets_df = read_table(spark, data_dir, "scout_sheets")
    return select_cleaned(
        sheets_df, *dict.fromkeys(["sheet_id", "id", *rules]), profile=with_rules(rules)
    )
