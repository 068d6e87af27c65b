"""Clean groups of related columns in the raw player table.

Each query returns one row per input record and reads only ``row_id`` and the columns it cleans.
"""

from pyspark.sql import DataFrame, SparkSession

from bootroom import columns
from bootroom.operators.cleaning import select_cleaned
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned


def _clean_column_group(
    spark: SparkSession, data_dir: str, *column_names: str
) -> DataFrame:
    return select_cleaned(read_player_rows(spark, data_dir), "row_id", *column_names)


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the line index as an integer, and version and player id as digit strings that keep leading zeros."""
    return _clean_column_group(spark, data_dir, "index", "update_version", "id")


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from player and team names."""
    return _clean_column_group(spark, data_dir, *columns.NAMES)


def clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep well-formed HTTP and HTTPS URLs unchanged; anything else becomes null."""
    return _clean_column_group(spark, data_dir, *columns.LINKS)


def clean_age_and_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate age (16 to 65) and the three star scores (0 to 5)."""
    return _clean_column_group(spark, data_dir, "age", *columns.STAR_SCORES)


def clean_height_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse height in centimetres and weight in kilograms; other units and out-of-range values become null."""
    return _clean_column_group(spark, data_dir, *columns.MEASURES)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate preferred foot, position and work rates against their allowed values."""
    return _clean_column_group(
        spark, data_dir, "preferred_foot", "best_position", *columns.WORK_RATES
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the joining date and loan end date from English date strings."""
    return _clean_column_group(spark, data_dir, *columns.DATES)


def clean_team_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove whitespace from the contract text and derive start and end dates from its year range."""
    return _clean_column_group(spark, data_dir, "team_contract")


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse market value and release clause in millions of euros, and wage in thousands."""
    return _clean_column_group(spark, data_dir, *columns.AMOUNTS)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 44 ratings as integers from 0 to 100."""
    return select_cleaned(
        read_player_rows_repartitioned(spark, data_dir), "row_id", *columns.RATINGS
    )


def clean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nine totals as non-negative integers."""
    return _clean_column_group(spark, data_dir, *columns.TOTALS)
