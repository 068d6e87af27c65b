"""Clean and deduplicate raw records to one per player and version, or one per player."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr

from bootroom.columns import SNAPSHOT_KEY
from bootroom.functions.profile import PLAYER_PROFILE
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.ranking import keep_latest

# Sort key for a player's feed messages; higher values are more recent.
UPDATE_ORDER = ("update_version", "scraped_at", "update_id")

# Cleaning rules for rows whose key columns are already cleaned.
_NON_KEY_RULES = {
    name: rule for name, rule in PLAYER_PROFILE.items() if name not in SNAPSHOT_KEY
}


def with_valid_keys(raw_df: DataFrame) -> DataFrame:
    """Filter to rows with a valid id and version and clean those two columns, leaving the others raw."""
    valid_df = raw_df.filter(
        " AND ".join(PLAYER_PROFILE[name].keeps(name) for name in SNAPSHOT_KEY)
    )
    return valid_df.withColumns(
        {name: expr(PLAYER_PROFILE[name].convert(name)) for name in SNAPSHOT_KEY}
    )


def _clean_non_key_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    id_cols = [name for name in ("row_id", *SNAPSHOT_KEY) if name not in columns]
    return select_cleaned(df, *id_cols, *columns, profile=_NON_KEY_RULES)


def keyed_rows(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return cleaned rows with a valid id and version, selecting ``row_id``, both keys and the given columns."""
    return _clean_non_key_columns(with_valid_keys(raw_df), columns)


def get_snapshots(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ``keyed_rows`` by player and version, keeping the last ingested row.

    Deduplication drops few rows, so cleaning runs first to reduce the shuffle size.
    """
    return keep_latest(keyed_rows(raw_df, *columns), SNAPSHOT_KEY, ["row_id"])


def current_players(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return each player's highest-version snapshot. A late-arriving older version never replaces it.

    Deduplication drops most rows, so cleaning runs afterwards.
    """
    return _clean_non_key_columns(
        keep_latest(with_valid_keys(raw_df), ["id"], ["update_version", "row_id"]),
        columns,
    )


def get_latest_updates(raw_updates: DataFrame) -> DataFrame:
    """Return each player's latest feed message, cleaned, ignoring those with an invalid id or version."""
    latest_updates = keep_latest(with_valid_keys(raw_updates), ["id"], UPDATE_ORDER)
    return select_cleaned(
        latest_updates, *latest_updates.columns, profile=_NON_KEY_RULES
    )


def career_window() -> WindowSpec:
    """Return a window over a player's snapshots, oldest first. Snapshots have at most one row per version."""
    return Window.partitionBy("id").orderBy("update_version")
