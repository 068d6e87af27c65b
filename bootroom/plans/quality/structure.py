"""Detect malformed export records, which cell-level cleaning passes through as rows of nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bootroom.columns import SOURCE_COLUMNS
from bootroom.functions.sqltext import array_of, count_true, literal, eval_once, quoted
from bootroom.sources.tables import read_player_rows


def find_malformed_records(
    raw_df: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    truncation_threshold: int = 6,
) -> DataFrame:
    """Return each malformed record with its ``fault``, last populated column and count of trailing ``lost_cells``.

    Null, empty and space-only values count as missing. A record is ``empty`` if all values are missing,
    a ``header_copy`` if more than half equal their column name, and otherwise ``cut_short`` if its last
    value is missing. A few trailing values may be missing by chance, so a truncation ``is_certain`` only
    with at least ``truncation_threshold`` of them. ``columns`` must be in export order.
    """
    reversed_populated_flags = array_of(
        f"trim({quoted(name)}) != ''" for name in reversed(columns)
    )
    header_match_count = count_true(
        f"{quoted(name)} = {literal(name)}" for name in columns
    )
    fault = f"""CASE WHEN lost_cells = {len(columns)} THEN 'empty'
                     WHEN 2 * {header_match_count} > {len(columns)} THEN 'header_copy'
                     WHEN lost_cells > 0 THEN 'cut_short' END"""
    return (
        raw_df.selectExpr(
            "*",
            f"int(array_position(array_append({reversed_populated_flags}, true), true)) - 1 AS lost_cells",
        )
        .selectExpr(
            "row_id",
            "load_date",
            f"{eval_once(fault)} AS fault",
            f"get({array_of(map(literal, reversed(columns)))}, lost_cells) AS last_filled_column",
            "lost_cells",
        )
        .filter("fault IS NOT NULL")
        .selectExpr(
            "*",
            f"fault != 'cut_short' OR lost_cells >= {int(truncation_threshold)} AS is_certain",
        )
    )


def find_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered records that are empty, truncated or repeated headers, so they can be reported upstream."""
    return find_malformed_records(read_player_rows(spark, data_dir))
