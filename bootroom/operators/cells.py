"""Unpivot a table to long format, one row per cell, for computing per-column audits.

Cells carry a column index instead of a name, which keeps grouping keys small; names are restored
after aggregation. In long format a rule appears once in the generated code regardless of how many
columns share it, so the code stays small enough for the JVM to compile.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if

from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.functions.rules import Rule
from bootroom.functions.sqltext import array_of, literal, quoted


def columns_with_rules(df: DataFrame, profile: Profile = PLAYER_PROFILE) -> list[str]:
    """Return the columns that have a cleaning rule, in schema order."""
    names = [name for name in df.columns if name in profile]
    if not names:
        raise ValueError(f"None of these columns has a cleaning rule: {df.columns}")
    return names


def unpivot_cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value: str = "raw_value",
) -> DataFrame:
    """Unpivot to one row per cell, including nulls, with the ``keep`` columns, ``column_no`` and ``value``."""
    # Two projections give the array construction and the explode a generated method each. The outer variant
    # differs only in that Spark adds no empty-array filter, which would build the array twice.
    array_df = df.selectExpr(
        *map(quoted, keep), f"{array_of(map(quoted, columns))} AS _cells"
    )
    return array_df.selectExpr(
        *map(quoted, keep), f"posexplode_outer(_cells) AS (column_no, {quoted(value)})"
    )


def column_name(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps ``column_no`` to its column name."""
    return f"get({array_of(map(literal, columns))}, column_no)"


def with_column_names(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, preserving column order."""
    name_expr = f"{column_name(columns)} AS column_name"
    return cells.selectExpr(
        *(name_expr if name == "column_no" else quoted(name) for name in cells.columns)
    )


def fill_missing_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add column names to a summary with one row per ``column_no``. Missing columns get zero counts."""
    column_indices = summary.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    return with_column_names(
        column_indices.join(broadcast(summary), "column_no", "left").fillna(
            0, count_cols
        ),
        columns,
    )


def dispatch_by_rule(
    columns: Sequence[str], profile: Profile, rule_to_sql: Callable[[Rule], str]
) -> str:
    """Build a CASE expression that evaluates, for each cell, the ``rule_to_sql`` expression for its column's rule."""
    indices_by_expr = defaultdict(list)
    for index, name in enumerate(columns):
        indices_by_expr[rule_to_sql(profile[name])].append(str(index))
    most_common_first = sorted(indices_by_expr.items(), key=lambda item: -len(item[1]))
    branches = (
        f"WHEN column_no IN ({', '.join(indices)}) THEN {expr}"
        for expr, indices in most_common_first
    )
    return f"(CASE {' '.join(branches)} END)"


def _shortcut_common_values(rule: Rule, result: str, otherwise: str) -> str:
    common_values = ", ".join(map(literal, rule.usual_texts()))
    return (
        f"if(raw_value IN ({common_values}), {result}, {otherwise})"
        if common_values
        else otherwise
    )


def cleaned_text(columns: Sequence[str], profile: Profile = PLAYER_PROFILE) -> str:
    """Return SQL for the cleaned ``raw_value`` as a string. Within a column, equal strings imply equal values."""

    def to_string_expr(rule: Rule) -> str:
        return _shortcut_common_values(
            rule, "raw_value", f"string({rule.value('raw_value')})"
        )

    return dispatch_by_rule(columns, profile, to_string_expr)


def is_kept(columns: Sequence[str], profile: Profile = PLAYER_PROFILE) -> str:
    """Return a SQL predicate for whether ``raw_value`` is non-null after cleaning. It never evaluates to null."""
    is_valid = dispatch_by_rule(
        columns,
        profile,
        lambda rule: _shortcut_common_values(rule, "true", rule.keeps("raw_value")),
    )
    return f"(raw_value IS NOT NULL AND {is_valid})"


def is_rejected(columns: Sequence[str], profile: Profile = PLAYER_PROFILE) -> str:
    """Return a SQL predicate for whether a non-null ``raw_value`` becomes null after cleaning."""
    return f"(raw_value IS NOT NULL AND NOT {is_kept(columns, profile)})"


def count_outcomes(
    df: DataFrame, by: Sequence[str] = (), profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Count ``missing``, ``rejected`` and ``kept`` cells per ``by`` group and ``column_no``."""
    columns = columns_with_rules(df, profile)
    keys = [*map(quoted, by), "column_no"]
    flagged_cells = unpivot_cells(df, columns, keep=by).selectExpr(
        *keys,
        "raw_value IS NULL AS is_missing",
        f"{is_kept(columns, profile)} AS is_kept",
    )
    counts = flagged_cells.groupBy(*keys).agg(
        count("*").alias("cells"),
        count_if("is_missing").alias("missing"),
        count_if("is_kept").alias("kept"),
    )
    return counts.selectExpr(
        *keys, "missing", "cells - missing - kept AS rejected", "kept"
    )
