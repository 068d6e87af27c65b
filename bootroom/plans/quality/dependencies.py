"""Discover exact and approximate functional dependencies between columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bootroom.columns import DESCRIPTIVE_COLUMNS
from bootroom.functions.sqltext import array_of, literal
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.value_pairs import COUNTS, group_counts
from bootroom.sources.tables import read_player_rows_repartitioned


def profile_functional_dependencies(
    cleaned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` for each ordered column pair.

    The ``pair_count`` rows where both are non-null form ``group_count`` groups by determinant.
    ``broken_groups`` counts groups with multiple dependent values, and ``violating_rows`` counts the rows
    that must be removed for the dependency to hold. ``strength`` is 1 minus the ratio of actual to
    possible violations, or null if no violation is possible.

    Scans the table twice, first to detect high-frequency values; see ``operators.value_pairs``.
    """
    num_cols = len(columns)
    pairs_df = cleaned_df.sparkSession.range(0, num_cols * num_cols, numPartitions=1)
    pairs_df = pairs_df.selectExpr(
        f"int(id DIV {num_cols}) AS a", f"int(id % {num_cols}) AS b"
    ).filter("a != b")
    grouped = (
        group_counts(cleaned_df, columns)
        .unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("a", "b")
    )
    names_expr = array_of(map(literal, columns))
    return grouped.agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in COUNTS)
    ).selectExpr(
        f"get({names_expr}, a) AS determinant",
        f"get({names_expr}, b) AS dependent",
        *COUNTS,
        "1 - try_divide(violating_rows, pair_count - group_count) AS strength",
    )


def discover_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dependencies between descriptive columns to identify candidate keys and cross-row rules."""
    cleaned_df = select_cleaned(
        read_player_rows_repartitioned(spark, data_dir), *DESCRIPTIVE_COLUMNS
    )
    return profile_functional_dependencies(cleaned_df, DESCRIPTIVE_COLUMNS)
