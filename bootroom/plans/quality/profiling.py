"""Column profiling: text patterns, exact statistics and single-pass sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    regexp_replace,
)

from bootroom.columns import AMOUNTS, NUMBERS, SOURCE_COLUMNS
from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.functions.sqltext import array_of
from bootroom.operators import cells
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.medians import medians
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned

# Distinct-count sketches have 2^15 registers, for a standard error of 0.6%.
_SKETCH_BITS = 15


def profile_text_patterns(
    raw_df: DataFrame, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Count non-null cells per column and pattern, masking runs of digits as ``9`` and runs of letters as ``a``.

    Values are pre-aggregated, so patterns and rules are evaluated once per distinct value.
    """
    columns = cells.columns_with_rules(raw_df, profile)
    pattern_expr = regexp_replace(
        regexp_replace("raw_value", "[0-9]++", "9"), r"[\p{L}\p{M}]++", "a"
    )
    raw_counts_df = (
        cells.unpivot_cells(raw_df, columns)
        .filter("raw_value IS NOT NULL")
        .groupBy("column_no", "raw_value")
        .count()
    )
    patterns_df = raw_counts_df.groupBy("column_no", pattern_expr.alias("shape")).agg(
        F.sum("count").alias("cell_count"),
        expr(f"sum(if({cells.is_kept(columns, profile)}, 0, count)) AS rejected"),
        F.min("raw_value").alias("example"),
    )
    return cells.with_column_names(patterns_df, columns)


def describe_numeric_columns(
    raw_df: DataFrame,
    columns: Sequence[str] = NUMBERS,
    profile: Profile = PLAYER_PROFILE,
) -> DataFrame:
    """Compute exact counts, min, max, mean, median and sample standard deviation of cleaned numeric columns.

    A single scan aggregates the table to counts per distinct raw value. Only the distinct values
    are cleaned, and all statistics are derived from their counts.
    """
    number_expr = cells.dispatch_by_rule(
        columns, profile, lambda rule: f"double({rule.value('raw_value')})"
    )
    raw_counts_df = (
        cells.unpivot_cells(raw_df, columns).groupBy("column_no", "raw_value").count()
    )
    cleaned_counts_df = raw_counts_df.groupBy(
        "column_no", expr(f"{number_expr} AS number")
    ).agg(F.sum("count").alias("occurrences"))
    histogram_df = materialize(cleaned_counts_df, "value-counts")
    column_medians_df = medians(
        histogram_df.filter("number IS NOT NULL"), ["column_no"]
    )
    # Center the moments on the median to avoid catastrophic cancellation on large values with low variance.
    aggregates_df = (
        histogram_df.join(broadcast(column_medians_df), "column_no", "left")
        .groupBy("column_no", "value_count", "median")
        .agg(
            expr("sum(if(number IS NULL, occurrences, 0)) AS null_count"),
            count("number").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            expr("sum(occurrences * number) AS total"),
            expr("sum(occurrences * (number - median)) AS offsets"),
            expr("sum(occurrences * pow(number - median, 2)) AS squares"),
        )
    )
    stats_df = aggregates_df.selectExpr(
        "column_no",
        "value_count",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
        "total / value_count AS mean_value",
        "median AS median_value",
        "sqrt(try_divide(squares - offsets * offsets / value_count, value_count - 1)) AS stddev_value",
    )
    return cells.fill_missing_columns(stats_df, columns)


def estimate_distinct(
    raw_df: DataFrame, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count, before and after cleaning."""
    columns = cells.columns_with_rules(raw_df, profile)
    # Hash the values first, because the sketch would otherwise skip empty strings.
    hashed_df = (
        cells.unpivot_cells(raw_df, columns)
        .filter("raw_value IS NOT NULL")
        .selectExpr("*", f"{cells.cleaned_text(columns, profile)} AS text")
        .selectExpr(
            "column_no",
            "xxhash64(raw_value) AS raw",
            "if(text IS NULL, NULL, xxhash64(text)) AS cleaned",
        )
    )
    estimates_df = hashed_df.groupBy("column_no").agg(
        count("raw").alias("raw_count"),
        count("cleaned").alias("cleaned_count"),
        hll_sketch_estimate(hll_sketch_agg("raw", _SKETCH_BITS)).alias("raw_distinct"),
        hll_sketch_estimate(hll_sketch_agg("cleaned", _SKETCH_BITS)).alias(
            "cleaned_distinct"
        ),
    )
    return cells.fill_missing_columns(estimates_df, columns)


def estimate_frequent_items(
    raw_df: DataFrame, columns: Sequence[str], min_support: float = 0.02
) -> DataFrame:
    """Find values whose share of a column's non-null cells is at least ``min_support``.

    Uses one fixed-size frequent-items sketch per column, so only the sketches are shuffled. The error
    is at most a tenth of ``min_support``, and values below half of ``min_support`` are never returned.
    """
    top_k_expr = f"approx_top_k(raw_value, {int(2 / min_support)}, {int(40 / min_support)}) AS top"
    values_df = cells.unpivot_cells(raw_df, columns).filter("raw_value IS NOT NULL")
    frequent_df = (
        values_df.groupBy("column_no")
        .agg(count("*").alias("value_count"), expr(top_k_expr))
        .selectExpr(
            "column_no", "value_count", "inline(top) AS (raw_value, estimated_count)"
        )
        .filter(f"estimated_count >= {0.75 * min_support} * value_count")
        .select("column_no", "raw_value", "value_count", "estimated_count")
    )
    return cells.with_column_names(frequent_df, columns)


def estimate_money_percentiles(
    raw_df: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive amounts per version and column, with a rank error of at most 0.1%."""
    cleaned_df = select_cleaned(raw_df, "update_version", *AMOUNTS).filter(
        "update_version IS NOT NULL"
    )
    amounts_df = cells.unpivot_cells(
        cleaned_df, AMOUNTS, keep=["update_version"], value="amount"
    ).filter("amount > 0")
    estimates_df = amounts_df.groupBy("update_version", "column_no").agg(
        count("*").alias("value_count"),
        percentile_approx(
            "amount", [percentile / 100 for percentile in percentiles], 1000
        ).alias("amounts"),
    )
    explode_expr = f"inline(arrays_zip({array_of(map(str, percentiles))}, amounts)) AS (percent_point, amount)"
    percentiles_df = cells.with_column_names(estimates_df, AMOUNTS).selectExpr(
        "*", explode_expr
    )
    return percentiles_df.select(
        "update_version", "column_name", "percent_point", "value_count", "amount"
    )


def profile_raw_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text patterns in each raw column, with rejection counts, to guide rule development."""
    return profile_text_patterns(read_player_rows_repartitioned(spark, data_dir))


def compute_numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the 63 numeric columns of the cleaned player table."""
    return describe_numeric_columns(read_player_rows_repartitioned(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each player column before and after cleaning."""
    return estimate_distinct(read_player_rows_repartitioned(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent raw values in each player column to reveal placeholders and hot keys."""
    return estimate_frequent_items(
        read_player_rows_repartitioned(spark, data_dir), SOURCE_COLUMNS
    )


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of market value, wage and release clause for each data version."""
    return estimate_money_percentiles(read_player_rows(spark, data_dir))
