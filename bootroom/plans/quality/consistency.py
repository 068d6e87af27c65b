"""Checks beyond single-value rules: cross-field violations, conflicting duplicates, drift and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, expr, lag

from bootroom.columns import (
    AMOUNTS,
    ATTRIBUTES,
    DATES,
    RATINGS,
    SKILLS,
    SNAPSHOT_KEY,
    TOTAL_COMPONENTS,
    SUMMARIES,
    TOTALS,
)
from bootroom.functions.profile import RATING
from bootroom.functions.sqltext import array_of, literal
from bootroom.operators import cells
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.medians import count_values, medians
from bootroom.operators.skew import filter_duplicate_keys
from bootroom.operators.snapshots import get_snapshots, with_valid_keys
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned

# Maps each check name to a SQL predicate that is true when a cleaned row violates it.
CONSISTENCY_CHECKS = {
    "growth_mismatch": "growth != potential - overall_rating",
    "potential_below_overall": "potential < overall_rating",
    "best_below_overall": "best_overall < overall_rating",
    "contract_reversed": "team_contract_end < team_contract_start",
    "loan_before_joined": "loan_date_end < joined",
    "clause_below_value": "release_clause > 0 AND release_clause < value",
}


def find_total_mismatches(
    cleaned_df: DataFrame,
    total_components: Mapping[str, Sequence[str]] = TOTAL_COMPONENTS,
) -> DataFrame:
    """Find stated totals that differ from the sum of their components. Checks involving a null are skipped."""
    check_exprs = (
        f"struct({literal(total)} AS total_name, {total} AS stated, 0L + {' + '.join(components)} AS computed)"
        for total, components in total_components.items()
    )
    return cleaned_df.selectExpr("row_id", f"inline({array_of(check_exprs)})").filter(
        "stated != computed"
    )


def find_check_violations(
    cleaned_df: DataFrame, checks: Mapping[str, str] = CONSISTENCY_CHECKS
) -> DataFrame:
    """Return one row per record and violated check. A condition that evaluates to null is not a violation."""
    violation_exprs = (
        f"if({condition}, {literal(name)}, NULL)" for name, condition in checks.items()
    )
    return cleaned_df.selectExpr(
        "row_id", f"explode({array_of(violation_exprs)}) AS check_name"
    ).filter("check_name IS NOT NULL")


def find_conflicting_values(
    raw_df: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Find columns where records for the same player and version have different non-null cleaned values.

    Duplicates are detected from the key columns alone; only those rows are unpivoted and cleaned.
    """
    duplicates_df = filter_duplicate_keys(
        with_valid_keys(raw_df), SNAPSHOT_KEY, "row_id"
    )
    group_keys = [*SNAPSHOT_KEY, "group_size"]
    conflicts_df = (
        cells.unpivot_cells(duplicates_df, columns, keep=group_keys)
        .selectExpr("*", f"{cells.cleaned_text(columns)} AS text")
        .groupBy(*group_keys, "column_no")
        .agg(count_distinct("text").alias("distinct_values"))
        .filter("distinct_values > 1")
        .selectExpr(
            *SNAPSHOT_KEY, "column_no", "distinct_values", "group_size AS row_count"
        )
    )
    return cells.with_column_names(conflicts_df, columns)


def compute_distribution_drift(
    raw_df: DataFrame, columns: Sequence[str] = RATINGS
) -> DataFrame:
    """Compute each rating's Kolmogorov-Smirnov distance between consecutive versions."""
    ratings_df = cells.unpivot_cells(
        get_snapshots(raw_df, *columns),
        columns,
        keep=["update_version"],
        value="rating",
    )
    histograms_df = (
        ratings_df.groupBy("update_version", "column_no", "rating")
        .agg(count("rating").alias("cells"))
        .groupBy("update_version", "column_no")
        .agg(
            F.sum("cells").alias("value_count"),
            expr(
                "map_from_entries(collect_list((rating, cells)) FILTER (WHERE cells > 0)) AS counts"
            ),
        )
    )
    version_window = Window.partitionBy("column_no").orderBy("update_version")
    version_pairs_df = histograms_df.withColumns(
        {
            "previous_version": lag("update_version").over(version_window),
            "previous_count": lag("value_count").over(version_window),
            "previous_counts": lag("counts").over(version_window),
        }
    )
    frequency_diff_expr = "nvl(counts[rating], 0) / value_count - nvl(previous_counts[rating], 0) / previous_count"
    ks_distance_expr = f"""aggregate(
        transform(sequence({RATING.low}, {RATING.high}), rating -> {frequency_diff_expr}),
        struct(0D AS gap, 0D AS widest),
        (so_far, step) -> struct(so_far.gap + step AS gap, greatest(so_far.widest, abs(so_far.gap + step)) AS widest),
        so_far -> least(so_far.widest, 1D))"""
    drift_df = version_pairs_df.filter("previous_version IS NOT NULL").selectExpr(
        "update_version",
        "column_no",
        "previous_version",
        "value_count",
        "previous_count",
        f"if(value_count > 0 AND previous_count > 0, {ks_distance_expr}, NULL) AS max_gap",
    )
    return cells.with_column_names(drift_df, columns)


def find_amount_outliers(raw_df: DataFrame, factor: float = 32) -> DataFrame:
    """Find positive amounts more than ``factor`` times above or below the median of equally rated players."""
    peer_group_keys = ["column_no", "overall_rating"]
    passthrough_columns = ["row_id", "id", "overall_rating"]
    rated_df = materialize(
        get_snapshots(raw_df, "overall_rating", *AMOUNTS).filter(
            "overall_rating IS NOT NULL"
        ),
        "amounts",
    )
    amounts_df = cells.unpivot_cells(
        rated_df, AMOUNTS, keep=passthrough_columns, value="amount"
    ).filter("amount > 0")
    # Small enough to broadcast: at most 303 rows (3 columns x 101 ratings).
    medians_df = medians(
        count_values(amounts_df, peer_group_keys, "amount"), peer_group_keys
    ).selectExpr(*peer_group_keys, "lower_median AS peer_median")
    outliers_df = amounts_df.join(broadcast(medians_df), peer_group_keys).filter(
        f"amount > double(peer_median) * {factor} OR amount < double(peer_median) / {factor}"
    )
    return cells.with_column_names(outliers_df, AMOUNTS).select(
        "row_id", "column_name", "id", "overall_rating", "amount", "peer_median"
    )


def totals_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals in the player table that do not match the sum of their components."""
    raw_df = read_player_rows_repartitioned(spark, data_dir)
    return find_total_mismatches(
        select_cleaned(raw_df, "row_id", *TOTALS, *SKILLS, *SUMMARIES)
    )


def cross_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose values are individually valid but inconsistent with each other."""
    input_columns = (
        "overall_rating",
        "potential",
        "best_overall",
        "growth",
        "team_contract",
        *DATES,
        *AMOUNTS,
    )
    return find_check_violations(
        select_cleaned(read_player_rows(spark, data_dir), "row_id", *input_columns)
    )


def report_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate records for a player and version that disagree, with one row per conflicting column."""
    return find_conflicting_values(read_player_rows(spark, data_dir))


def report_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rating's distribution drift between versions, to catch scale changes that pass validation."""
    return compute_distribution_drift(read_player_rows_repartitioned(spark, data_dir))


def report_money_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid amounts that are outliers among equally rated players, such as K typed instead of M."""
    return find_amount_outliers(read_player_rows(spark, data_dir))
