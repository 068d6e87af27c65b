"""Audit rejected cells: non-null raw values that cleaning sets to null."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr

from bootroom.columns import RATINGS, STAR_SCORES
from bootroom.functions.profile import PLAYER_PROFILE, Profile, with_limits
from bootroom.functions.sqltext import eval_once
from bootroom.operators import cells
from bootroom.operators.ranking import top_per_group
from bootroom.sources.scratch import materialize, new_scratch_path, write_table
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned

PROPOSED_LIMITS = {
    **dict.fromkeys(RATINGS, (1, 99)),
    **dict.fromkeys(STAR_SCORES, (1, 5)),
    "age": (15, 50),
    "height": (150, 210),
    "weight": (45, 120),
}


def compute_column_quality(
    raw_df: DataFrame, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Count missing, rejected and kept cells per column with a rule, plus the rejection rate of non-null cells."""
    outcomes_df = cells.count_outcomes(raw_df, profile=profile)
    report_df = cells.fill_missing_columns(
        outcomes_df, cells.columns_with_rules(raw_df, profile)
    )
    return report_df.selectExpr(
        "*", "try_divide(rejected, rejected + kept) AS reject_rate"
    )


def list_rejections(raw_df: DataFrame, profile: Profile = PLAYER_PROFILE) -> DataFrame:
    """Return each rejected cell with its raw value and rejection reason.

    The reason is ``blank`` for empty or space-only strings, ``range`` for well-formed numbers that
    are out of range, and ``format`` otherwise.
    """
    columns = cells.columns_with_rules(raw_df, profile)
    is_well_formed = cells.dispatch_by_rule(
        columns, profile, lambda rule: rule.well_formed("raw_value")
    )
    reason_expr = f"CASE WHEN trim(raw_value) = '' THEN 'blank' WHEN {is_well_formed} THEN 'range' ELSE 'format' END"
    rejected_df = cells.unpivot_cells(raw_df, columns, keep=["row_id"]).filter(
        cells.is_rejected(columns, profile)
    )
    return cells.with_column_names(
        rejected_df.selectExpr("*", f"{reason_expr} AS reason"), columns
    )


def get_top_rejected_values(
    raw_df: DataFrame, limit: int = 10, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Return each column's most frequent rejected values and their share of its rejections."""
    columns = cells.columns_with_rules(raw_df, profile)
    rejected_df = cells.unpivot_cells(raw_df, columns).filter(
        cells.is_rejected(columns, profile)
    )
    counts_df = rejected_df.groupBy("column_no", "raw_value").agg(
        count("*").alias("cell_count")
    )
    column_totals_df = counts_df.groupBy("column_no").agg(
        F.sum("cell_count").alias("total")
    )
    top_values_df = top_per_group(
        counts_df, ["column_no"], [desc("cell_count"), "raw_value"], limit
    )
    shares_df = top_values_df.join(broadcast(column_totals_df), "column_no").selectExpr(
        "column_no", "rank_no", "raw_value", "cell_count", "cell_count / total AS share"
    )
    return cells.with_column_names(shares_df, columns)


def compare_limits(
    raw_df: DataFrame,
    limits: Mapping[str, tuple[float, float]],
    profile: Profile = PLAYER_PROFILE,
) -> DataFrame:
    """For each column in ``limits``, count the cells that would be newly accepted or newly rejected."""
    columns = list(limits)
    validated_df = cells.unpivot_cells(raw_df, columns).selectExpr(
        "column_no",
        f"{cells.is_kept(columns, profile)} AS before",
        f"{cells.is_kept(columns, with_limits(limits, profile))} AS after",
    )
    counts_df = validated_df.groupBy("column_no").agg(
        expr("count_if(before) AS kept_before"),
        expr("count_if(after) AS kept_after"),
        expr("count_if(after AND NOT before) AS gained"),
        expr("count_if(before AND NOT after) AS lost"),
    )
    return cells.fill_missing_columns(counts_df, columns)


def sample_cells(
    raw_df: DataFrame,
    size: int,
    seed: int,
    profile: Profile = PLAYER_PROFILE,
    contenders: float | None = None,
) -> DataFrame:
    """Uniformly sample ``size`` kept and ``size`` rejected cells per column, or all of them if there are fewer.

    Selects the cells with the lowest hash of seed, column and ``row_id``, so the sample is independent
    of row order. To avoid a full sort, groups are counted first and pre-filtered by a hash threshold to
    about ``contenders`` candidates each. With the default, the Chernoff bound puts the probability of
    undersampling a group below 1e-21. If the sample is too small, sampling retries with more candidates.
    """
    columns = cells.columns_with_rules(raw_df, profile)
    column_stats_df = materialize(
        cells.count_outcomes(raw_df, profile=profile), "outcomes"
    ).selectExpr(
        "*",
        "least(nullif(kept, 0), nullif(rejected, 0)) AS smaller_size",
        f"xxhash64({int(seed)}L, {cells.column_name(columns)}) AS column_seed",
    )
    expected_count = sum(
        min(size, row.kept) + min(size, row.rejected)
        for row in column_stats_df.collect()
    )
    contenders = contenders or size + 50 + math.sqrt(2500 + 100 * size)
    while True:
        candidates_df = (
            cells.unpivot_cells(raw_df, columns, keep=["row_id"])
            .join(broadcast(column_stats_df), "column_no")
            .selectExpr("*", "xxhash64(column_seed, row_id) / pow(2, 64) + 0.5 AS draw")
            .filter(f"raw_value IS NOT NULL AND draw * smaller_size <= {contenders}")
            .selectExpr("*", f"{eval_once(cells.is_kept(columns, profile))} AS is_kept")
            .selectExpr(
                "*",
                "if(is_kept, 'kept', 'rejected') AS outcome",
                "if(is_kept, kept, rejected) AS group_size",
            )
            .filter(f"draw * group_size <= {contenders}")
        )
        sample_df = top_per_group(
            candidates_df, ["column_no", "outcome"], ["draw", "row_id"], size
        )
        sample_df = materialize(
            sample_df.select(
                "column_no", "row_id", "outcome", "raw_value", "group_size"
            ),
            "sample",
        )
        if sample_df.count() >= expected_count:
            return cells.with_column_names(sample_df, columns)
        contenders *= 4


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, rejected and kept cells per column; the cleaned table shows the first two only as nulls."""
    return compute_column_quality(read_player_rows(spark, data_dir))


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected cell, with its raw value and rejection reason, to an audit table and return it."""
    return write_table(
        list_rejections(read_player_rows_repartitioned(spark, data_dir)),
        new_scratch_path(spark, "rejected-cells"),
    )


def report_top_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent rejected values per column to help identify the rule or source to fix."""
    return get_top_rejected_values(read_player_rows_repartitioned(spark, data_dir))


def report_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, tuple[float, float]] = PROPOSED_LIMITS,
) -> DataFrame:
    """Preview the impact of new range limits on the player table without applying them."""
    return compare_limits(read_player_rows(spark, data_dir), limits)


def sample_cells_for_review(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each column's kept and rejected cells for manual rule review."""
    return sample_cells(read_player_rows_repartitioned(spark, data_dir), size, seed)
