"""Audit delivered CSV files for structural problems and columns without a cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, count, expr

from bootroom.functions import csv_text
from bootroom.functions import profile as rules
from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.functions.sqltext import literal
from bootroom.operators.skew import with_group_stats
from bootroom.plans.cleaning.deliveries import has_rule
from bootroom.sources.delivered_files import split_into_blocks
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_table

# Candidate rules for an unknown column, ordered from most to least specific.
CANDIDATE_RULES: Profile = {
    "url": rules.LINK,
    "date": rules.DATE,
    "money": rules.THOUSANDS,
    "work_rate": rules.WORK_RATE,
    "stars": rules.STARS,
    "rating": rules.RATING,
    "total": rules.TOTAL,
    "trim": rules.TEXT,
}


def audit_files(files_df: DataFrame) -> DataFrame:
    """Count header fields and total, short, long and multi-line records per file, and flag duplicate files.

    Duplicates are detected by a SHA-256 content hash, computed in the same scan as the counts.
    """
    file_stats_df = (
        split_into_blocks(
            files_df.selectExpr("*", "sha2(content, 256) AS digest"), "digest"
        )
        .selectExpr(
            "file_id",
            "digest",
            "size(names) AS header_fields",
            "explode_outer(records) AS record",
        )
        .withColumn("fields", array_size(csv_text.split_raw_fields(col("record"))))
        .groupBy("file_id", "digest", "header_fields")
        .agg(
            count("record").alias("record_count"),
            expr("count_if(fields < header_fields) AS short_records"),
            expr("count_if(fields > header_fields) AS long_records"),
            expr("count_if(contains(record, chr(10))) AS multi_line_records"),
        )
    )
    audit_df = with_group_stats(
        materialize(file_stats_df, "file-structure"), ["digest"], "file_id"
    )
    output_columns = file_stats_df.drop("digest").columns
    return audit_df.selectExpr(*output_columns, "nullif(group_min, file_id) AS copy_of")


def suggest_rules(
    files_df: DataFrame,
    candidates: Profile = CANDIDATE_RULES,
    min_percent: int = 80,
    profile: Profile = PLAYER_PROFILE,
) -> DataFrame:
    """For each column without a rule, suggest the first candidate that accepts ``min_percent`` of non-null cells."""
    is_unknown = f"NOT {has_rule('name', profile)}"
    blocks_df = split_into_blocks(files_df).filter(
        f"exists(names, name -> {is_unknown})"
    )
    unknown_cells_df = (
        blocks_df.selectExpr("names", "explode_outer(records) AS record")
        .select(csv_text.parse_fields(col("record")).alias("cells"), "names")
        .selectExpr("cells", "posexplode(names) AS (position, name)")
        .filter(is_unknown)
        .selectExpr("name AS column_name", "get(cells, position) AS cell")
    )
    rule_aggs = (
        expr(
            f"struct({literal(label)} AS label, count_if(cell IS NOT NULL AND {rule.keeps('cell')}) AS kept)"
        )
        for label, rule in candidates.items()
    )
    scores_df = unknown_cells_df.groupBy("column_name").agg(
        count("cell").alias("cell_count"), array(*rule_aggs).alias("trials")
    )
    meets_threshold = (
        f"cell_count > 0 AND 100 * trial.kept >= {int(min_percent)} * cell_count"
    )
    return scores_df.selectExpr(
        "*", f"get(filter(trials, trial -> {meets_threshold}), 0) AS fit"
    ).selectExpr(
        "column_name",
        "cell_count",
        "fit.label AS suggested_rule",
        "nvl(fit.kept, 0) AS kept_count",
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report problems that the permissive reader hides: padded or truncated records and duplicate files."""
    return audit_files(read_table(spark, data_dir, "player_files"))


def suggest_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule for each delivered column without one by testing the generic rules against its values."""
    return suggest_rules(read_table(spark, data_dir, "player_files"))
