"""Data quality gates that keep invalid rows and failed deliveries out of published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr

from bootroom.functions.sqltext import count_true, quoted
from bootroom.functions.times import utc_day
from bootroom.operators import cells
from bootroom.operators.cleaning import clean_table, select_cleaned
from bootroom.operators.skew import join_lookup
from bootroom.sources.folders import Folder
from bootroom.sources.published import PublishedTable
from bootroom.sources.scratch import materialize, new_scratch_path, write_table
from bootroom.sources.tables import read_player_rows_repartitioned


def _clean_with_raw_struct(raw_df: DataFrame) -> DataFrame:
    return select_cleaned(
        raw_df.selectExpr("*", "struct(*) AS raw"), *raw_df.columns, "raw"
    )


def _route_records(df: DataFrame, max_rejected: int, passing: str) -> DataFrame:
    """Add ``rejected_count``, ``status`` and ``destination``, retaining ``raw`` only for quarantined records."""
    columns = [quoted(name) for name in cells.columns_with_rules(df.select("raw.*"))]
    rejected_count_expr = count_true(
        f"raw.{name} IS NOT NULL AND {name} IS NULL" for name in columns
    )
    status = f"""CASE WHEN id IS NULL THEN 'no_id'
                      WHEN update_version IS NULL THEN 'no_version'
                      WHEN rejected_count > {int(max_rejected)} THEN 'too_dirty'
                      ELSE '{passing}' END"""
    return (
        df.selectExpr("*", f"{rejected_count_expr} AS rejected_count")
        .selectExpr("*", f"{status} AS status")
        .withColumn("raw", expr(f"if(status = '{passing}', NULL, raw)"))
        .selectExpr("*", "if(raw IS NULL, 'accepted', 'quarantine') AS destination")
    )


def read_accepted_and_quarantined(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the accepted and quarantined rows of the load stored at ``path``."""
    stored_df = PublishedTable(spark, path).read()
    accepted_df = stored_df.filter("destination = 'accepted'").drop(
        "raw", "destination"
    )
    return accepted_df, stored_df.filter("destination = 'quarantine'").select(
        "raw.*", "rejected_count", "status"
    )


def write_accepted_and_quarantined(
    raw_df: DataFrame, path: str, max_rejected: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Write cleaned valid rows and raw quarantined rows as two tables under a new path, and return both.

    A row is quarantined if it has no valid id, no valid version, or more than ``max_rejected``
    rejected cells. Its raw values are preserved so it can be repaired and reloaded. One job writes
    both tables, so the input is read once and every row goes to exactly one of them.
    """
    if Folder(raw_df.sparkSession, path).exists():
        raise FileExistsError(path)
    table = PublishedTable(raw_df.sparkSession, path, partition_by="destination")
    table.publish(
        _route_records(_clean_with_raw_struct(raw_df), max_rejected, passing="accepted")
    )
    return read_accepted_and_quarantined(raw_df.sparkSession, path)


def _fill_by_majority_vote(
    df: DataFrame, reference_df: DataFrame, column: str, by: str
) -> DataFrame:
    """Fill nulls in ``column`` with the strict majority value among reference rows with the same ``by`` key."""
    counts_df = (
        reference_df.groupBy(expr(f"{by} AS _peers"), column)
        .count()
        .filter("_peers IS NOT NULL")
    )
    majority_expr = expr(
        f"if(2 * max(count) > sum(count), max_by({column}, count), NULL) AS _usual"
    )
    majority_df = counts_df.groupBy("_peers").agg(majority_expr)
    joined_df = join_lookup(
        df.selectExpr("*", f"{by} AS _peers"),
        majority_df,
        ["_peers"],
        spread_by="row_id",
    )
    return joined_df.withColumn(column, coalesce(column, "_usual")).drop(
        "_peers", "_usual"
    )


def release_recoverable_rows(
    spark: SparkSession, path: str, max_rejected: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Recover missing keys in quarantine, move rows that now pass to the accepted table, and return both tables.

    A missing id is filled by majority vote of accepted rows with the same profile URL, and a missing
    version by majority vote of accepted rows scraped on the same UTC day. Moved rows get the status
    ``released`` and are excluded from voting, which makes this idempotent. Both tables are updated in
    one commit, without rewriting previously accepted rows.
    """
    accepted_df, quarantined_df = read_accepted_and_quarantined(spark, path)
    reference_df = accepted_df.filter("status = 'accepted'")
    replay_df = materialize(
        _clean_with_raw_struct(quarantined_df.drop("rejected_count", "status")),
        "quarantined",
    )
    replay_df = _fill_by_majority_vote(replay_df, reference_df, "id", by="profile_url")
    replay_df = _fill_by_majority_vote(
        replay_df, reference_df, "update_version", by=utc_day("scraped_at")
    )
    PublishedTable(spark, path).append(
        _route_records(replay_df, max_rejected, passing="released"),
        instead_of=["quarantine"],
    )
    return read_accepted_and_quarantined(spark, path)


def evaluate_delivery_quality(raw_df: DataFrame, max_percent: int = 20) -> DataFrame:
    """Count rejections per ``load_date``; a delivery passes if its worst column is at most ``max_percent`` rejected."""
    outcomes_df = cells.with_column_names(
        cells.count_outcomes(raw_df, by=["load_date"]), cells.columns_with_rules(raw_df)
    )
    delivery_stats_df = outcomes_df.groupBy("load_date").agg(
        expr("max(missing + rejected + kept) AS row_count"),
        F.sum("rejected").alias("rejected_count"),
        expr(
            "min_by(column_name, (-rejected, column_name)) FILTER (WHERE rejected > 0) AS worst_column"
        ),
        F.max("rejected").alias("worst_count"),
    )
    return delivery_stats_df.selectExpr(
        "*", f"100 * worst_count <= {int(max_percent)} * row_count AS passed"
    )


def publish_passing_deliveries(
    raw_df: DataFrame, output_path: str, max_percent: int = 20
) -> DataFrame:
    """Write cleaned rows from passing deliveries to a new table; return quality results and published row counts."""
    daily_quality_df = materialize(
        evaluate_delivery_quality(raw_df, max_percent), "delivery-verdicts"
    )
    passing_df = raw_df.join(
        broadcast(daily_quality_df.filter("passed")), "load_date", "left_semi"
    ).select(*raw_df.columns)
    published_df = write_table(clean_table(passing_df), output_path)
    published_counts_df = published_df.groupBy("load_date").agg(
        count("*").alias("published_rows")
    )
    return daily_quality_df.join(published_counts_df, "load_date", "left").fillna(
        0, ["published_rows"]
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the player table into accepted and quarantined rows, and return each row's status."""
    tables = write_accepted_and_quarantined(
        read_player_rows_repartitioned(spark, data_dir),
        new_scratch_path(spark, "screened-load"),
    )
    accepted_df, quarantined_df = (
        df.select("row_id", "rejected_count", "status") for df in tables
    )
    return accepted_df.unionByName(quarantined_df)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the player table, release quarantined rows with recoverable keys, and return each row's status."""
    path = new_scratch_path(spark, "replayed-load")
    write_accepted_and_quarantined(
        read_player_rows_repartitioned(spark, data_dir), path
    )
    accepted_df, quarantined_df = release_recoverable_rows(spark, path)
    accepted_keys_df = accepted_df.select("row_id", "status", "id", "update_version")
    return accepted_keys_df.unionByName(
        quarantined_df.select("row_id", "status"), allowMissingColumns=True
    )


def run_delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each delivery unless a column's rejection rate is too high, e.g. after a source format change."""
    return publish_passing_deliveries(
        read_player_rows_repartitioned(spark, data_dir),
        new_scratch_path(spark, "gated-deliveries"),
    )
