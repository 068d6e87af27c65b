"""Merge the update feed, main table and delivered files cell by cell into one record per player and version."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bootroom.columns import ATTRIBUTES, SNAPSHOT_KEY, SOURCE_COLUMNS
from bootroom.functions.sqltext import count_true, literal, quoted
from bootroom.operators.cleaning import clean_column, select_cleaned
from bootroom.operators.snapshots import with_valid_keys
from bootroom.plans.cleaning.deliveries import align_records
from bootroom.plans.cleaning.whole_tables import pack_ratings
from bootroom.sources.scratch import new_scratch_path, write_table
from bootroom.sources.tables import read_player_rows_repartitioned, read_table

# Sources in descending priority, each with the sort key that orders its records. Sort keys are never null.
_SOURCE_ORDER_KEYS = {
    "updates": "struct(scraped_at, update_id)",
    "rows": f"nvl(row_id, {-(2**63)}L)",
    "files": "struct(landed_at, file_id, record_no)",
}
_CONTRACT_DATES = ("team_contract_start", "team_contract_end")


def _clean_and_rank_source(raw_df: DataFrame, source: str) -> DataFrame:
    """Clean records with valid keys, prefixing the rank and attribute columns with the source, e.g. ``rows_age``."""
    columns = [name for name in ATTRIBUTES if name in raw_df.columns]
    ranked_df = raw_df.selectExpr(
        f"{_SOURCE_ORDER_KEYS[source]} AS rank", *map(quoted, (*SNAPSHOT_KEY, *columns))
    )
    records = select_cleaned(with_valid_keys(ranked_df), *ranked_df.columns)
    return records.selectExpr(
        *SNAPSHOT_KEY,
        *(f"{quoted(name)} AS {source}_{name}" for name in ("rank", *columns)),
    )


def _get_latest_valid_cells(**source_dfs: DataFrame) -> DataFrame:
    """Return one row per id and version, with each source's latest valid values and record count."""
    ranked_dfs = (
        _clean_and_rank_source(df, source) for source, df in source_dfs.items()
    )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranked_dfs
    )
    dtypes = dict(records.dtypes)

    def latest_valid_expr(source: str, name: str) -> str:
        column = f"{source}_{name}"
        condition = "!= ''" if dtypes[column] == "string" else "IS NOT NULL"
        return f"max_by({column}, if({column} {condition}, {source}_rank, NULL)) AS {column}"

    value_exprs = (
        latest_valid_expr(source, name)
        for source in source_dfs
        for name in ATTRIBUTES
        if f"{source}_{name}" in dtypes
    )
    count_exprs = (f"count({source}_rank) AS {source}_count" for source in source_dfs)
    return records.groupBy(*SNAPSHOT_KEY).agg(*map(expr, (*value_exprs, *count_exprs)))


def consolidate(
    raw_updates: DataFrame, raw_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Build one cleaned record per valid id and version, coalescing each column by source priority.

    The feed takes precedence, then the main table, then the files; within a source, later records take
    precedence. A null, empty or rejected value never overrides a valid one. Contract dates are derived
    from the selected contract. The ``cell_sources`` struct tracks whether each value came from ``updates``,
    ``rows`` or ``files``, and ``record_count`` counts the input records after deduplicating feed messages.

    Map-side aggregation limits skew: a player with many records shuffles only one row per task.
    """
    # Every value is shuffled with its sort key. Aggregated separately, the main table needs only one number for it.
    main_df = _get_latest_valid_cells(rows=raw_rows)
    other_sources_df = _get_latest_valid_cells(
        updates=raw_updates.distinct(), files=align_records(files, keep=["landed_at"])
    )
    joined_df = main_df.join(other_sources_df, list(SNAPSHOT_KEY), "full")

    value_exprs, lineage_exprs = [], []
    for name in ATTRIBUTES:
        source_cols = {
            source: f"{source}_{name}"
            for source in _SOURCE_ORDER_KEYS
            if f"{source}_{name}" in joined_df.columns
        }
        cases = (
            f"WHEN {column} IS NOT NULL THEN {literal(source)}"
            for source, column in source_cols.items()
        )
        value_exprs.append(
            f"coalesce({', '.join(source_cols.values())}) AS {quoted(name)}"
        )
        lineage_exprs.append(f"CASE {' '.join(cases)} END AS {quoted(name)}")
    record_count = " + ".join(
        f"nvl({source}_count, 0)" for source in _SOURCE_ORDER_KEYS
    )
    audit_exprs = (
        f"{record_count} AS record_count",
        f"struct({', '.join(lineage_exprs)}) AS cell_sources",
    )
    # Cleaning the contract again leaves its text unchanged and adds its date columns.
    consolidated_df = clean_column(
        joined_df.selectExpr(*SNAPSHOT_KEY, *value_exprs, *audit_exprs), "team_contract"
    )
    output_cols = (quoted(name) for name in SOURCE_COLUMNS if name != "index")
    return consolidated_df.selectExpr(
        *output_cols, *_CONTRACT_DATES, "record_count", "cell_sources"
    )


def consolidate_player_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records consolidated from all three sources and return them with per-source cell counts."""
    consolidated_df = consolidate(
        read_table(spark, data_dir, "player_updates"),
        read_player_rows_repartitioned(spark, data_dir),
        read_table(spark, data_dir, "player_files"),
    )
    source_count_exprs = (
        f"{count_true(f'cell_sources.{quoted(name)} = {literal(source)}' for name in ATTRIBUTES)} AS from_{source}"
        for source in _SOURCE_ORDER_KEYS
    )
    stored_df = write_table(
        consolidated_df, new_scratch_path(spark, "consolidated-players")
    )
    result_df = pack_ratings(stored_df).selectExpr(
        "* EXCEPT (record_count)", "record_count", *source_count_exprs
    )
    return result_df.drop("cell_sources")
