"""The raw input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from bootroom.columns import FEED_COLUMNS, SOURCE_COLUMNS
from bootroom.functions.sqltext import string_schema
from bootroom.operators.skew import ensure_parallelism

_SHEET_COLUMNS = (
    "id",
    "trim",
    "url",
    "date",
    "performance",
    "total_performance",
    "price",
    "stars",
    "work_rate",
    "team_contract_end",
    "team_contract",
    "def",
    "shirt_number",
    "pass_accuracy",
    "remarks",
)
_PAGE_COLUMNS = (
    "team_name",
    "team_profile_url",
    "team_picture_url",
    "country",
    "league",
)

SCHEMAS = {
    "player_rows": f"row_id BIGINT, load_date DATE, scraped_at TIMESTAMP_LTZ, {string_schema(*SOURCE_COLUMNS)}",
    "player_updates": f"update_id BIGINT, scraped_at TIMESTAMP_LTZ, {string_schema(*FEED_COLUMNS)}",
    "player_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_LTZ, content STRING",
    "scout_sheets": f"sheet_id BIGINT, {string_schema(*_SHEET_COLUMNS)}",
    "team_pages": f"team_page_id BIGINT, {string_schema(*_PAGE_COLUMNS)}",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw table at ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw player loads: a row ID, a load date, a scrape timestamp and 79 string columns."""
    return read_table(spark, data_dir, "player_rows")


def read_player_rows_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw player loads for jobs that process most of their cells; see ``ensure_parallelism``."""
    return ensure_parallelism(read_player_rows(spark, data_dir), "row_id")


def stream_table(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir``, using the named table's schema."""
    # By default Spark ignores files over a week older than the newest one, which would drop late arrivals.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(landing_dir)
    )
