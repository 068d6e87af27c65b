"""Ingest and clean many source CSV files with different headers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bootroom.columns import SOURCE_COLUMNS
from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.functions.sqltext import array_of, literal, quoted
from bootroom.operators.cleaning import select_cleaned, select_columns
from bootroom.plans.cleaning.whole_tables import pack_ratings
from bootroom.sources.delivered_files import (
    parse_records,
    read_cells,
    split_into_blocks,
    split_records,
)
from bootroom.sources.folders import Folder, escape_glob
from bootroom.sources.scratch import new_scratch_path, write_table
from bootroom.sources.tables import read_table

logger = logging.getLogger(__name__)

REPORT_FOLDER = "_reports/columns_without_rule"
HEADER_ONLY_REPORT_FOLDER = "_reports/files_without_records"


def has_rule(name_expr: str, profile: Profile) -> str:
    """Build a SQL predicate that tests whether ``name_expr`` evaluates to a column name in the profile."""
    return f"{name_expr} IN ({', '.join(map(literal, profile))})"


def find_columns_without_rule(
    headers_df: DataFrame, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Return each column in ``names`` that has no rule, with its file count, first file and suggested name."""
    names_df = headers_df.selectExpr(
        "file_id", "explode(array_distinct(names)) AS column_name"
    )
    normalized_name = "lower(trim(column_name))"
    return (
        names_df.filter(f"NOT {has_rule('column_name', profile)}")
        .groupBy("column_name")
        .agg(count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
        .selectExpr(
            "*",
            f"if({has_rule(normalized_name, profile)}, {normalized_name}, NULL) AS near_name",
        )
    )


def align_records(
    files: DataFrame, profile: Profile = PLAYER_PROFILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Align the records of all files to one raw schema, with a string column for every name in the profile.

    Columns missing from a file are null. Values of columns outside the profile are kept in ``other_cells``,
    an array of ``column_name`` and ``cell`` structs. Headers are resolved once per block, not per record.
    A file without records yields one row with a null ``record_no``. File columns in ``keep`` are passed through.
    """
    blocks_df = split_into_blocks(files, *keep).selectExpr(
        "*",
        f"transform({array_of(map(literal, profile))}, name -> int(array_position(names, name)) - 1) AS ruled_at",
        f"""filter(transform(names, (name, position) -> named_struct('name', name, 'position', position)),
                   field -> NOT {has_rule("field.name", profile)}) AS others""",
    )
    return parse_records(blocks_df, *keep, "ruled_at", "others").selectExpr(
        "file_id",
        *keep,
        "record_no",
        *(
            f"get(cells, get(ruled_at, {index})) AS {quoted(name)}"
            for index, name in enumerate(profile)
        ),
        """transform(others, field -> named_struct('column_name', field.name, 'cell', get(cells, field.position)))
           AS other_cells""",
    )


def clean_delivered_files(
    files: DataFrame, output_path: str, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Clean each record using its file's header, write all records to one new table, and return it.

    Columns without a rule are listed in a report under the table directory, built from the output of
    the same pass. Fails if ``output_path`` exists.
    """
    spark = files.sparkSession
    records_df = align_records(files, profile)
    cleaned_df = select_cleaned(records_df, *records_df.columns, profile=profile)
    output_df = cleaned_df.selectExpr(
        "*", "if(record_no IS NULL, 'lone_headers', 'records') AS section"
    )
    output_df.write.mode("errorifexists").partitionBy("section").parquet(output_path)

    def read_output(path: str) -> DataFrame:
        return select_columns(
            spark.read.schema(cleaned_df.schema).parquet(escape_glob(path)),
            *cleaned_df.columns,
        )

    output_dir = Folder(spark, output_path)
    if has_header_only_files := output_dir.exists("section=lone_headers"):
        output_dir.move("section=lone_headers", HEADER_ONLY_REPORT_FOLDER)
    written_df = read_output(output_path)
    first_rows_df = written_df.filter("record_no = 1")
    if has_header_only_files:
        first_rows_df = first_rows_df.union(
            read_output(f"{output_path}/{HEADER_ONLY_REPORT_FOLDER}")
        )
    headers_df = first_rows_df.selectExpr("file_id", "other_cells.column_name AS names")
    report_path = f"{output_path}/{REPORT_FOLDER}"
    unknown_column_count = write_table(
        find_columns_without_rule(headers_df, profile), report_path
    ).count()
    if unknown_column_count:
        logger.warning(
            "%d column names have no cleaning rule; they are listed in %s",
            unknown_column_count,
            report_path,
        )
    return written_df


def clean_delivered_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all source files into one typed table and return its player columns."""
    cleaned_df = clean_delivered_files(
        read_table(spark, data_dir, "player_files"),
        new_scratch_path(spark, "delivered-players"),
    )
    return pack_ratings(
        select_columns(
            cleaned_df,
            "file_id",
            *SOURCE_COLUMNS,
            "team_contract_start",
            "team_contract_end",
        )
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every source file as parsed, before any cleaning."""
    return read_cells(read_table(spark, data_dir, "player_files"))


def report_columns_without_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source columns that have no cleaning rule, to help catch misspelled headers."""
    return find_columns_without_rule(
        split_records(read_table(spark, data_dir, "player_files"))
    )
