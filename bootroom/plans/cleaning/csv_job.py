"""CSV-to-CSV cleaning job and plain CSV export."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.operators.cleaning import warn_columns_without_rules, select_cleaned
from bootroom.sources.csv_folder import ROW_ORDER, HeaderMismatch, read_csv, write_csv
from bootroom.sources.folders import escape_glob
from bootroom.sources.large_csv import read_csv_balanced
from bootroom.sources.scratch import new_scratch_path
from bootroom.sources.tables import read_table


def clean_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    single_file: bool = False,
    profile: Profile = PLAYER_PROFILE,
    large_file_bytes: int | None = None,
) -> DataFrame:
    """Clean a raw CSV export, write it to a new CSV directory, and return the output as a typed DataFrame.

    Invalid values become null, no record is dropped, and columns without a rule are logged and kept.
    Fails if ``output_path`` exists, and raises ``HeaderMismatch`` if the files have different headers.
    With ``single_file``, record order is preserved.

    An export with many files is read, cleaned and written in one pass without a shuffle. For exports with
    few or very large files, and for ``large_file_bytes``, see ``read_csv_balanced``.
    """
    raw_df = read_csv_balanced(spark, input_path, large_file_bytes)
    warn_columns_without_rules(raw_df.drop(ROW_ORDER).columns, profile)
    cleaned_df = select_cleaned(raw_df, *raw_df.columns, profile=profile)
    try:
        write_csv(cleaned_df, output_path, single_file)
    except Py4JJavaError as error:
        if "CSVHeaderChecker" in str(error):
            raise HeaderMismatch(
                f"The files at {input_path} don't all have the same header"
            ) from error
        raise
    return read_csv(spark, escape_glob(output_path), cleaned_df.drop(ROW_ORDER).schema)


def export_scout_sheets_csv(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the raw scouting sheets to a CSV directory and read them back."""
    sheets_df = read_table(spark, data_dir, "scout_sheets")
    path = new_scratch_path(spark, "scout-sheets-csv")
    write_csv(sheets_df, path, single_file)
    return read_csv(spark, escape_glob(path), sheets_df.schema)
