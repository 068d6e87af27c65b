"""Read and write CSV files with a shared dialect, so that written files can be read back.

Files are UTF-8 and start with a header. Quoted fields may span lines and escape quotes by doubling
them; backslashes are literal characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StringType, StructField, StructType

from bootroom.functions.sqltext import count_true, literal, quoted

# Without charToEscapeQuoteEscaping, the parser drops NUL characters from quoted fields.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
DIALECT = {**QUOTING, "header": True, "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd"}

# Writer options that preserve leading and trailing whitespace.
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
VERBATIM_OPTIONS = {**_NO_TRIM_OPTIONS, "quoteAll": True}
_WHITE_SPACE = "".join(map(chr, range(ord(" ") + 1)))

# Sort column for single-file output. It is dropped before writing.
ROW_ORDER = "_bootroom_row_order"

CELLS_PER_FILE = 8_000_000


class HeaderMismatch(ValueError):
    """Raised when the files in an export don't all have the same header."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a file, directory tree or glob of CSV files that share one header.

    Without a schema, all columns are strings named by the header or by ``name=value`` partition directories.
    A header mismatch (ignoring case) then fails the read instead of filling the wrong columns.
    Lines end in LF, CRLF or CR. Empty fields are null, short records are padded and long ones truncated.
    ``options`` are passed to Spark's CSV reader.
    """
    if schema is None:
        return CsvExport(spark, path, **options).read()
    return spark.read.options(**{**DIALECT, "multiLine": True, **options}).csv(
        path, schema=schema
    )


class CsvExport:
    """A set of CSV files, with ``header`` inferred from one file and partition columns in ``from_folders``.

    Empty and duplicate header names are suffixed with their position.
    """

    def __init__(self, spark: SparkSession, path: str, **options: object) -> None:
        self.spark, self.path = spark, path
        options = {**DIALECT, "multiLine": True, **options}
        self.header = (
            spark.read.options(**{**options, "recursiveFileLookup": True})
            .csv(path)
            .columns
        )
        self.from_folders = _get_partition_columns(spark, path, self.header)
        self._options = {"recursiveFileLookup": not self.from_folders, **options}

    def read(self, without: Sequence[str] = ()) -> DataFrame:
        """Read all files except those in ``without``, with every column as a string.

        Spark validates each file's header on read, unless it has empty or duplicate names. Such headers
        are validated here in a separate pass.
        """
        spark_can_validate = not _has_renamed_columns(self.header)
        if self._options["header"] and not spark_can_validate:
            fields = [f"_field_{index}" for index in range(len(self.header) + 1)]
            records = self._scan(fields, without, header=False)
            self.check_headers(
                records.select(
                    "_metadata.file_path", monotonically_increasing_id(), array(*fields)
                )
            )
        return self._scan(self.header, without, enforceSchema=not spark_can_validate)

    def check_headers(self, records: DataFrame) -> None:
        """Raise ``HeaderMismatch`` unless each file's first record matches the expected header.

        ``records`` has three columns: the file, the record's position in it, and its cells as an array.
        """
        num_columns = len(self.header)
        was_renamed = _has_renamed_columns(self.header)
        conditions = [
            (
                f"get(cells, {num_columns}) IS NULL"
                if was_renamed
                else f"size(cells) = {num_columns}"
            )
        ]
        for index, name in enumerate(self.header):
            cell = f"lower(get(cells, {index}))"
            renamed = f"concat(nvl({cell}, '_c'), {index})" if was_renamed else "NULL"
            conditions.append(f"lower({literal(name)}) IN ({cell}, {renamed})")
        header_matches = expr(
            f"min_by({count_true(conditions)} = {len(conditions)}, place) AS conforms"
        )
        if (
            mismatch := records.toDF("file", "place", "cells")
            .groupBy("file")
            .agg(header_matches)
            .filter("NOT conforms")
            .first()
        ):
            raise HeaderMismatch(f"The header of {mismatch.file} is not {self.header}")

    def _scan(
        self, names: list[str], without: Sequence[str], **options: object
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in names + self.from_folders]
        )
        df = self.spark.read.options(**{**self._options, **options}).csv(
            self.path, schema=schema
        )
        return (
            df.filter(~df.metadataColumn("_metadata")["file_path"].isin(without))
            if without
            else df
        )


def _get_partition_columns(
    spark: SparkSession, path: str, header: list[str]
) -> list[str]:
    """Return the partition columns that appear only in directory names, not in the header."""
    partition_cols = spark.read.text(path).columns[1:]
    path_only_cols = [
        name for name in partition_cols if name.lower() not in map(str.lower, header)
    ]
    if path_only_cols and path_only_cols != partition_cols:
        raise ValueError(
            f"The files at {path} hold some of the columns that their folders name, but not all: {partition_cols}"
        )
    return path_only_cols


def _has_renamed_columns(header: list[str]) -> bool:
    """Whether Spark appended positions to empty or repeated names of this header."""
    base_names = [
        name.lower().removesuffix(str(index))
        for index, name in enumerate(header)
        if name.endswith(str(index))
    ]
    return "_c" in base_names or len(set(base_names)) < len(base_names)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, **options: object
) -> None:
    """Write a DataFrame to a new directory of CSV files. Fails if the path exists, leaving it untouched.

    Nulls are written as empty fields and empty strings as two quotes; strings are trimmed.
    Spark reads a multi-line file in one task, so output rolls over to a new file after ``CELLS_PER_FILE`` cells.
    ``single_file`` writes one file and preserves row order. Only the write then runs in a single
    task; the rows are still computed in parallel. ``options`` are passed to Spark's CSV writer.
    """
    if single_file:
        if ROW_ORDER not in df.columns:
            df = df.withColumn(ROW_ORDER, monotonically_increasing_id())
        df = df.repartition(1).sortWithinPartitions(ROW_ORDER)
    elif int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0:
        options = {
            "maxRecordsPerFile": CELLS_PER_FILE // max(len(df.columns), 1),
            **options,
        }
    df = df.drop(ROW_ORDER)
    if (
        any(name != name.strip(_WHITE_SPACE) for name in df.columns)
        and not options.keys() & _NO_TRIM_OPTIONS.keys()
    ):
        # The writer would also trim the header, making a raw " wage" indistinguishable from the cleaned "wage".
        string_cols = (name for name, dtype in df.dtypes if dtype == "string")
        df = df.withColumns(
            {name: btrim(col(quoted(name)), lit(_WHITE_SPACE)) for name in string_cols}
        )
        options = {**_NO_TRIM_OPTIONS, **options}
    # A record with a single empty field would be a blank line, which readers skip.
    null_options = {"nullValue": '""'} if len(df.columns) == 1 else {}
    df.write.mode("errorifexists").options(
        **{**DIALECT, **null_options, **options}
    ).csv(path)
