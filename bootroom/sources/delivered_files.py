"""Parse CSV files stored one per row as ``file_id`` and ``content``, each with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lower,
    octet_length,
    size,
    sort_array,
    transform,
)

from bootroom.functions import csv_text
from bootroom.operators.skew import shuffle_parallelism, ensure_parallelism

RECORDS_PER_BLOCK = 256
OVERSIZED_BYTES = 16 << 20


def load_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load a directory tree as one row per file (each under 2 GB). ``file_id`` is a hash of the file's path.

    As usual in Spark, names that start with an underscore or a dot are ignored.
    """
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "path AS file_name",
            "modificationTime AS landed_at",
            "length AS file_bytes",
            "make_valid_utf8(string(content)) AS content",
        )
    )


def split_records(files: DataFrame) -> DataFrame:
    """Add ``names``, the file's column names, and ``records``, its data records as unparsed text.

    Null and empty files have neither.
    """
    content, lines, header = map(col, ("content", "lines", "header"))
    return (
        files.withColumn("lines", csv_text.records_of(content))
        .withColumn(
            "header",
            coalesce(csv_text.parse_fields(csv_text.extract_header(content)), array()),
        )
        .withColumn("folded", sort_array(transform(header, lambda cell: lower(cell))))
        # A generator is evaluated once per file, whereas a plain column would be inlined per name.
        .withColumn("repeated", explode(array(csv_text.find_duplicates(col("folded")))))
        .select(
            *files.columns,
            csv_text.column_names(header, col("repeated")).alias("names"),
            F.slice(lines, 2, size(lines)).alias("records"),
        )
    )


def split_into_blocks(files: DataFrame, *keep: str) -> DataFrame:
    """Split files into blocks with ``file_id``, ``keep``, ``names``, ``skipped`` (record offset) and ``records``.

    A file is parsed in the task that reads it, unless it exceeds ``OVERSIZED_BYTES``. In that case the task
    only finds record boundaries, which is cheap compared with parsing and cleaning fields, and the blocks are
    repartitioned across the cluster. A ``file_bytes`` column lets each branch skip reading the other's files.
    """
    blocks_expr = f"""transform(
        sequence(0, greatest(size(records) - 1, 0), {RECORDS_PER_BLOCK}),
        skipped -> named_struct('skipped', skipped, 'records', slice(records, skipped + 1, {RECORDS_PER_BLOCK})))"""
    file_size = (
        col("file_bytes") if "file_bytes" in files.columns else octet_length("content")
    )
    regular_df, oversized_df = (
        split_records(branch_df).selectExpr(
            "file_id", *keep, "names", f"inline({blocks_expr})"
        )
        for branch_df in (
            ensure_parallelism(
                files.filter(file_size.isNull() | (file_size <= OVERSIZED_BYTES)),
                "file_id",
            ),
            files.filter(file_size > OVERSIZED_BYTES),
        )
    )
    return regular_df.union(
        oversized_df.repartition(
            shuffle_parallelism(files.sparkSession), "file_id", "skipped"
        )
    )


def parse_records(blocks: DataFrame, *keep: str) -> DataFrame:
    """Parse blocks into one row per record: ``file_id``, ``keep``, 1-based ``record_no`` and ``cells``.

    A file with no records yields one row with null ``record_no`` and ``cells``.
    """
    records = blocks.selectExpr(
        "file_id", *keep, "skipped", "posexplode_outer(records) AS (position, record)"
    )
    record_no = expr("bigint(skipped + position + 1) AS record_no")
    return records.select(
        "file_id", *keep, record_no, csv_text.parse_fields(col("record")).alias("cells")
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Return one row per data record and header field. Short records are padded and long ones truncated."""
    return (
        parse_records(split_into_blocks(files), "names")
        .selectExpr(
            "file_id",
            "record_no",
            "posexplode(arrays_zip(names, cells)) AS (field_no, field)",
        )
        .selectExpr(
            "file_id",
            "record_no",
            "field_no",
            "field.names AS column_name",
            "field.cells AS cell",
        )
        .filter("record_no IS NOT NULL AND column_name IS NOT NULL")
    )
