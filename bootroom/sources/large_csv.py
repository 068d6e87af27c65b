"""Read very large CSV files with multi-line fields in parallel.

Spark reads each such file in a single task, because a task that starts mid-file cannot know whether
it is inside quotes. This module reads the file's splits as plain lines, in two passes. The first
computes each split's final quote state for both possible initial states; chaining the results gives
each split's actual initial state. The second assembles records locally within each split. Only the
fragments at split boundaries are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from bootroom.functions.csv_text import parse_fields, ends_in_quotes
from bootroom.functions.sqltext import quoted, string_schema
from bootroom.operators.skew import ensure_parallelism
from bootroom.sources.csv_folder import QUOTING, ROW_ORDER, CsvExport
from bootroom.sources.folders import detect_line_ending
from bootroom.sources.scratch import materialize

_NEVER_SPLIT_BYTES = 1 << 30
_EDGE_RECORD_CHARS = 1 << 24

_FILE_TYPE = "STRUCT<file_path: STRING, from_folders: ARRAY<STRING>>"
_FRAGMENT_TYPE = (
    "STRUCT<number: BIGINT, starts_record: BOOLEAN, size: BIGINT, text: STRING>"
)
_SPLIT_SUMMARY_SCHEMA = f"file {_FILE_TYPE}, split BIGINT, starts_open BOOLEAN, ends_open BOOLEAN, is_odd BOOLEAN, edges ARRAY<{_FRAGMENT_TYPE}>"
_RECORD_SCHEMA = (
    f"file {_FILE_TYPE}, place STRUCT<split: BIGINT, number: BIGINT>, text STRING"
)


def read_csv_balanced(
    spark: SparkSession, path: str, large_file_bytes: int | None = None
) -> DataFrame:
    """Read the same string rows as ``read_csv``, distributed across the cluster regardless of file sizes.

    Splitting costs a second pass, so only files larger than ``large_file_bytes`` are split. The default
    is 1 GB, so the input per task doesn't grow with the export. Splitting affects neither the rows nor
    header validation. ``ROW_ORDER`` holds each row's position.

    Falls back to Spark's reader for files that only it can parse: those that end inside quotes, mix line
    endings outside quotes, contain U+FFFF, or have a record of over 16 million characters at a split boundary.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    max_file_bytes = files_df.selectExpr("nvl(max(length), 0)").first()[0]
    if large_file_bytes is None:
        large_file_bytes = _NEVER_SPLIT_BYTES
    export = CsvExport(spark, path)
    if max_file_bytes <= large_file_bytes:
        return ensure_parallelism(_with_row_order(export.read()))

    large_files = [
        file
        for (file,) in files_df.filter(f"length > {large_file_bytes}")
        .select("_metadata.file_path")
        .collect()
    ]
    # Use an RDD so that both passes see the same splits, even if the cluster changes between them.
    lines_rdd = _lines(export, large_files).rdd
    summaries_df = materialize(
        spark.createDataFrame(
            lines_rdd.mapPartitions(_summarise_splits), _SPLIT_SUMMARY_SCHEMA
        ),
        "csv-splits",
    )
    open_splits, boundary_records_df, unsplittable_files = _resolve_split_boundaries(
        summaries_df
    )
    splittable_files = sorted(set(large_files) - unsplittable_files)
    export.check_headers(
        boundary_records_df.filter("is_header").select(
            "file.file_path", "place", parse_fields(col("text"))
        )
    )

    interior_rdd = lines_rdd.mapPartitions(
        partial(_iter_interior_records, set(splittable_files), open_splits)
    )
    records_df = spark.createDataFrame(interior_rdd, _RECORD_SCHEMA, verifySchema=False)
    records_df = records_df.union(
        boundary_records_df.filter("NOT is_header").drop("is_header")
    )
    # Pad each record with two empty fields so it parses as it would mid-file, e.g. keeping a leading U+FEFF.
    fields = from_csv(
        expr("',' || text || ','"), string_schema(ROW_ORDER, *export.header), QUOTING
    )
    parsed_df = records_df.withColumn("fields", fields).selectExpr(
        *(f"fields.{quoted(name)}" for name in export.header),
        *(f"file.from_folders[{index}]" for index in range(len(export.from_folders))),
        "(file.file_path, place)",
    )
    return _with_row_order(export.read(without=splittable_files)).union(parsed_df)


def _with_row_order(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    position = struct(
        metadata["file_block_start"].alias("split"),
        monotonically_increasing_id().alias("number"),
    )
    return df.withColumn(
        ROW_ORDER,
        struct(metadata["file_path"].alias("file_path"), position.alias("place")),
    )


def _lines(export: CsvExport, files: list[str]) -> DataFrame:
    """Read the files as lines, each with its final quote state for both possible initial states.

    As in Spark's reader, a file's line ending is detected from its first line. Lines are also split on
    any bare LF, and ``line_feeds_before`` counts those since the last actual line ending.
    """
    line_endings = {file: detect_line_ending(export.spark, file) for file in files}
    reader = export.spark.read.schema(string_schema("value", *export.from_folders))
    reader = reader.option("recursiveFileLookup", not export.from_folders)
    partition_values = array(*map(quoted, export.from_folders)).alias("from_folders")
    scans = (
        reader.text(export.path, lineSep=line_ending)
        .filter(
            col("_metadata.file_path").isin(
                [file for file in files if line_endings[file] == line_ending]
            )
        )
        .select(
            struct("_metadata.file_path", partition_values).alias("file"),
            col("_metadata.file_block_start").alias("split"),
            posexplode(F.split("value", "\n")).alias("line_feeds_before", "text"),
        )
        for line_ending in sorted(set(line_endings.values()))
    )
    return reduce(DataFrame.union, scans).withColumns(
        {
            "open_if_closed": ends_in_quotes(col("text"), starts_in_quotes=False),
            "open_if_open": ends_in_quotes(col("text"), starts_in_quotes=True),
        }
    )


class _FragmentAssembler:
    """Assembles a split's lines into record fragments. ``edges`` holds the first and any incomplete last one."""

    def __init__(self, starts_in_quotes: bool, max_chars: float):
        self.is_open = starts_in_quotes
        self.is_odd = False
        self.edges = []
        self._starts_record = not starts_in_quotes
        self._max_chars = max_chars
        self._number, self._size, self._lines = 0, -1, []

    def add(self, line: Row) -> tuple[int, str] | None:
        """Add a line and return the index and text of any interior record it completes. Empty lines aren't records."""
        if (line.line_feeds_before and not self.is_open) or "\uffff" in line.text:
            self.is_odd = True
        if not line.text and not self.is_open:
            return None
        self._size += len(line.text) + 1
        if self._size <= self._max_chars:
            self._lines.append(line.text)
        self.is_open = line.open_if_open if self.is_open else line.open_if_closed
        return None if self.is_open else self._cut(is_edge=not self.edges)

    def finish(self) -> None:
        if self._size >= 0:
            self._cut(is_edge=True)

    def _cut(self, is_edge: bool) -> tuple[int, str] | None:
        index, text = self._number, "\n".join(self._lines)
        if is_edge:
            self.edges.append((index, self._starts_record, self._size, text))
        self._starts_record, self._number, self._size, self._lines = (
            True,
            index + 1,
            -1,
            [],
        )
        return None if is_edge else (index, text)


def _summarise_splits(lines: Iterable[Row]) -> Iterator[tuple]:
    """Yield two rows per split, one per initial quote state, with the final state and boundary fragments."""
    for (file, split), split_lines in groupby(lines, attrgetter("file", "split")):
        assemblers = {
            starts_in_quotes: _FragmentAssembler(starts_in_quotes, _EDGE_RECORD_CHARS)
            for starts_in_quotes in (False, True)
        }
        for line in split_lines:
            for assembler in assemblers.values():
                assembler.add(line)
        for starts_in_quotes, assembler in assemblers.items():
            assembler.finish()
            yield file, split, starts_in_quotes, assembler.is_open, assembler.is_odd, assembler.edges


def _resolve_split_boundaries(
    summaries_df: DataFrame,
) -> tuple[set[tuple[str, int]], DataFrame, set[str]]:
    """Return the splits that start inside quotes, the boundary records and the unsplittable files.

    Only a few flags per split are collected to the driver, less than Spark itself keeps to plan the scan.
    """
    in_quotes_by_file = {}
    unsplittable_files = set()
    start_states = []
    states = summaries_df.select(
        "file.file_path", "split", "starts_open", "ends_open", "is_odd"
    ).collect()
    for (file, split), transitions in groupby(
        sorted(states), attrgetter("file_path", "split")
    ):
        transition = list(transitions)[in_quotes_by_file.get(file, False)]
        in_quotes_by_file[file] = transition.ends_open
        start_states.append((file, split, transition.starts_open))
        if transition.is_odd:
            unsplittable_files.add(file)
    start_states_df = summaries_df.sparkSession.createDataFrame(
        start_states, "file_path STRING, split BIGINT, starts_open BOOLEAN"
    )
    fragments_df = (
        summaries_df.selectExpr(
            "file.file_path", "file", "split", "starts_open", "inline(edges)"
        )
        .join(start_states_df, start_states_df.columns)
        .withColumn("place", struct("split", "number"))
        .withColumn(
            "record_no",
            count_if("starts_record").over(Window.partitionBy("file").orderBy("place")),
        )
    )
    oversized_df = fragments_df.groupBy("file", "record_no").agg(
        F.sum(col("size") + 1).alias("size")
    )
    oversized_df = (
        oversized_df.filter(col("size") > _EDGE_RECORD_CHARS)
        .select("file.file_path")
        .distinct()
    )
    unsplittable_files |= {file for (file,) in oversized_df.collect()} | {
        file for file in in_quotes_by_file if in_quotes_by_file[file]
    }
    boundary_records_df = (
        fragments_df.filter(~col("file_path").isin(list(unsplittable_files)))
        .groupBy("file", "record_no")
        .agg(
            F.min("place").alias("place"),
            sort_array(collect_list(struct("place", "text"))).alias("pieces"),
        )
        .selectExpr(
            "file",
            "place",
            "array_join(pieces.text, chr(10)) AS text",
            "record_no = 1 AS is_header",
        )
    )
    open_splits = {
        (file, split)
        for file, split, starts_in_quotes in start_states
        if starts_in_quotes
    }
    return (
        open_splits,
        materialize(boundary_records_df, "csv-edges"),
        unsplittable_files,
    )


def _iter_interior_records(
    files: set[str], open_splits: set[tuple[str, int]], lines: Iterable[Row]
) -> Iterator[tuple]:
    """Yield the records between each split's boundary fragments, for the given files only."""
    for (file, split), split_lines in groupby(lines, attrgetter("file", "split")):
        if file.file_path in files:
            assembler = _FragmentAssembler(
                (file.file_path, split) in open_splits, float("inf")
            )
            for index, text in filter(None, map(assembler.add, split_lines)):
                yield file, (split, index), text
