"""Expressions that parse CSV text stored in a string column.

Spark's CSV source applies one schema to all files in a read. These expressions let each file have
its own header while still running in the JVM. A quote starts a quoted field only as the field's
first character; elsewhere, or if it is never closed, it is treated as literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    substr,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
# A record cannot start at a line ending or at the file's byte-order mark.
_RECORD = rf"(?![\r\n]|\z|\A\x{{FEFF}}){_FIELD}(?:,{_FIELD})*+"


def extract_header(content: Column) -> Column:
    """Return a file's first record as unparsed text, or null if it has no records."""
    return regexp_substr(content, lit(_RECORD))


def records_of(content: Column) -> Column:
    """Split a file into unparsed records, including the header and skipping empty lines."""
    return regexp_extract_all(coalesce(content, lit("")), lit(_RECORD), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    closed_fields = rf'(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+'
    has_unclosed_quote = text.rlike(rf'\A{closed_fields}"(?:[^"]++|"")*+\z')
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def parse_fields(record: Column) -> Column:
    """Parse a record into unquoted, untrimmed values. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        unquoted = substr(field, lit(2), length(field) - 2)
        return (
            when(field.isin("", '""'), None)
            .when(
                field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"),
                replace(unquoted, lit('""'), lit('"')),
            )
            .otherwise(field)
        )

    return transform(split_raw_fields(record), parse_field)


def find_duplicates(sorted_values: Column) -> Column:
    """Return the values that occur more than once in a sorted array column."""
    return array_distinct(
        F.filter(
            sorted_values, lambda value, index: value == get(sorted_values, index + 1)
        )
    )


def column_names(header: Column, duplicate_names: Column) -> Column:
    """Derive column names from a header the same way as Spark's CSV source.

    An empty cell becomes ``_c`` followed by its index. A cell whose lowercase value is in
    ``duplicate_names`` has its index appended.
    """

    def resolve_name(cell: Column, index: Column) -> Column:
        needs_suffix = cell.isNull() | array_contains(duplicate_names, lower(cell))
        return when(
            needs_suffix, concat(coalesce(cell, lit("_c")), index.cast("string"))
        ).otherwise(cell)

    return transform(header, resolve_name)
