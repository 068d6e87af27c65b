"""Helpers for building small raw tables and comparing results."""

import contextlib
import datetime
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bootroom.crosscheck import build_sql
from bootroom.sources.tables import SCHEMAS

FIRST_LOAD_DATE = datetime.date(2020, 1, 1)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_table(spark, table_name, rows):
    """Create a raw table from dicts.

    The first column defaults to a 1-based row number and ``load_date`` to ``FIRST_LOAD_DATE``.
    Other omitted values are null.
    """
    key_column = SCHEMAS[table_name].split()[0]
    rows_with_defaults = [
        {key_column: row_number, "load_date": FIRST_LOAD_DATE, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return make_df(spark, SCHEMAS[table_name], rows_with_defaults)


def players(spark, rows):
    """Create a raw ``player_rows`` table, defaulting to unique IDs and a single update version."""
    rows_with_defaults = [
        {"id": str(row_number), "update_version": "200001", **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return make_raw_table(spark, "player_rows", rows_with_defaults)


def records(spark, column_names, rows):
    """Create the same table as ``players`` from tuples and space-separated ``column_names``."""
    return players(spark, [dict(zip(column_names.split(), row)) for row in rows])


def files(spark, *contents):
    return make_raw_table(
        spark, "player_files", [{"content": content} for content in contents]
    )


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.timezone.utc)


def _row_sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _to_sorted_tuples(table, column_names):
    return sorted(
        zip(*(table[name].to_pylist() for name in column_names)), key=_row_sort_key
    )


def collect_sorted_rows(df, *column_names):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = df.toArrow()
    return _to_sorted_tuples(table, column_names or table.column_names)


@contextlib.contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(spark, query, data_dir):
    """Assert that the query returns the same columns, types and rows as its reference SQL.

    The plan must not contain Cartesian products, nested loop joins or row-at-a-time Python UDFs.
    Doubles are compared with a small tolerance; all other values must match exactly.
    """
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
    )
    actual = result.toArrow()
    expected = run_sql(build_sql(query), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    column_names = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual, column_names),
        _to_sorted_tuples(expected, column_names),
    ):
        mismatches = {
            name: (actual_value, expected_value)
            for name, actual_value, expected_value in zip(
                column_names, actual_row, expected_row
            )
            if actual_value != expected_value
            and not (
                actual[name].type == pa.float64()
                and _is_close(actual_value, expected_value)
            )
        }
        assert not mismatches, f"{mismatches} in the row {actual_row[:3]}"


def _get_column_types(table):
    return {field.name: field.type for field in table.schema}


def _is_close(actual, expected):
    return (
        actual is not None
        and expected is not None
        and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    )
