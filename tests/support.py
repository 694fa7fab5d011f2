"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.definitions import build_definition_sql
from orderloom.sources.tables import RAW_SCHEMAS, RawFeeds, to_ddl_schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _make_arrow_table(column_types, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, record, strict=True)) for record in records], schema
    )


def make_df(spark, schema, records):
    """Create a DataFrame from tuples and a DDL schema such as 'id bigint, name string'."""
    return spark.createDataFrame(
        _make_arrow_table(
            dict(column.split() for column in schema.split(",")), records
        ),
        schema,
    )


def make_raw_df(spark, table_name, records):
    """Create a DataFrame from tuples using the schema of a raw table."""
    return spark.createDataFrame(
        _make_arrow_table(RAW_SCHEMAS[table_name], records),
        to_ddl_schema(RAW_SCHEMAS[table_name]),
    )


def make_raw_feeds(spark, **records):
    """Create the five raw feeds from tuples. Omitted feeds are empty."""
    return RawFeeds(
        **{
            feed: make_raw_df(spark, f"raw_{feed}", records.get(feed, []))
            for feed in RawFeeds.names()
        }
    )


def add_file(data_dir, table_name, records):
    """Atomically append tuples to a raw table as one Parquet file, so a running stream never sees a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        _make_arrow_table(RAW_SCHEMAS[table_name], records), table_dir / f"_{name}"
    )
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(data_dir, **records):
    """Write all raw tables to a directory and return its path. Omitted tables are empty."""
    for table_name in RAW_SCHEMAS:
        add_file(data_dir, table_name, records.get(table_name, []))
    return str(data_dir)


def rows(result, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def bag(result, *columns):
    """Collect a DataFrame as a multiset of tuples for order-independent comparison."""
    return Counter(rows(result, *columns))


def _format_value(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="minutes")
    return (
        "-"
        if value is None
        else f"{round(value, 4):.10g}" if isinstance(value, float) else str(value)
    )


def format_rows(result):
    """Format DataFrame rows as sorted lines of text, with - for null and at most four decimal places."""
    return sorted(" ".join(map(_format_value, row)) for row in result.collect())


def parse_text_table(text):
    """Parse a plain-text table into the format returned by ``format_rows``."""
    return sorted(" ".join(line.split()) for line in text.strip().splitlines())


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def failing_commits():
    """Return a context manager in which every transaction writes its data and then fails just before committing."""
    return mock.patch(
        "orderloom.sources.store.publish_text", side_effect=ConnectionError
    )


def get_final_plan(result):
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in RAW_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB and return the result."""
    return run_duckdb_query(build_definition_sql(name), data_dir)


def _sorted_rows(table):
    def sort_key(record):
        non_floats = [
            repr(value) for value in record.values() if not isinstance(value, float)
        ]
        return non_floats, [
            round(value, 6) for value in record.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql_definition(result, name, data_dir):
    assert_same_table(result.toArrow(), run_sql_definition(name, data_dir))
