"""Helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from shopledger.queries.plain_sql import load_sql_statements
from shopledger.sources.dataset import SCHEMAS
from shopledger.sources.literals import create_literal_df


def table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Timestamps and prices may be strings."""
    return create_literal_df(spark, SCHEMAS[table_name], rows)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def sort_rows(rows):
    def sort_key(row):
        rounded = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected, ordered=False):
    """Assert that the DataFrame has exactly the expected rows, within floating-point tolerance."""
    assert_same_rows(collect_rows(df), list(expected), ordered)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(_is_close(*pair) for pair in zip(row, expected_row, strict=True)), (
            row,
            expected_row,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(query_name, data_dir):
    """Run a query's reference SQL against the dataset in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_statements()[query_name]).fetchall()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
