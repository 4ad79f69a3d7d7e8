"""Helpers for building test inputs, discovering queries and their SQL, and comparing results."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from importlib import import_module

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch import queries
from platewatch.session import ROWS_PER_TASK_CONF
from platewatch.sources import datasets
from platewatch.sources.table import Table

# Spark configuration that forces small inputs through the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_CONF: "12",
}

QUERIES = queries.get_queries_by_name()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in datasets.SCHEMAS:
        connection.read_parquet(datasets.get_table_path(data_dir, name)).create_view(
            name
        )
    return connection


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(data_dir, **tables):
    """Write the input tables as Parquet and return their directory. Omitted tables are empty."""
    for name, schema in datasets.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            datasets.get_table_path(data_dir, name),
        )
    return str(data_dir)


def collect_rows(df, *column_names):
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        map(tuple, (df.select(*column_names) if column_names else df).collect())
    )


def _sort_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(spark, name, data_dir, **arguments):
    """Assert that a query matches its reference SQL in DuckDB, and return the row count."""
    actual = QUERIES[name](spark, data_dir, **arguments).toArrow()
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(SQL_STATEMENTS[name]).to_arrow_table()
    )
    return actual.num_rows


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_publishing(monkeypatch, table_name):
    """Simulate a crash after the table's data is written but before the new version is committed."""
    original_point_to = Table.point_to

    def failing_point_to(table, *arguments):
        if table.path.endswith(table_name):
            raise Stop(table_name)
        original_point_to(table, *arguments)

    with monkeypatch.context() as patch, pytest.raises(Exception, match=table_name):
        patch.setattr(Table, "point_to", failing_point_to)
        yield


class CountingGeocoder:
    """A test spy that records every address query and delegates to the wrapped geocoder."""

    def __init__(self, geocoder):
        self.geocoder, self.asked = geocoder, []

    def lookup(self, addresses_df):
        self.asked += [row.address_query for row in addresses_df.collect()]
        return self.geocoder.lookup(addresses_df)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
