"""Helpers for building small inputs and comparing results."""

import inspect
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from stumpline.sources import schemas
from stumpline.sources.datasets import create_local_df
from stumpline.sql_specs import load_sql_spec, with_shared_views

START = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)

# Settings that make Spark plan queries on small tables as if they were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def timestamp_at(seconds):
    """Return ``START`` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def with_record_metadata(rows):
    """Return the dicts with sequential ``record_id`` and ``sent_at`` values added where missing."""
    return [
        {"record_id": n, "sent_at": timestamp_at(n), **row}
        for n, row in enumerate(rows, start=1)
    ]


def make_feed_df(spark, schema, rows):
    """Create a feed DataFrame by applying :func:`with_record_metadata`, then :func:`make_df`."""
    return make_df(spark, schema, with_record_metadata(rows))


def write_text(path, text):
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def write_rows(path, schema, rows):
    """Write dicts as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(data_dir, **rows_by_table):
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_rows(
            Path(data_dir, f"{name}.parquet"), schema, rows_by_table.get(name, [])
        )
    return str(data_dir)


def values(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return _table_to_multiset((df.select(*columns) if columns else df).toArrow())


def row_multiset(*rows):
    """Build a multiset of rows for comparison with :func:`values`."""
    return Counter(rows)


def rounded_multiset(*rows):
    """Build a multiset like :func:`row_multiset`, rounding floats to match :func:`values`."""
    return Counter(tuple(map(_comparable, row)) for row in rows)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def sql_rows(data_dir, statement):
    """Run a DuckDB statement with the shared views available and return its rows as tuples."""
    table = run_sql(data_dir, with_shared_views(statement))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_sql_spec(query):
    """Return the SQL spec with the query's name from the query's package, or None if it is missing."""
    try:
        return load_sql_spec(inspect.getmodule(query).__package__, query.__name__)
    except FileNotFoundError:
        return None


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    actual = _table_to_multiset(actual)
    expected = _table_to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected[:3]}, lacking rows {missing[:3]}"


def snapshot_files(directory):
    """Map each file under a directory to its modification time, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crashing(owner, name, when=lambda *args: True):
    """Temporarily inject a failure into a function or method and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise OSError("simulated crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated"
    ):
        yield


def _table_to_multiset(table):
    columns = (map(_comparable, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns, strict=True))


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}") if abs(value) > 1e-9 else 0.0
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(value) if isinstance(value, list) else value
