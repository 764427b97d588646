"""Helpers for building input and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from postpulse.execution import run_concurrently
from postpulse.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text):
    return int(at(text).timestamp())


def make_arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in records(df))


def apply_column_function(spark, function, data_type, values):
    """Apply a column function to the given values and return the results as a list."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return input_df.select(function(input_df["value"])).toArrow().column(0).to_pylist()


def map_concurrently(spark, function, inputs):
    """Map each input to the function's result. Small jobs mostly wait, so run them concurrently."""
    return dict(
        zip(
            inputs,
            run_concurrently(spark, *(partial(function, item) for item in inputs)),
        )
    )


@contextmanager
def session_options(spark, options):
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_tables(folder, **tables):
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(statement))


def get_file_mtimes(folder):
    """Return the modification time of every part file under a folder, keyed by path."""
    files = (path for path in Path(folder).rglob("part-*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(_normalize_value(list(row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected!r:.900}, missing {missing!r:.900}"


def assert_proportion_close(outcomes, probability):
    """Assert that the proportion of true outcomes is within four standard errors of `probability`."""
    outcomes = list(outcomes)
    standard_error = math.sqrt(probability * (1 - probability) / len(outcomes))
    assert abs(sum(outcomes) / len(outcomes) - probability) <= 4 * standard_error


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value
