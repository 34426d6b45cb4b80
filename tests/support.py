"""Test helpers for building small tables, running SQL on them, and comparing results."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.queries import sql
from tallyhouse.sources.feeds import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def build_arrow_table(table_name, rows):
    """Build a raw table from dicts.

    Omitted columns are null, except `loaded_at`, which has a fixed default. Amounts may be strings or integers.
    """
    columns = {}
    for column, spark_type in map(str.split, TABLE_SCHEMAS[table_name].split(", ")):
        values = [
            row.get(column, utc(2025, 1, 6) if column == "loaded_at" else None)
            for row in rows
        ]
        if spark_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[column] = pa.array(values, ARROW_TYPES[spark_type])
    assert {column for row in rows for column in row} <= set(columns)
    return pa.table(columns)


def records(columns, *rows):
    """Build a list of dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_dataframe(spark, table_name, rows=()):
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_tables(folder, **rows):
    """Write all raw tables to a folder as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder, statement):
    """Run DuckDB SQL over a folder of raw tables. The library's SQL statements are available as named CTEs."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql.prepend_ctes(statement)).to_arrow_table()


def _to_comparable(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, float):
        return float(f"{value * (1 + 1e-13):.10g}")
    return tuple(value) if isinstance(value, list) else value


def collect_tuples(result):
    """Collect the rows of a Spark DataFrame, Arrow table or list as tuples normalized for comparison."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_to_comparable, row)) for row in result]


def assert_same_rows(actual, expected, label="the result"):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = Counter(collect_tuples(actual))
    expected = Counter(collect_tuples(expected))
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert not (
        extra or missing
    ), f"{label} has surplus rows {extra[:3]}\nand misses {missing[:3]}"


def assert_matches_sql(df, folder, statement_name):
    expected = run_sql(folder, f"SELECT * FROM {statement_name}")
    assert df.columns == expected.column_names
    assert_same_rows(df, expected, f"{statement_name} on {folder}")


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
