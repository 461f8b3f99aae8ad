"""Helpers for collecting Spark and DuckDB results in a comparable form."""

import json
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from apklake.plans.definitions import prepend_shared_ctes
from apklake.sources.tables import TABLE_SCHEMAS


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("part-*")
        for line in pa.input_stream(part).read().splitlines()
    ]


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``, optionally overriding some by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            arrow_table = (
                overrides[name]
                if name in overrides
                else pq.read_table(f"{data_dir}/{name}.parquet")
            )
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str, **overrides: pa.Table) -> list[tuple]:
    """Run a query with the shared CTEs prepended and return its rows as tuples."""
    result = run_sql(data_dir, prepend_shared_ctes(sql), **overrides)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_round_if_float, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def _round_if_float(value):
    if isinstance(value, dict):
        return tuple(map(_round_if_float, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
