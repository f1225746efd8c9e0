"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

import os
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.schemas import EVENT_FIELDS, EVENT_SCHEMA
from changeflow.sources.tables import TABLE_SCHEMAS, table_path


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_event(**fields) -> dict:
    """Build an event row with a default `dt` and nulls for all other unspecified fields."""
    return dict.fromkeys(EVENT_FIELDS) | {"dt": at("2024-01-02 00:00:00")} | fields


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Build an events DataFrame, generating an id for each row that lacks one."""
    events_with_ids = [
        row | {"id": row["id"] or f"n{n:06d}"} for n, row in enumerate(events)
    ]
    return make_df(spark, events_with_ids, EVENT_SCHEMA)


def make_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow to avoid needing a Python worker for each scan."""
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_df_from_tuples(
    spark: SparkSession, values: list[tuple], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return make_df(spark, [dict(zip(column_names, row)) for row in values], schema)


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def write_parquet_files(directory: Path, batches: list[list[dict]], schema: str) -> str:
    """Append one Parquet file per batch to a directory, with increasing modification times."""
    directory.mkdir(parents=True, exist_ok=True)
    for batch in batches:
        file_index = len(list(directory.iterdir()))
        path = directory / f"{file_index:04d}.parquet"
        pq.write_table(make_arrow_table(batch, schema), path)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(directory)


def split_into_chunks(values: list, n_chunks: int) -> list[list]:
    """Split a list into `n_chunks` contiguous chunks of roughly equal size."""
    return [
        values[len(values) * n // n_chunks : len(values) * (n + 1) // n_chunks]
        for n in range(n_chunks)
    ]


def get_physical_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order, with timezone-aware timestamps."""
    return _to_tuples(result.toArrow())


def collect_records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def bag(result: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows for order-insensitive comparison."""
    return Counter(rows(result))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        path = table_path(data_dir, table_name)
        if os.path.exists(path):
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(table_name)
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return _to_tuples(connection.sql(statement).to_arrow_table())


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, ordered=False
) -> int:
    """Assert that Spark and DuckDB agree on columns, types and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    surplus = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not surplus and not missing
    ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"
    if ordered:
        assert actual_rows == expected_rows
    return len(actual_rows)


def make_plan_params(pairs: list[tuple]) -> list:
    """Convert (plan, SQL) pairs to pytest params, using each plan's name as the test id."""
    return [
        pytest.param(plan, statement, id=plan.__name__) for plan, statement in pairs
    ]
