"""Helpers for comparing a query's result with its reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_to_logs(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps, matching the reference SQL."""
    table = df.toArrow()
    naive_timestamp = pa.timestamp("us")
    fields = [
        field.with_type(naive_timestamp) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, sql: str
) -> None:
    """Assert that ``actual`` matches the result of ``sql`` in column names, types and rows, including duplicates."""
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TABLE expected AS {sql}")
    actual_columns, expected_columns = (
        [row[:2] for row in connection.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert actual_columns == expected_columns, (actual_columns, expected_columns)
    missing = connection.execute(
        "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
    ).fetchall()
    unexpected = connection.execute(
        "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert not missing and not unexpected, f"missing {missing}, surplus {unexpected}"
