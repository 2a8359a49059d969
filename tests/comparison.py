"""Helpers for comparing Spark and DuckDB results, checking column types and ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from floodgauge.schemas import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the DuckDB result."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = actual_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    pd.testing.assert_frame_equal(
        _sorted(actual), _sorted(expected), rtol=1e-9, atol=1e-7
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return str(data_type).replace("Etc/", "")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted(table: pa.Table) -> pd.DataFrame:
    """Sort rows deterministically, casting non-float columns to strings for exact comparison."""

    def normalize_column(column: pa.ChunkedArray) -> pa.Array:
        if pa.types.is_list(column.type):
            return pa.array([repr(value) for value in column.to_pylist()], pa.string())
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).cast(pa.string())
        return column if pa.types.is_floating(column.type) else column.cast(pa.string())

    normalized = pa.table(
        {name: normalize_column(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
