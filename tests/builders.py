"""Helpers for building small test tables. All rows built by the tests are synthetic."""

import datetime
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodgauge import schemas

START = datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + datetime.timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from sequences or dicts. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def sample(second: float, inbound, outbound=100_000, host="ns1", seq=None) -> tuple:
    """Build a network sample for a service interface. ``seq`` defaults to ``int(second)``."""
    return (
        int(second) if seq is None else seq,
        at(second),
        host,
        "eth1",
        inbound,
        outbound,
    )


def network(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of network samples."""
    return table(spark, schemas.NETWORK_SAMPLES, rows)


def make_text_files(
    spark: SparkSession, kind: str, *bodies: str | None, origin=None
) -> DataFrame:
    """Build a DataFrame of lab files with IDs from 1 and increasing timestamps."""
    rows = [
        (n, kind, f"{n}-file", origin, at(n), body) for n, body in enumerate(bodies, 1)
    ]
    return table(spark, schemas.LAB_FILES, rows)


def make_responses(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build a DataFrame of time series store responses with IDs from 1 and increasing fetch times."""
    rows = [(n, at(n), "result", payload) for n, payload in enumerate(payloads, 1)]
    return table(spark, schemas.SERIES_PAYLOADS, rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by all selected columns, nulls first, with UTC timestamps."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]
