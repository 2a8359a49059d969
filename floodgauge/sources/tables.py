"""Readers for the fleet's Parquet tables, with schema validation."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.schemas import TABLES, require_columns


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` and validate it against the schema of ``table``."""
    return require_columns(spark.read.parquet(path), TABLES[table], table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a folder."""
    return read_with_schema(spark, f"{data_dir}/{table}.parquet", table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]
