"""Parquet table helpers for full overwrites, partition overwrites and append-only writes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodgauge import filesystem
from floodgauge.session import limit_listing_parallelism
from floodgauge.sources.checked import Checked
from floodgauge.workspace import cached

DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
# Prevent Hadoop from writing a hidden checksum file next to each output file on local disk.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer treats as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_if_exists(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if filesystem.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    partition_col: str,
    values: Iterable,
) -> DataFrame:
    """Read the given partitions directly by path to avoid listing the rest of the table."""
    partition_dirs = [f"{path}/{partition_col}={value}" for value in values]
    existing_dirs = [
        folder for folder in partition_dirs if filesystem.exists(spark, folder)
    ]
    if not existing_dirs:
        return empty_table(spark, schema)
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(*existing_dirs)


def partition_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that writes one file per small partition and splits large ones across tasks."""
    return (
        df.hint("rebalance", partition_col)
        .write.options(**NO_CHECKSUM_OPTIONS)
        .partitionBy(partition_col)
    )


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows whose ``keys`` are not in the table, so a load can be safely rerun or resumed."""
    existing = read_if_exists(df.sparkSession, path, df.schema).alias("present")
    join_condition = [
        F.col(f"offered.{key}").eqNullSafe(F.col(f"present.{key}")) for key in keys
    ]
    df.alias("offered").join(existing, join_condition, "anti").write.mode(
        "append"
    ).parquet(path)


def write_with_quarantine(checked: Checked, output_dir: str) -> DataFrame:
    """Write rejected rows to ``quarantine`` and accepted rows to ``rows``; return the latter."""
    with cached(checked.rows):
        overwrite_table(checked.rejected, f"{output_dir}/quarantine")
        return overwrite_table(checked.accepted, f"{output_dir}/rows")
