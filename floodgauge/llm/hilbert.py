"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each column is quantised by rank, and rows are sorted by the Hilbert index of their grid cell and
split into equal-sized ranges. Each range is compact in every dimension, whereas a lexicographic
sort clusters only the first column. The output folder contains the Parquet tables ``rows/``
(partitioned by shard), ``bounds/`` and ``schema/`` (an empty table that records the schema).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampType,
)

from floodgauge.llm.frames import pack, unpack
from floodgauge.llm.part_files import empty_folder
from floodgauge.llm.ranges import SortedRanges, array_literal, floor_index
from floodgauge.workspace import store_pass


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one coordinate array per dimension.

    Uses the transform from Skilling, "Programming the Hilbert Curve".
    """
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflected = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(reflected, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    id_column: str = "doc_id",
    size_column: str | None = None,
) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``, replacing input columns with the same names.

    Rows are sorted by Hilbert index and then by id. Shards are contiguous ranges whose row counts
    differ by at most one, and ``slot`` is the zero-based position within a shard. A dense cell can
    span shards. Each of the ``dimensions`` (numbers, strings or times) gets ``2**bits`` buckets.
    A ``size_column`` of approximate bytes per row balances tasks without affecting the result.

    Nulls sort first in dimensions and ids. Rows with the same cell and id are adjacent, in
    unspecified order. Other columns, including text of any length, pass through. With fewer rows
    than shards, some shards stay empty. Empty input returns no rows.
    """
    if shards < 1 or bits < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError("there must be a shard, and 1 to 63 bits over all dimensions")
    axis_names = [f"axis{i}" for i in range(len(dimensions))]
    axes = {
        name: _to_sortable(df, column) for name, column in zip(axis_names, dimensions)
    }
    row_size = F.col(size_column) if size_column else F.lit(0)
    packed_df = pack(df, id=F.col(id_column), size=row_size, **axes)

    @F.arrow_udf("bigint")
    def hilbert_index_udf(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in coordinates], bits))

    indexed_df = packed_df.withColumn(
        "curve", hilbert_index_udf(*_quantised_ranks(packed_df, axis_names, bits))
    )
    ranges = SortedRanges.of(indexed_df, "curve", "id", size=F.col("size"))
    total_rows = max(sum(ranges.weights), 1)
    sharded_df = (
        ranges.with_offset(indexed_df.drop("size", *axis_names), "place", F.lit(1))
        .withColumn("shard", F.expr(f"int(place * {shards} div {total_rows})"))
        .withColumn(
            "slot",
            F.expr(f"place - (shard * {total_rows}L + {shards - 1}) div {shards}"),
        )
    )
    return unpack(sharded_df, "curve", "shard", "slot")


def _to_sortable(df: DataFrame, column: str) -> Column:
    """Convert the column to an integer, double or string, preserving its sort order."""
    value = F.col(column)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("bigint")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    return value.cast("double" if isinstance(data_type, FractionalType) else "string")


def _quantised_ranks(
    packed_df: DataFrame, axis_names: Sequence[str], bits: int
) -> list[Column]:
    """Return one expression per axis that quantises a value's exact midrank to ``bits`` bits.

    Values are counted in a single pass. Only each bucket's minimum is collected to the driver.
    """
    axis = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in axis_names))
    counts_df = store_pass(
        packed_df.groupingSets([[name] for name in axis_names], *axis_names).agg(
            axis.alias("axis"), F.count("*").alias("rows")
        )
    )
    row_count = F.col("rows")
    ranges = SortedRanges.of(counts_df, "axis", *axis_names, weight=row_count)
    total_rows = max(sum(ranges.weights) // len(axis_names), 1)
    bucket_id = F.floor(
        (F.col("before") % total_rows + row_count / 2) / total_rows * 2**bits
    )
    buckets = sorted(
        ranges.with_offset(counts_df, "before", row_count)
        .groupBy("axis", bucket_id.alias("level"))
        .agg(F.min(F.struct(*axis_names)).alias("least"))
        .collect()
    )

    def lookup_bucket(name: str) -> Column:
        axis_buckets = [row for row in buckets if row.axis == name]
        lower_bounds = array_literal(
            [row.least[name] for row in axis_buckets], packed_df.schema[name].dataType
        )
        bucket_ids = array_literal([row.level for row in axis_buckets], LongType())
        return F.get(
            bucket_ids, floor_index(lower_bounds, len(axis_buckets), F.col(name))
        )

    return list(map(lookup_bucket, axis_names))


def write_shards(
    df: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    id_column: str = "doc_id",
    size_column: str | None = None,
) -> DataFrame:
    """Write the ``assign_shards`` output to an empty or new ``folder`` and return the stored rows.

    The rows are shuffled once, and a large shard is written by several tasks. ``bounds/`` stores
    each shard's row count (``rows``) and per-dimension min and max (``least`` and ``greatest``).
    """
    spark = df.sparkSession
    empty_folder(spark, folder)
    sharded_df = assign_shards(df, dimensions, shards, bits, id_column, size_column)
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/rows")
    sharded_df.limit(0).write.parquet(f"{folder}/schema")
    stored_df = _read_stored_rows(spark, folder)
    min_values, max_values = (
        F.struct(*(agg_fn(column).alias(column) for column in dimensions))
        for agg_fn in (F.min, F.max)
    )
    stored_df.groupBy("shard").agg(
        F.count("*").alias("rows"),
        min_values.alias("least"),
        max_values.alias("greatest"),
    ).write.parquet(f"{folder}/bounds")
    return stored_df


def find_matching_shards(
    spark: SparkSession, folder: str, bbox: Mapping[str, tuple]
) -> list[int]:
    """Return the shards overlapping ``bbox``, which maps dimensions to inclusive ``(low, high)``."""
    bounds_df = spark.read.parquet(f"{folder}/bounds")
    for column, (low, high) in bbox.items():
        bounds_df = bounds_df.where(
            (bounds_df.greatest[column] >= low) & (bounds_df.least[column] <= high)
        )
    return sorted(row.shard for row in bounds_df.select("shard").collect())


def read_bounding_box(
    spark: SparkSession, folder: str, bbox: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows inside ``bbox``, scanning only the shards from ``find_matching_shards``."""
    df = _read_stored_rows(spark, folder)
    for column, (low, high) in bbox.items():
        df = df.where(F.col(column).between(low, high))
    return df.where(F.col("shard").isin(find_matching_shards(spark, folder, bbox)))


def _read_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder}/schema").schema
    return spark.read.schema(schema).parquet(f"{folder}/rows")
