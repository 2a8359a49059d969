"""Partitioned Parquet tables with incremental, partition-level updates for streaming jobs.

Each micro-batch reads the affected partitions by path, without listing or scanning the others, so
its cost is independent of the table's age. Previous versions of a row are not retained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from floodgauge import filesystem
from floodgauge.functions.clock import HOUR
from floodgauge.schemas import column_names
from floodgauge.session import limit_listing_parallelism
from floodgauge.sinks.tables import (
    NO_CHECKSUM_OPTIONS,
    DYNAMIC_OVERWRITE_OPTIONS,
    empty_table,
    partition_writer,
    read_if_exists,
    read_partitions,
)
from floodgauge.workspace import cached

PARTITION_COLUMN = "part"
NUM_KEY_BUCKETS = 32

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def by_hour(ts: Column | str) -> Column:
    """Return a partition expression giving the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(ts) / HOUR)


def by_key_hash(keys: Sequence[str], num_buckets: int = NUM_KEY_BUCKETS) -> Column:
    """Return a partition expression that hashes ``keys`` into a fixed number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with unique, non-null ``keys``, stored under ``<path>/part=<partition>``.

    ``partition`` is an integer expression derived from the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: Column

    def read(self) -> DataFrame:
        """Read the full table."""
        schema = f"{self.schema}, {PARTITION_COLUMN} bigint"
        with limit_listing_parallelism(self.spark):
            return read_if_exists(self.spark, self.path, schema).drop(PARTITION_COLUMN)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        partitions = [
            value for (value,) in df.select(self.partition).distinct().collect()
        ]
        return read_partitions(
            self.spark, self.path, self.schema, PARTITION_COLUMN, partitions
        )

    def append_missing(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and append only new keys, so retries are idempotent."""
        keys = list(self.keys)
        with cached(df) as incoming:
            new_rows = incoming.dropDuplicates(keys).join(
                self.around(incoming), keys, "anti"
            )
            self._writer(new_rows).mode("append").parquet(self.path)

    def update(self, changes: DataFrame, step: int, merge: Merge) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing, changes)``.

        The merged rows are first written to a staging directory next to the table. A step retried
        after a failure reuses the staged rows instead of merging its changes twice.
        """
        staging_path = f"{self.path}.staged"
        with cached(changes):
            # This also forces evaluation of the changes, which a stateful stream needs to save state.
            existing = self.around(changes)
            if filesystem.read_text(self.spark, f"{staging_path}/_step") != f"{step}\n":
                merged = merge(existing, changes).to(
                    empty_table(self.spark, self.schema).schema
                )
                merged.write.mode("overwrite").options(**NO_CHECKSUM_OPTIONS).parquet(
                    staging_path
                )
                filesystem.write_text(self.spark, f"{staging_path}/_step", f"{step}\n")
        writer = self._writer(self.spark.read.schema(self.schema).parquet(staging_path))
        writer.mode("overwrite").options(**DYNAMIC_OVERWRITE_OPTIONS).parquet(self.path)

    def upsert(self, df: DataFrame, step: int) -> None:
        """Insert or replace rows by key. Keys must be unique in ``df``."""
        self.update(
            df,
            step,
            lambda old, new: old.join(new, list(self.keys), "anti").unionByName(new),
        )

    def accumulate(
        self, df: DataFrame, step: int, aggregates: Sequence[Column]
    ) -> None:
        """Update each key by applying ``aggregates`` to its existing row and its rows in ``df``."""

        def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.unionByName(incoming).groupBy(*self.keys).agg(*aggregates)

        self.update(df, step, merge)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(
            *column_names(self.schema), self.partition.alias(PARTITION_COLUMN)
        )
        return partition_writer(output_df, PARTITION_COLUMN)
