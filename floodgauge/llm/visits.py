"""Search over bounded-size index shards with any number of query rows.

Each shard's index rows are held in memory while its queries are streamed, so a hot shard takes
more time but no extra memory.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.llm.batches import map_batches

SHARD_COLUMN = "shard"
IS_QUERY_COLUMN = "visiting"

ShardSearchFn = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterable[tuple]]


def union_index_and_queries(index_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Flag and union index and query rows for ``search_shards``. Both need a ``shard`` column."""
    return index_df.withColumn(IS_QUERY_COLUMN, F.lit(False)).unionByName(
        query_df.withColumn(IS_QUERY_COLUMN, F.lit(True)), allowMissingColumns=True
    )


def search_shards(
    df: DataFrame, num_shards: int, search_fn: ShardSearchFn, schema: str
) -> DataFrame:
    """Call ``search_fn(index_batch, query_batches)`` in one task per shard that has index rows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        index_batches, buffered_queries = [], []
        for batch in batches:
            num_index_rows = batch[IS_QUERY_COLUMN].false_count
            if num_index_rows:
                index_batches.append(batch.slice(0, num_index_rows))
            if num_index_rows < len(batch):
                buffered_queries.append(batch.slice(num_index_rows))
                break
        if not index_batches:
            return ()
        return search_fn(
            pa.concat_batches(index_batches), chain(buffered_queries, batches)
        )

    partitioned_df = df.repartitionById(
        num_shards, F.col(SHARD_COLUMN).cast("int")
    ).drop(SHARD_COLUMN)
    return map_batches(
        partitioned_df.sortWithinPartitions(IS_QUERY_COLUMN), search_partition, schema
    )
