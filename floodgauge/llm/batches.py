"""Apply Python functions to partitions in batches, with memory independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20
_VALUE_BYTES = 64


def slice_by_bytes(
    data: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of ``data``, each a single row or at most ``PIECE_BYTES`` bytes."""
    if len(data) <= 1 or data.nbytes <= PIECE_BYTES:
        yield data
    else:
        yield from slice_by_bytes(data.slice(0, len(data) // 2))
        yield from slice_by_bytes(data.slice(len(data) // 2))


def values_of(column: pa.Array) -> Iterator:
    """Yield the column's values as Python objects, converting one chunk at a time."""
    for chunk in slice_by_bytes(column):
        yield from chunk.to_pylist()


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow for data transfer."""

    def to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*map(values_of, batch.columns))

    return map_batches(rows, lambda batches: func(to_tuples(batches)), schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields rows as tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(map(_estimate_bytes, row))
        if buffered_bytes >= PIECE_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def _estimate_bytes(value: object) -> int:
    payload_bytes = (
        len(value) if isinstance(value, (str, bytes)) else getattr(value, "nbytes", 0)
    )
    return _VALUE_BYTES + payload_bytes
