"""Token ids in length-delimited binary records, with a separate index for shuffled reads.

Records use the public TFRecord framing, and all numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

A payload is ``int64 doc_id | uint8 bytes per id | ids``, with two bytes per id when all ids fit.
The output folder contains the data files in ``records/`` and a Parquet index in ``index/``.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.filesystem import qualified_uri
from floodgauge.llm import part_files
from floodgauge.llm.batches import PIECE_BYTES, map_batches, map_rows, slice_by_bytes
from floodgauge.llm.crc32c import crc32c
from floodgauge.llm.frames import text_or_empty
from floodgauge.llm.part_files import CorruptFileError
from floodgauge.llm.ranges import RANGE, SortedRanges
from floodgauge.llm.tokenizer import TextEncoder, resident, broadcast_vocabulary
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import store_pass

MASK_DELTA = 0xA282EAD8
NO_ID = -(2**63)
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<qB")
_PAYLOAD_SLICE = slice(_LENGTH.size + _CHECKSUM.size, -_CHECKSUM.size)

_ENTRY_SCHEMA = f"{part_files.PLACE}, doc_id bigint, n_tokens bigint"
INDEX_SCHEMA = f"{_ENTRY_SCHEMA}, start bigint"


def frame_payloads(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return list(map(b"".join, parts))


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Compute CRC-32Cs, rotated and offset to stay reliable on data that embeds checksums."""
    crcs = crc32c(messages)
    return list(
        map(
            _CHECKSUM.pack, ((crcs >> 15 | crcs << 17) + np.uint32(MASK_DELTA)).tolist()
        )
    )


def _serialise(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max(initial=0) < 2**16 else 4
    header = _HEAD.pack(NO_ID if doc_id is None else doc_id, bytes_per_id)
    return header + ids.astype(f"<u{bytes_per_id}").tobytes()


def _deserialise(payload: bytes) -> tuple[int, np.ndarray]:
    doc_id, bytes_per_id = _HEAD.unpack_from(payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_HEAD.size
    ).astype(np.int32)


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    specials_as_text: bool = False,
    max_file_bytes: int = part_files.MAX_FILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one record per document, its token ids followed by ``end_id``, sorted by document id.

    Returns the index: each record's ``file``, ``offset`` and ``length`` in bytes, its ``doc_id``
    and ``n_tokens``, and ``start``, its global token offset. ``specials_as_text`` encodes special
    token strings as ordinary text. ``folder`` must be empty or not exist yet.

    Null or empty text produces only ``end_id``, and long text is never split. Null document ids
    sort first and are stored as ``NO_ID``. Rows with duplicate ids each get a record, ordered by
    text. Other columns are ignored, and empty input produces an empty index and no record files.
    """
    spark = documents.sparkSession
    records_dir = f"{part_files.empty_folder(spark, folder)}/records"
    vocabulary_broadcast = broadcast_vocabulary(spark, tokenizer_file)

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            encoder = resident(
                TextEncoder, vocabulary_broadcast.value, specials_as_text
            )
            sequences = [
                np.append(ids, end_id) for ids in encoder.encode(chunk["text"])
            ]
            doc_ids = chunk["doc_id"].to_pylist()
            frames = frame_payloads(list(map(_serialise, doc_ids, sequences)))
            yield from zip(frames, doc_ids, map(len, sequences))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return part_files.write_parts(
            records_dir, ".tfrecord", encode_records(batches), max_file_bytes
        )

    texts = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(F.col(text_column)).alias("text"),
    )
    sorted_texts = (
        SortedRanges.of(texts, "doc_id")
        .deal(texts)
        .sortWithinPartitions("doc_id", "text")
    )
    entries = store_pass(map_batches(sorted_texts, write_partition, _ENTRY_SCHEMA))
    n_tokens = F.col("n_tokens")
    entry_ranges = SortedRanges.of(entries, "file", "offset", weight=n_tokens)
    entry_ranges.with_offset(entries, "start", n_tokens).drop(RANGE).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the token records in ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession,
    folder: str,
    entries: DataFrame | None = None,
    seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all records, or for the given index ``entries``.

    Rows are returned in file order, or in a deterministic random order if ``seed`` is set. Only the
    index is shuffled; each record is fetched by offset. An invalid record raises
    ``CorruptFileError``. ``ids`` is an array or, if ``packed``, little-endian uint32 bytes.
    """
    records_dir = f"{qualified_uri(spark, folder)}/records"
    entries = read_index(spark, folder) if entries is None else entries
    sort_key = F.col("start") if seed is None else F.xxhash64(F.lit(seed), "start")
    selected_entries = entries.select("file", "offset", "length", "doc_id", "start")
    sorted_entries = selected_entries.repartitionByRange(
        shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch, batch_bytes = [], 0
        for row in rows:
            batch.append(row)
            batch_bytes += row[2]
            if batch_bytes >= PIECE_BYTES:
                yield from _fetch_records(records_dir, batch, packed)
                batch, batch_bytes = [], 0
        yield from _fetch_records(records_dir, batch, packed)

    ids_type = "binary" if packed else "array<int>"
    return map_rows(
        sorted_entries, read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


def _fetch_records(
    records_dir: str, entries: list[tuple], packed: bool
) -> Iterator[tuple]:
    """Fetch records, opening each file once, and validate them by re-framing their payloads."""
    frames = {}
    for file_name, locations in groupby(
        sorted(entry[:3] for entry in entries), lambda location: location[0]
    ):
        with part_files.open_part(records_dir, file_name) as file:
            for _, offset, length in locations:
                frames[file_name, offset] = file.read_at(length, offset)
    records = [frames[entry[:2]] for entry in entries]
    payloads = [record[_PAYLOAD_SLICE] for record in records]
    for entry, record, payload, expected in zip(
        entries, records, payloads, frame_payloads(payloads)
    ):
        file_name, offset, _, doc_id, start = entry
        if record != expected:
            raise CorruptFileError(
                f"{file_name}: the record at byte {offset} fails its checksums"
            )
        stored_id, ids = _deserialise(payload)
        if stored_id != (NO_ID if doc_id is None else doc_id):
            raise CorruptFileError(
                f"{file_name}: the record at byte {offset} is not the one indexed"
            )
        yield doc_id, start, ids.astype("<u4").tobytes() if packed else ids
