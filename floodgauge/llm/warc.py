"""Web archives in WARC 1.1, compressed record by record with a shared Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the
dictionary, then one frame per record. This allows random access to records, while the dictionary
offsets the poor compression ratio of small frames. The output folder contains the data files in
``archives/`` and a Parquet index in ``index/``.
"""

import base64
import datetime
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.filesystem import qualified_uri
from floodgauge.llm import part_files
from floodgauge.llm.batches import map_rows
from floodgauge.llm.frames import bounded_sample
from floodgauge.llm.part_files import CorruptFileError
from floodgauge.operators.joins import skew_aware_join
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import store_pass

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
# Dictionary training uses this many bytes from each end of a sampled page, where boilerplate is.
SAMPLE_END_BYTES = 8192
_MIN_TRAINING_SAMPLES = 64
_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")

INDEX_SCHEMA = f"{part_files.PLACE}, page_id bigint, url string, record_type string"
RECORDS_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, refers_to bigint,
    refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 112_640,
    sample_records: int = 2000,
    level: int = 3,
    max_file_bytes: int = part_files.MAX_FILE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page and return an index of the record locations.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and its duplicates get revisit records. The dictionary is trained on at most
    ``sample_records`` pages. ``captured_at`` defaults to now. ``folder`` must be empty or not
    exist yet.

    Null HTML becomes an empty payload, and long payloads are never truncated. A null or empty URL
    is written as ``PLACEHOLDER_URL``, and unsafe characters are percent-encoded. Null ids rank
    last, ties are broken by URL, and duplicate rows produce identical records. Other columns are
    ignored, and empty input produces an empty index and no archive files.
    """
    spark = pages.sparkSession
    archives_dir = f"{part_files.empty_folder(spark, folder)}/archives"
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.make_valid_utf8(url_column).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    dictionary = _train_dictionary(
        captures, date, dictionary_bytes, sample_records, level
    )
    dictionary_broadcast = spark.sparkContext.broadcast(dictionary)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        compress = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary_broadcast.value),
            write_checksum=True,
        ).compress

        def build_frames() -> Iterator[tuple]:
            for page_id, url, payload, original in rows:
                record = _build_page_record(date, page_id, url, payload, original)
                yield compress(record), page_id, url, (
                    "revisit" if original else "response"
                )

        header = _build_dictionary_frame(dictionary_broadcast.value) + compress(
            _build_warcinfo_record(date)
        )
        return part_files.write_parts(
            archives_dir, ".warc.zst", build_frames(), max_file_bytes, header
        )

    index = map_rows(
        _with_revisit_targets(captures, min_revisit_bytes),
        write_partition,
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def _with_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the page that a revisit record refers to.

    Only digests are aggregated, and only duplicated ones are materialized. Spark broadcasts that
    table if its files are small, and otherwise splits partitions skewed by a frequent payload.
    """
    page_key = F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_digests = store_pass(
        hashed.where(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(F.col("first") != page_key, F.col("first")).alias("original")
    return hashed.join(duplicate_digests, "content", "left").select(
        *captures.columns, original
    )


def _train_dictionary(
    captures: DataFrame,
    date: str,
    dictionary_bytes: int,
    sample_records: int,
    level: int,
) -> bytes:
    payload = F.col("payload")
    end_bytes = SAMPLE_END_BYTES
    head_and_tail = F.concat(
        F.substring(payload, 1, end_bytes), F.substring(payload, -end_bytes, end_bytes)
    )
    truncated = F.when(F.length(payload) > 2 * end_bytes, head_and_tail).otherwise(
        payload
    )
    sampled_pages = bounded_sample(
        captures.withColumn("payload", truncated),
        F.struct("page_id", "url"),
        sample_records,
    )
    samples = [
        _build_page_record(date, page_id, url, bytes(html))
        for page_id, url, html in sampled_pages.collect()
    ]
    samples = samples or [_build_warcinfo_record(date)]
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=8, level=level
    ).as_bytes()


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    return _SKIPPABLE_FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _sha1(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        fields,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _build_warcinfo_record(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: floodgauge\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe="!#$%&'()*+,/:;=?@[]")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files listed in the folder's index, returning one row per response or revisit.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even though revisit records
    do not store it. A corrupt frame or a payload digest mismatch fails the read.
    """
    archives_dir = f"{qualified_uri(spark, folder)}/archives"
    counts_by_file = read_index(spark, folder).groupBy("file").count()

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, remaining_records in rows:
            with part_files.open_part(archives_dir, file_name) as file:
                for row in read_file(file):
                    remaining_records -= 1
                    yield row
            if remaining_records:
                raise CorruptFileError(
                    f"{file_name} does not hold the records that its index lists"
                )

    return map_rows(
        counts_by_file.repartition(shuffle_partitions(spark)),
        read_partition,
        RECORDS_SCHEMA,
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Resolve revisits in ``read_archives`` output; return ``page_id``, ``url`` and ``payload``."""
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    restored = skew_aware_join(
        revisits, originals.distinct(), "refers_to_record", "left"
    )
    columns = ["page_id", "url", "payload"]
    return responses.select(columns).unionByName(restored.select(columns))


def read_file(file: BinaryIO, offset: int | None = None) -> Iterator[tuple]:
    """Stream one archive as ``RECORDS_SCHEMA`` rows, from the start or an indexed ``offset``."""
    magic, dictionary_bytes = _SKIPPABLE_FRAME_HEADER.unpack(
        file.read(_SKIPPABLE_FRAME_HEADER.size).ljust(_SKIPPABLE_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_MAGIC:
        raise CorruptFileError("an archive must begin with its dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(dictionary_bytes))
    )
    if offset is not None:
        file.seek(offset)
    zstd_reader = decompressor.stream_reader(
        file, read_across_frames=True, closefd=False
    )
    stream = io.BufferedReader(zstd_reader, 1 << 16)
    while stream.readline():
        fields = _read_headers(stream)
        block = io.BytesIO(stream.read(int(fields.get("Content-Length", 0))))
        if stream.read(4) != b"\r\n\r\n":
            raise CorruptFileError("a record is cut short")
        if fields["WARC-Type"] in ("response", "revisit"):
            block.readline()
            yield _record_to_row(fields, _read_headers(block), block.read())


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.partition(": ")[::2] for line in lines)


def _record_to_row(
    fields: dict[str, str], http_headers: dict[str, str], payload: bytes
) -> tuple:
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    content_length = int(http_headers["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _sha1(payload)) != (content_length, digest):
        raise CorruptFileError(
            f"the payload of {fields['WARC-Record-ID']} contradicts its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        refers_to,
        fields.get("WARC-Refers-To"),
        content_length,
        digest,
        payload if is_response else None,
    )
