"""Distributed listing and reading of folders with very large numbers of CSV files.

Spark's file sources collect every file's status on the driver and assign only a few dozen files
to a task, however small. Here paths are DataFrame rows, and small files are batched together.
"""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge import filesystem
from floodgauge.session import shuffle_partitions

BATCH_BYTES = 4 << 20
_MAX_BATCH_PARTS = 1000
_ENTRY_SCHEMA = pa.schema([("file", pa.string()), ("is_folder", pa.bool_())])


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the full path of each CSV ``file`` under ``path``, which may be a glob.

    Empty and hidden files are skipped, as in Spark's built-in readers.
    """
    matches = filesystem.glob_paths(spark, path)
    roots = pa.table([list(matches), list(matches.values())], schema=_ENTRY_SCHEMA)
    entries = spark.createDataFrame(roots)
    for recursive in (False, True):
        entries = _expand_folders(entries, recursive).repartition(
            shuffle_partitions(spark), "file"
        )
    return entries.where(F.col("file").endswith(".csv")).select("file")


def open_file(path: str) -> pa.NativeFile:
    """Open an input stream for a listed file from within a Spark task."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path)


def read_raw_columns(
    stream: pa.NativeFile, columns: Sequence[str], on_invalid_row=None
) -> Iterable[pa.RecordBatch]:
    """Read ``columns`` as binary by header name. Columns missing from the header are null.

    An empty cell is null unless it is quoted. A record with the wrong number of cells raises an
    error unless ``on_invalid_row`` handles it.
    """
    return csv.open_csv(
        stream,
        csv.ReadOptions(use_threads=False, block_size=8 << 20),
        csv.ParseOptions(newlines_in_values=True, invalid_row_handler=on_invalid_row),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.binary()),
            include_columns=columns,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to avoid sending Spark a separate message for each one."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BYTES or len(buffer) == _MAX_BATCH_PARTS:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
    """Replace each folder with its direct children, or all files under it if ``recursive``."""

    def list_folder(folder: str) -> Iterator[dict]:
        fs, fs_path = _resolve_filesystem(folder)
        for entry in fs.get_file_info(FileSelector(fs_path)):
            path = f"{folder}/{entry.base_name}"
            is_folder = entry.type == FileType.Directory
            if _is_hidden(entry.base_name):
                continue
            if is_folder and recursive:
                yield from list_folder(path)
            elif is_folder or entry.size:
                yield {"file": path, "is_folder": is_folder}

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                expanded = (
                    list(list_folder(entry["file"])) if entry["is_folder"] else [entry]
                )
                yield pa.RecordBatch.from_pylist(expanded, _ENTRY_SCHEMA)

    return entries.mapInArrow(
        lambda batches: coalesce_batches(expand_batches(batches)),
        "file string, is_folder boolean",
    )


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = quote(path, safe="/:@").partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
