"""Read and write binary part files on shared cluster storage from Spark tasks.

A file is renamed to its final name only once it is complete, and that name includes a content
digest, so a retried task never overwrites an indexed file with different bytes. The index is a
Spark table, so it lists the files from exactly one attempt of each task.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from floodgauge.filesystem import qualified_uri, has_data_files

PLACE = "file string, offset bigint, length bigint"
MAX_FILE_BYTES = 256 << 20
MAX_FILE_RECORDS = 200_000


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its checksums or index."""


def empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of ``folder``, raising ``FileExistsError`` if it has data files."""
    if has_data_files(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualified_uri(spark, folder)


def open_part(folder: str, name: str) -> pa.NativeFile:
    """Open the part file ``name`` under the ``folder`` URI for random access."""
    fs, root = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{root}/{name}")


def write_parts(
    folder: str,
    suffix: str,
    records: Iterable[tuple],
    max_bytes: int,
    header: bytes = b"",
) -> Iterator[tuple]:
    """Write this task's ``(bytes, *metadata)`` records and yield ``(*PLACE, *metadata)`` for each.

    Each file starts with ``header`` and rolls over after the record that brings it to ``max_bytes``
    or ``MAX_FILE_RECORDS``. File names sort by partition, then by write order.
    """
    fs, root = FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    records = iter(records)
    for file_index, first_record in enumerate(records):
        fs.create_dir(root)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        entries, digest, offset = [], xxhash.xxh3_64(header), len(header)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            output.write(header)
            for record, *metadata in chain([first_record], records):
                output.write(record)
                digest.update(record)
                entries.append((offset, len(record), *metadata))
                offset += len(record)
                if offset >= max_bytes or len(entries) == MAX_FILE_RECORDS:
                    break
        name = f"part-{partition_id:07d}-{file_index:06d}-{digest.hexdigest()}{suffix}"
        fs.move(temp_path, f"{root}/{name}")
        yield from ((name, *entry) for entry in entries)
