"""Lossless writers and readers for CSV exports and line-ordered text files."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from floodgauge import filesystem
from floodgauge.functions.text import sanitise_folder_name
from floodgauge.operators.timeline import Timeline
from floodgauge.session import shuffle_partitions, limit_listing_parallelism
from floodgauge.sinks.tables import NO_CHECKSUM_OPTIONS, empty_table
from floodgauge.sources.csv_files import (
    coalesce_batches,
    list_csv_files,
    open_file,
    read_raw_columns,
)
from floodgauge.workspace import materialize

# RFC 4180 with a header, untrimmed fields and microsecond-precision UTC timestamps. Nulls are
# written as empty fields and empty strings as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Spark reads empty strings as null unless nullValue is a sentinel that never appears in the data.
_CSV_READ_OPTIONS = {"multiLine": "true", "nullValue": "\uffff", "mode": "FAILFAST"}
# A CSV record ends at a line break outside quotes.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, overwriting the directory at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, **NO_CHECKSUM_OPTIONS).csv(path)


def export_partitioned_csv(
    df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Export distinct rows as CSV under ``by_<partition_col>=<value>``, sorted by ``sort_cols``.

    A single range shuffle sorts the rows, co-locates duplicates and spreads skewed values across
    tasks. The partition column is kept in the files. Tasks commit their own files, because Spark's
    writer would move each one on the driver; it only clears ``path`` and marks it complete.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), partition_col, *sort_cols
    )
    # Partition values often share a prefix, so sorting by their hash first is faster.
    deduplicated = partitioned.distinct().withColumn("_hash", F.xxhash64(partition_col))
    part_id = F.lpad(F.spark_partition_id().cast("string"), 8, "0")
    folder = F.concat(
        F.lit(f"by_{partition_col}="), sanitise_folder_name(F.col(partition_col))
    )
    header = F.struct(*(F.lit(name).alias(name) for name in df.columns))
    lines = deduplicated.sortWithinPartitions(
        "_hash", partition_col, *sort_cols
    ).select(
        F.concat(folder, F.lit("/part-"), part_id, F.lit(".csv")).alias("file"),
        F.to_csv(header, CSV_OPTIONS).alias("header"),
        F.to_csv(F.struct(*df.columns), CSV_OPTIONS).alias("line"),
    )
    writer = write_files(lines, path, keep_rows=False).withColumn("part", part_id).write
    overwrite_writer = writer.mode("overwrite").partitionBy("part")
    overwrite_writer.options(
        **NO_CHECKSUM_OPTIONS, partitionOverwriteMode="static"
    ).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **_CSV_READ_OPTIONS)
    with limit_listing_parallelism(spark):
        return reader.csv(path, recursiveFileLookup=True)


def read_partitioned_csv_export(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``export_partitioned_csv``, failing on malformed records."""
    columns = schema.fieldNames()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                with open_file(file) as stream:
                    yield from read_raw_columns(stream, columns)

    raw_df = list_csv_files(spark, path).mapInArrow(
        lambda batches: coalesce_batches(read_files(batches)),
        StructType([StructField(name, BinaryType()) for name in columns]),
    )
    casts = {
        field.name: raw_df[field.name].cast("string").cast(field.dataType)
        for field in schema
    }
    return raw_df.withColumns(casts)


def write_files(lines: DataFrame, folder: str, keep_rows: bool = True) -> DataFrame:
    """Return a DataFrame that writes ``lines`` to ``<folder>/<file>`` when evaluated.

    Rows for each ``file`` must be contiguous within one partition; rows with a null ``file`` are
    not written. Each file contains its ``header``, if that column exists, then its non-null
    ``line`` values. Tasks rename their own completed files, so commits are distributed and task
    retries are idempotent. The result is ``lines`` without the ``line`` and ``header`` columns,
    or empty if ``keep_rows`` is false.
    """
    uri = filesystem.qualified_uri(lines.sparkSession, folder)
    passthrough = lines.drop("line", "header")
    output_cols = passthrough.columns
    has_header = "header" in lines.columns

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield contiguous chunks per file, attaching each batch's output rows to its last chunk."""
        for batch in batches:
            runs = pc.run_end_encode(batch["file"])
            ends = runs.run_ends.to_pylist()
            for file, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                out_batches = (
                    [batch.select(output_cols)]
                    if keep_rows and end == len(batch)
                    else []
                )
                yield file, batch.slice(start, end - start), out_batches

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for file, chunks in groupby(split_by_file(batches), lambda item: item[0]):
            if file is None:
                yield from (
                    batch for _, _, out_batches in chunks for batch in out_batches
                )
                continue
            # Write the temp file next to its target to avoid contention on a shared directory.
            parent = f"{root}/{file}".rpartition("/")[0]
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as output:
                for index, (_, chunk, out_batches) in enumerate(chunks):
                    header = (
                        [chunk["header"][0].as_py()] if has_header and not index else []
                    )
                    body = chunk["line"].drop_null().to_numpy(zero_copy_only=False)
                    output.write("\n".join([*header, *body, ""]).encode())
                    yield from out_batches
            fs.move(temp_path, f"{root}/{file}")

    return lines.mapInArrow(write_partition, passthrough.schema)


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name`` and raw CSV ``records`` of each file under ``folder``."""
    with limit_listing_parallelism(spark):
        files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    records = F.regexp_extract_all(
        F.col("content").cast("string"), F.lit(_CSV_RECORD_PATTERN)
    )
    return files.select(
        F.col("_metadata.file_name").alias("name"), records.alias("records")
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line`` values to each ``file`` in ``line_no`` order, leaving other files unchanged.

    Lines stream through a sort that can spill to disk, so a file never has to fit in memory.
    """
    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "line_no")
    write_files(sorted_lines.select("file", "line"), folder).write.format("noop").mode(
        "append"
    ).save()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_lines`` as numbered lines.

    Large files are split across tasks, so lines are numbered by block offset and position within
    the block.
    """
    if not filesystem.has_data_files(spark, folder):
        return empty_table(spark, "file string, line_no int, line string")
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    ordered_lines = Timeline.of(materialize(lines), ["file"], ["block", "place"])
    numbered_lines = ordered_lines.running_sum(line_no=F.lit(1))
    return numbered_lines.rows.select("file", F.col("line_no").cast("int"), "line")
