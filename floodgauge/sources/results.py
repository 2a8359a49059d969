"""Reader for experiment results folders, which contain label files and exported metric CSVs.

A results folder is any folder that directly contains such files. ``<stamp>-logfile.csv`` is a label
file. Every other ``.csv`` file is an export, whose header defines which series it contains and in
what order. Exports are streamed, so a file may be of any size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodgauge.session import shuffle_partitions
from floodgauge.sources.checked import Checked
from floodgauge.sources.csv_files import (
    coalesce_batches,
    list_csv_files,
    open_file,
    read_raw_columns,
)
from floodgauge.sources.lab_files import LABEL_LOG, read_label_log
from floodgauge.sources.payloads import SAMPLE_FIELDS, cast_fields
from floodgauge.workspace import store_pass

LABEL_SUFFIX = "-logfile.csv"
_FOLDER_COLUMNS = ("folder", "folder_no")


def read_results(spark: SparkSession, path: str) -> tuple[Checked, Checked]:
    """Read the metric rows and label rows under ``path``, each with its source ``folder``.

    ``folder_no`` is a surrogate key that sorts like ``folder`` and is cheaper to group and join on.
    Rejected rows include their ``file`` and ``content``.
    """
    files = store_pass(_add_folder_columns(list_csv_files(spark, path)))
    repartitioned = files.repartition(shuffle_partitions(spark), "file")
    is_label_file = F.col("file").endswith(LABEL_SUFFIX)
    return _parse_metric_rows(repartitioned.where(~is_label_file)), _parse_label_rows(
        repartitioned.where(is_label_file)
    )


def _add_folder_columns(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("folder", F.regexp_replace("file", "/[^/]*$", ""))
        .repartitionByRange("folder")
        .sortWithinPartitions("folder")
        .withColumn("folder_no", F.monotonically_increasing_id())
        .withColumn("folder_no", F.min("folder_no").over(Window.partitionBy("folder")))
    )


def _parse_metric_rows(exports: DataFrame) -> Checked:
    cast_exprs = cast_fields(SAMPLE_FIELDS)
    typed_columns = {name: F.col(f"_{name}") for name in cast_exprs}
    null_checks = [
        F.when(F.isnull(n), f"no_{n}") for n in ("time", "sequence_number", "hostname")
    ]
    cast_checks = [
        F.when(F.isnotnull(name) & F.isnull(column), f"bad_{name}")
        for name, column in zip(SAMPLE_FIELDS, typed_columns.values())
    ]
    is_rejected = F.isnotnull("reason")
    content = F.coalesce("content", F.to_json(F.struct(*SAMPLE_FIELDS)))
    rows = (
        _read_raw_cells(exports)
        .withColumns({f"_{name}": expr for name, expr in cast_exprs.items()})
        .withColumn("reason", F.coalesce("reason", *null_checks, *cast_checks))
        .select(
            F.when(is_rejected, F.concat_ws("/", "folder", "name")).alias("file"),
            *_FOLDER_COLUMNS,
            *(column.alias(name) for name, column in typed_columns.items()),
            "reason",
            F.when(is_rejected, content).alias("content"),
        )
    )
    return Checked(rows, [*_FOLDER_COLUMNS, *cast_exprs], ["file", "content"])


def _read_raw_cells(exports: DataFrame) -> DataFrame:
    """Read the known columns as strings, flagging records that do not match their file's header.

    Uses Arrow's CSV reader, which resolves columns by name. Spark's resolves them by position and
    assumes the same column order in every file.
    """
    field_names = list(SAMPLE_FIELDS)
    string_columns = [*field_names, "reason", "content", "folder", "name"]
    schema = pa.schema(
        [*((name, pa.binary()) for name in string_columns), ("folder_no", pa.int64())]
    )

    def read_file(file: str, folder: str, folder_no: int) -> Iterator[pa.RecordBatch]:
        error_rows = []
        file_name = file.rpartition("/")[2]
        metadata = {
            "folder": folder.encode(),
            "name": file_name.encode(),
            "folder_no": folder_no,
        }
        metadata_scalars = [
            pa.scalar(value, schema.field(key).type) for key, value in metadata.items()
        ]

        def reject_record(record) -> str:
            error_rows.append(
                {**metadata, "reason": "ragged_record", "content": record.text}
            )
            return "skip"

        with open_file(file) as stream:
            try:
                for batch in read_raw_columns(stream, field_names, reject_record):
                    metadata_arrays = [
                        pa.repeat(value, len(batch)) for value in metadata_scalars
                    ]
                    nulls = pa.nulls(len(batch), pa.binary())
                    yield pa.record_batch(
                        [*batch.columns, nulls, nulls, *metadata_arrays], schema=schema
                    )
                    if count := len(error_rows):
                        yield pa.RecordBatch.from_pylist(error_rows[:count], schema)
                        del error_rows[:count]
            except pa.ArrowInvalid as error:
                error_rows.append(
                    {**metadata, "reason": "unreadable_file", "content": str(error)}
                )
        if error_rows:
            yield pa.RecordBatch.from_pylist(error_rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (row for batch in batches for row in batch.to_pylist())
        return coalesce_batches(
            batch for row in file_rows for batch in read_file(**row)
        )

    columns_ddl = "".join(f"`{name}` binary, " for name in string_columns)
    raw_rows = exports.mapInArrow(read_partition, f"{columns_ddl}folder_no bigint")
    decoded = raw_rows.withColumns(
        {name: F.col(name).cast("string") for name in string_columns}
    )
    return decoded.withColumns(
        {name: F.make_valid_utf8(name) for name in (*field_names, "content")}
    )


def _parse_label_rows(files: DataFrame) -> Checked:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, file in enumerate(batch["file"].to_pylist()):
                with open_file(file) as stream:
                    content = pa.array([stream.read()], pa.binary())
                yield batch.slice(index, 1).append_column("content", content)

    contents = files.mapInArrow(
        lambda batches: coalesce_batches(read_partition(batches)),
        "file string, folder string, folder_no bigint, content binary",
    )
    label_files = contents.select(
        F.struct("file", *_FOLDER_COLUMNS).alias("file_id"),
        F.lit(LABEL_LOG).alias("kind"),
        F.substring_index("file", "/", -1).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    labels = read_label_log(label_files)
    rows = labels.rows.select("*", "file_id.*", F.col("line").alias("content"))
    return Checked(
        rows,
        [*_FOLDER_COLUMNS, "file", *labels.columns[1:]],
        ["file", "content", "line_no"],
    )
