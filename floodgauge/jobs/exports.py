"""Jobs that export metrics as CSV: a full run, a query result, or saved store responses."""

import datetime
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.functions.clock import minute_stamp
from floodgauge.functions.text import sanitise_folder_name
from floodgauge.operators.selection import DNS_CONTAINER_PATTERN, dns_readings
from floodgauge.schemas import EVENT_ORDER, SERIES_PAYLOADS, InputError, require_columns
from floodgauge.session import parallel_map
from floodgauge.sinks.tables import overwrite_table
from floodgauge.sinks.text_files import (
    export_csv,
    export_partitioned_csv,
    read_csv_records,
    read_csv_export,
    read_partitioned_csv_export,
    write_files,
)
from floodgauge.sources.payloads import to_csv_records
from floodgauge.sources.series import NETWORK, STATS, run_select_query, scan_series
from floodgauge.workspace import store_pass


def current_stamp() -> str:
    """Return the current UTC time as ``yyyyMMddHHmm``."""
    return f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%d%H%M}"


def export_run(
    spark: SparkSession,
    database: str,
    output: str,
    stamp: str | None = None,
    container_pattern: str = DNS_CONTAINER_PATTERN,
) -> DataFrame:
    """Export ``<stamp>-network`` and ``<stamp>-dns`` and return their rows.

    Both are partitioned by host and sorted by time. ``stamp`` defaults to the minute of the latest
    network sample. Folders with other timestamps are not modified.
    """
    network, stats = (scan_series(spark, database, name) for name in (NETWORK, STATS))
    stamp = (
        stamp or network.agg(minute_stamp(F.max("ts"))).first()[0] or current_stamp()
    )
    series_by_name = {"network": network, "dns": dns_readings(stats, container_pattern)}
    exports = {
        _safe_export_name(stamp, name): series.where(F.col("hostname") != "")
        for name, series in series_by_name.items()
    }

    def write_export(folder: str) -> None:
        export_partitioned_csv(
            exports[folder], f"{output}/{folder}", "hostname", EVENT_ORDER
        )

    def read_export(folder: str) -> DataFrame:
        exported = read_partitioned_csv_export(
            spark, f"{output}/{folder}", exports[folder].schema
        )
        columns = dict.fromkeys(["hostname", *EVENT_ORDER, *exported.columns])
        return exported.select(F.lit(folder).alias("folder"), *columns)

    parallel_map(spark, write_export, list(exports))
    network_rows, dns_rows = map(read_export, exports)
    return network_rows.unionByName(dns_rows, allowMissingColumns=True)


def export_selection(
    spark: SparkSession,
    database: str,
    query: str,
    name: str,
    output: str,
    stamp: str | None = None,
) -> DataFrame:
    """Write the result of ``query`` to ``<output>/<stamp>-<name>`` and return the exported rows."""
    path = f"{output}/{_safe_export_name(stamp or current_stamp(), name)}"
    selected = run_select_query(spark, database, query)
    export_csv(selected, path)
    return read_csv_export(spark, path, selected.schema)


def collect_results(payloads: DataFrame, output: str) -> DataFrame:
    """Write each series in the saved responses to a CSV file and return the written records.

    Series names are not unique, so each file name includes the source payload and position:
    ``<output>/results/<day>/<stamp>-<name>.<payload>.<position>.csv``. Rejected records go to
    ``<output>/quarantine``. Payloads are parsed once and written without a shuffle; only line
    numbers are retained, to number the records that are read back.
    """
    records = to_csv_records(require_columns(payloads, SERIES_PAYLOADS, "payloads"))
    stem = sanitise_folder_name(F.regexp_replace("file_name", r"\.csv\z", ""))
    name = F.concat_ws(".", stem, "payload_id", "series_no", F.lit("csv"))
    file_path = F.when(
        F.isnotnull("series_no"), F.concat_ws("/", F.substring(stem, 1, 8), name)
    )
    output_columns = {
        "file": file_path,
        "line": F.when(F.isnull("reason"), F.col("line")),
    }
    written = write_files(records.rows.withColumns(output_columns), f"{output}/results")
    records = replace(records, rows=store_pass(written))
    overwrite_table(records.rejected, f"{output}/quarantine")

    line_numbers = (
        records.rows.where(F.isnull("reason"))
        .groupBy("payload_id", "series_no", "file_name")
        .agg(F.sort_array(F.collect_list("line_no")).alias("line_no"))
        .withColumn("name", name)
    )
    files = read_csv_records(payloads.sparkSession, f"{output}/results").toDF(
        "name", "line"
    )
    lines = files.join(line_numbers, "name").select(
        "payload_id",
        "series_no",
        "file_name",
        F.inline(F.arrays_zip("line_no", "line")),
    )
    return lines.select(*records.columns)


def _safe_export_name(stamp: str, name: str) -> str:
    """Build the folder name, rejecting path traversal because the export overwrites the folder."""
    folder = f"{stamp}-{name}"
    if not re.fullmatch(r"[^\W_][\w .+-]*", folder):
        raise InputError(f"{folder!r} is not usable as a folder name")
    return folder
