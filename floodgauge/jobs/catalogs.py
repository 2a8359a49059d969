"""Jobs that update the served zones and the task catalog from files.

Each update atomically publishes a new version of its table. Readers see the old version until the
new one is complete, so a zone is never partially replaced and the old version can be the input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.analysis.resolver import find_changed_answers
from floodgauge.functions.names import canonical_name
from floodgauge.operators.joins import skew_aware_join
from floodgauge.schemas import (
    DESCRIPTOR_FIELDS,
    DNS_REQUESTS,
    LAB_FILES,
    TASKS,
    ZONE_RECORDS,
    column_names,
    require_columns,
)
from floodgauge.sinks.tables import overwrite_table
from floodgauge.sinks.versioned import StepLog
from floodgauge.sources.descriptors import read_descriptors
from floodgauge.sources.lab_files import ZONE, filter_by_kind
from floodgauge.sources.zone_files import RECORD_COLUMNS, read_zone_records
from floodgauge.workspace import materialize

_FILE_RECENCY_ORDER = ("modified_at", "file_id")


def open_zone_versions(spark: SparkSession, output: str) -> StepLog:
    """Open the versioned record table that ``reload_zones`` maintains in ``output``."""
    return StepLog(spark, f"{output}/records", ZONE_RECORDS)


def task_catalog(spark: SparkSession, output: str) -> StepLog:
    """Open the versioned task catalog that ``register_descriptors`` maintains in ``output``."""
    return StepLog(spark, f"{output}/tasks", f"{TASKS}, file_id bigint")


def reload_zones(files: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Reload each zone from its latest valid file, if any, and return a summary of all zones.

    A valid file has no invalid lines and exactly one SOA record. Invalid files are listed in
    ``<output>/rejected_files``.
    """
    reloaded, latest_files = _build_reloaded_records(files, records, output)
    published = open_zone_versions(records.sparkSession, output).publish(reloaded)

    outcome = (
        F.when(F.col("file_id").isNull(), "kept")
        .when(F.col("records_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        _count_zone_records(published, "records_after")
        .join(_count_zone_records(records, "records_before"), "zone_name", "left")
        .join(latest_files, "zone_name", "left")
        .select(
            "zone_name",
            outcome.alias("outcome"),
            "file_id",
            "records_before",
            "records_after",
        )
        .fillna(0, ["records_before"])
    )


def write_zone_change_impact(
    requests: DataFrame, records: DataFrame, files: DataFrame, output: str
) -> DataFrame:
    """Write the logged DNS queries whose answers a reload would change to ``<output>/impact``.

    This is a dry run: nothing is published. Invalid files are listed in ``rejected_files``.
    """
    require_columns(requests, DNS_REQUESTS, "DNS requests")
    proposed, _ = _build_reloaded_records(files, records, output)
    return overwrite_table(
        find_changed_answers(requests, records, proposed), f"{output}/impact"
    )


def register_descriptors(files: DataFrame, tasks: DataFrame, output: str) -> DataFrame:
    """Upsert each task's latest valid descriptor and return the catalog with its ``file_id``.

    A descriptor overwrites all descriptor fields of its task but preserves ``users`` and
    ``attack_node``. Invalid files go to ``<output>/quarantine``.
    """
    require_columns(tasks, TASKS, "tasks")
    descriptors, invalid = read_descriptors(
        require_columns(files, LAB_FILES, "lab files")
    )
    overwrite_table(invalid, f"{output}/quarantine")
    fields = column_names(DESCRIPTOR_FIELDS)
    new = F.col("new")
    latest_descriptors = descriptors.groupBy("task").agg(
        F.max_by(F.struct("file_id", *fields), F.struct(*_FILE_RECENCY_ORDER)).alias(
            "new"
        )
    )
    catalog = tasks.join(latest_descriptors, "task", "full").select(
        "task",
        *(
            F.when(new.isNull(), F.col(name)).otherwise(new[name]).alias(name)
            for name in fields
        ),
        "users",
        "attack_node",
        "new.file_id",
    )
    return task_catalog(tasks.sparkSession, output).publish(catalog)


def _build_reloaded_records(
    files: DataFrame, records: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Return the record table after a reload and the latest valid ``file_id`` per zone."""
    require_columns(files, LAB_FILES, "lab files")
    require_columns(records, ZONE_RECORDS, "zone records")
    entries = materialize(read_zone_records(files).rows.drop("line"))
    file_statuses = materialize(_validate_zone_files(files, entries))
    is_valid = F.col("reason").isNull()
    overwrite_table(file_statuses.where(~is_valid), f"{output}/rejected_files")

    latest_file_id = F.max_by("file_id", F.struct(*_FILE_RECENCY_ORDER)).alias(
        "file_id"
    )
    latest_files = (
        file_statuses.where(is_valid).groupBy("zone_name").agg(latest_file_id)
    )
    replaced = latest_files.select(F.col("zone_name").alias("replaced"))
    unchanged = skew_aware_join(
        records, replaced, canonical_name("zone_name") == F.col("replaced"), "anti"
    )
    loaded = entries.join(latest_files, "file_id", "semi")
    return (
        unchanged.select(*RECORD_COLUMNS).unionByName(loaded.select(*RECORD_COLUMNS)),
        latest_files,
    )


def _validate_zone_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every zone file with its rejection ``reason``, which is null for valid files."""
    counts = entries.groupBy("file_id", "zone_name").agg(
        F.count("reason").alias("bad_lines"),
        F.count_if(F.col("rtype") == "SOA").alias("soas"),
    )
    reason = (
        F.when(F.col("origin").isNull(), "no_origin")
        .when(F.col("soas").isNull(), "no_records")
        .when(F.col("bad_lines") > 0, "bad_lines")
        .when(F.col("soas") == 0, "no_soa")
        .when(F.col("soas") > 1, "several_soas")
    )
    zone_files = filter_by_kind(files, ZONE).join(counts, "file_id", "left")
    return zone_files.select(
        *_FILE_RECENCY_ORDER, "file_name", "zone_name", reason.alias("reason")
    )


def _count_zone_records(records: DataFrame, count_column: str) -> DataFrame:
    zone = canonical_name("zone_name").alias("zone_name")
    return records.groupBy(zone).agg(F.count("*").alias(count_column))
