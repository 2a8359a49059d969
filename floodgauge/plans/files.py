"""Reports that ingest the lab's text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.jobs import catalogs
from floodgauge.sinks.tables import write_with_quarantine
from floodgauge.sources import lab_files, zone_files
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def read_label_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all label files into a table with one row per label change and node."""
    labels = lab_files.read_label_log(read_table(spark, data_dir, "lab_files"))
    return write_with_quarantine(labels, new_folder(spark, "label-logs"))


def read_query_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all DNS query lists into a single table."""
    entries = lab_files.read_query_list(read_table(spark, data_dir, "lab_files"))
    return write_with_quarantine(entries, new_folder(spark, "query-lists"))


def read_zone_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all zone files into a table of DNS records with fully qualified names."""
    records = zone_files.read_zone_records(read_table(spark, data_dir, "lab_files"))
    return write_with_quarantine(records, new_folder(spark, "zone-files"))


def reload_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the served zones from the zone files and report the outcome per zone."""
    tables = read_tables(spark, data_dir, "lab_files", "zone_records")
    return catalogs.reload_zones(*tables, new_folder(spark, "zones"))


def register_task_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid descriptor for each task and return the updated task catalog."""
    tables = read_tables(spark, data_dir, "lab_files", "tasks")
    return catalogs.register_descriptors(
        *tables, new_folder(spark, "task-catalog")
    ).select(
        "task",
        "dockerimage",
        "mem",
        "sla",
        "nodename",
        "nodetype",
        "notmetered",
        "arguments",
        F.coalesce(F.array_size("volumes"), F.lit(0)).alias("volume_count"),
        "file_id",
    )
