"""Reports on the served DNS zones and query resolution."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import resolver, zones
from floodgauge.jobs import catalogs
from floodgauge.sources.lab_files import QUERY_LIST, filter_by_kind, read_query_list
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def resolve_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged request to its zone, answers and status."""
    return resolver.resolve_queries(
        *read_tables(spark, data_dir, "dns_requests", "zone_records")
    )


def query_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each query list the served zones can answer."""
    files, records = read_tables(spark, data_dir, "lab_files", "zone_records")
    entries = read_query_list(files).accepted
    return resolver.compute_query_list_coverage(
        filter_by_kind(files, QUERY_LIST), entries, records
    )


def zone_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged queries whose answers would change or break if the zone files were deployed."""
    tables = read_tables(spark, data_dir, "dns_requests", "zone_records", "lab_files")
    return catalogs.write_zone_change_impact(*tables, new_folder(spark, "zone-impact"))


def reverse_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each served IPv4 address has a PTR record matching its name."""
    return zones.check_reverse_dns(read_table(spark, data_dir, "zone_records"))


def zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit zones for missing apex records, duplicates, CNAME conflicts and dangling targets."""
    return zones.audit_zones(read_table(spark, data_dir, "zone_records"))


def alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CNAME chain to its final name."""
    return zones.resolve_alias_chains(read_table(spark, data_dir, "zone_records"))


def name_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names connected by aliases or shared addresses."""
    return zones.group_connected_names(read_table(spark, data_dir, "zone_records"))
