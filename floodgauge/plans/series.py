"""Reports that select, store, decode and export metric series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.jobs import exports, store
from floodgauge.jobs.archive import NetworkArchive
from floodgauge.operators import selection
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import EVENT_ORDER, INBOUND, OUTBOUND, SERIES
from floodgauge.sinks.tables import write_with_quarantine
from floodgauge.sources import payloads, series
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder

CORE_TRAFFIC_SELECTION = (
    "select network_in_bytes, network_out_bytes from network "
    "where interface_name = 'eth1' and hostname = 'ns1.core.test' limit 10000"
)
DNS_CONTAINER_SELECTION = "select * from stats where container_name =~ /dns-sl*/"


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw traffic samples collected from every service interface."""
    network = series.scan_series(spark, data_dir, series.NETWORK)
    service_samples = selection.filter_tags(
        network, interface_name=selection.SERVICE_INTERFACE
    )
    return selection.select_metrics(service_samples, ["hostname", INBOUND, OUTBOUND])


def filter_tag_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings for containers whose name matches the DNS server pattern."""
    return series.run_select_query(spark, data_dir, DNS_CONTAINER_SELECTION)


def latest_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five samples per series, which form the detector's current window."""
    samples = selection.tagged_samples(read_table(spark, data_dir, "network_samples"))
    latest_samples = selection.latest_n_per_key(samples, SERIES, DEFAULT_POLICY.window)
    return latest_samples.select(*SERIES, "recency", *EVENT_ORDER, INBOUND, OUTBOUND)


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both metric feeds into a database and return a daily row count reconciliation."""
    feeds = read_tables(spark, data_dir, "network_samples", "container_stats")
    return store.store_feeds(*feeds, new_folder(spark, "database"))


def export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each host's network and DNS container metrics to CSV and read them back."""
    return exports.export_run(spark, data_dir, new_folder(spark, "run-export"))


def export_query_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the core server's latest service traffic to CSV and read it back."""
    output = new_folder(spark, "selection-export")
    return exports.export_selection(
        spark, data_dir, CORE_TRAFFIC_SELECTION, "network-core", output
    )


def decode_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the data points in the saved metric store responses into typed rows."""
    decoded = payloads.decode_series_json(
        read_table(spark, data_dir, "series_payloads")
    )
    return write_with_quarantine(decoded, new_folder(spark, "decoded-points"))


def collect_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write saved metric store responses to timestamped CSV files and return one row per record."""
    responses = read_table(spark, data_dir, "series_payloads")
    return exports.collect_results(responses, new_folder(spark, "collected-results"))


def merge_series_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network archive after upserting saved responses in two batches, oldest first."""
    network, responses = read_tables(
        spark, data_dir, "network_samples", "series_payloads"
    )
    archive = NetworkArchive(spark, new_folder(spark, "archive"))
    archive.begin(network)
    fetched_at_seconds = F.unix_seconds("fetched_at")
    is_older = fetched_at_seconds <= responses.agg(F.avg(fetched_at_seconds)).first()[0]
    archive.load(responses.where(is_older))
    archive.load(responses.where(~is_older))
    return archive.read()
