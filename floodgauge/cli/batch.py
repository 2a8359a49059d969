"""Subcommands that run batch jobs on recorded data."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis.labels import TRAINING_BUCKET_SECONDS
from floodgauge.analysis.polling import POLL_SECONDS
from floodgauge.cli.options import (
    EVENTS,
    LABELS,
    NETWORK,
    NODES,
    OUTPUT,
    PAYLOADS,
    POLICY_OPTIONS,
    STATS,
    TASKS,
    CommandRegistry,
    Option,
    optional,
    policy_from_args,
    positive_number,
    required,
)
from floodgauge.jobs import catalogs, decisions, exports, labelling
from floodgauge.jobs.archive import NetworkArchive
from floodgauge.jobs.results import write_results_training_table
from floodgauge.jobs.store import store_feeds
from floodgauge.models.attacks import train_sample_scorer
from floodgauge.operators.selection import DNS_CONTAINER_PATTERN
from floodgauge.plans.catalog import REPORTS
from floodgauge.schemas import InputError
from floodgauge.sinks.tables import overwrite_table, write_with_quarantine
from floodgauge.sources import lab_files, payloads, series, zone_files
from floodgauge.sources.tables import read_with_schema

COMMANDS = CommandRegistry()

_SAMPLES = required("--input", "Parquet table of network samples")
_DATABASE = required("--db", "folder of named series")
_FILES = required("--files", "folder of text files, or a table of them named *.parquet")
_ZONE_CONFIG = optional(
    "--zone-config", "name server configuration that gives each file's zone"
)
_SAVE_RESULT = optional(
    "--output", "folder to save the result in, instead of showing some rows"
)
_BUCKET = optional(
    "--bucket", "seconds per row", TRAINING_BUCKET_SECONDS, type=positive_number
)
_FILE_READERS = {
    lab_files.LABEL_LOG: lab_files.read_label_log,
    lab_files.QUERY_LIST: lab_files.read_query_list,
    lab_files.ZONE: zone_files.read_zone_records,
}


@COMMANDS.add(
    Option(
        "name",
        {"choices": sorted(REPORTS), "metavar": "NAME", "help": "one of: %(choices)s"},
    ),
    required("--data", "folder that holds the fleet's tables as <name>.parquet"),
    _SAVE_RESULT,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report by name."""
    _save_or_show(REPORTS[args.name](spark, args.data), args.output, args.name)


@COMMANDS.add(_SAMPLES, OUTPUT, *POLICY_OPTIONS)
def decide(spark: SparkSession, args: Namespace) -> None:
    """Replay the controller on every recorded sample."""
    network_df = read_with_schema(spark, args.input, "network_samples")
    decisions.write_decisions(network_df, args.output, policy_from_args(args))


@COMMANDS.add(
    _SAMPLES,
    OUTPUT,
    optional("--every", "seconds between polls", POLL_SECONDS, type=positive_number),
    *POLICY_OPTIONS,
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Replay the controller with a fixed polling interval."""
    network_df = read_with_schema(spark, args.input, "network_samples")
    decisions.write_polled_actions(
        network_df, args.output, args.every, policy_from_args(args)
    )


@COMMANDS.add(
    NETWORK,
    STATS,
    _DATABASE,
    optional(
        "--reload",
        "UTC days to replace, as YYYY-MM-DD",
        nargs="+",
        type=date.fromisoformat,
    ),
)
def store(spark: SparkSession, args: Namespace) -> None:
    """Merge the metric feeds into a time series database, or overwrite selected days."""
    feeds = spark.read.parquet(args.network), spark.read.parquet(args.stats)
    summary_df = store_feeds(*feeds, args.db, args.reload or ())
    summary_df.orderBy("series_name", series.DAY_COLUMN).show(100, truncate=False)


@COMMANDS.add(
    _DATABASE, required("--query", "Spark SQL on the series as tables"), _SAVE_RESULT
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad-hoc query on a time series database."""
    series.register_views(spark, args.db)
    _save_or_show(spark.sql(args.query), args.output, "result")


@COMMANDS.add(
    _DATABASE,
    OUTPUT,
    optional(
        "--stamp", "prefix of the folders; by default the newest sample's UTC minute"
    ),
    optional(
        "--containers", "regular expression for DNS containers", DNS_CONTAINER_PATTERN
    ),
)
def export_run(spark: SparkSession, args: Namespace) -> None:
    """Export each host's network and DNS container metrics to timestamped CSV directories."""
    exports.export_run(spark, args.db, args.output, args.stamp, args.containers)


@COMMANDS.add(
    required("-db", "folder of named series"),
    required("-query", "select <fields> from <series> [where <condition>] [limit <n>]"),
    required("-name", "name of the result, after the UTC minute stamp"),
    optional("-dir", "folder for the result", "."),
)
def export_query(spark: SparkSession, args: Namespace) -> None:
    """Export the fields, tags and latest rows selected by a query to CSV."""
    exports.export_selection(spark, args.db, args.query, args.name, args.dir)


@COMMANDS.add(PAYLOADS, OUTPUT)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Flatten saved metric store responses into timestamped CSV files."""
    exports.collect_results(spark.read.parquet(args.payloads), args.output)


@COMMANDS.add(
    PAYLOADS,
    OUTPUT,
    optional("--strict", "fail on a malformed payload", action="store_true"),
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode saved metric store responses into typed sample rows."""
    payloads_df = read_with_schema(spark, args.payloads, "series_payloads")
    write_with_quarantine(
        payloads.decode_series_json(payloads_df, strict=args.strict), args.output
    )


@COMMANDS.add(
    required("--archive", "folder of the archive"),
    optional("--network", "Parquet table of the samples to begin a new archive with"),
    optional("--payloads", "Parquet table of saved store responses to merge in"),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Initialize a network archive, merge metric store responses into it, or both."""
    network_archive = NetworkArchive(spark, args.archive)
    if args.network:
        network_archive.begin(spark.read.parquet(args.network))
    if args.payloads:
        network_archive.load(spark.read.parquet(args.payloads))
    network_archive.read().groupBy("outcome").count().show()


@COMMANDS.add(EVENTS, TASKS, OUTPUT)
def write_labels(spark: SparkSession, args: Namespace) -> None:
    """Write each run's label file from the scheduler's events."""
    labelling.write_label_logs(
        *map(spark.read.parquet, (args.events, args.tasks)), args.output
    )


@COMMANDS.add(EVENTS, TASKS, NODES, NETWORK, OUTPUT)
def label(spark: SparkSession, args: Namespace) -> None:
    """Label DNS host samples with the users and attacks derived from the scheduler log."""
    paths = (args.events, args.tasks, args.nodes, args.network)
    labelling.label_experiment(*map(spark.read.parquet, paths), args.output)
    spark.read.parquet(f"{args.output}/event_faults").groupBy("reason").count().show()


@COMMANDS.add(NETWORK, STATS, LABELS, OUTPUT, _BUCKET)
def training_set(spark: SparkSession, args: Namespace) -> None:
    """Build the model training table."""
    tables = map(spark.read.parquet, (args.network, args.stats, args.labels))
    labelling.write_training_set(*tables, args.output, args.bucket)


@COMMANDS.add(
    required("--results", "folder above the results folders"), NODES, OUTPUT, _BUCKET
)
def load_results(spark: SparkSession, args: Namespace) -> None:
    """Build the model training table from directories of label files and exported CSVs."""
    nodes_df = spark.read.parquet(args.nodes)
    write_results_training_table(args.results, nodes_df, args.output, args.bucket)
    for name in ("quarantine", "unmatched"):
        spark.read.parquet(f"{args.output}/{name}").groupBy("reason").count().show(
            truncate=False
        )


@COMMANDS.add(NETWORK, LABELS, OUTPUT)
def train_scorer(spark: SparkSession, args: Namespace) -> None:
    """Train the attack model used by watch-attacks and save it to OUTPUT/model."""
    network_df = read_with_schema(spark, args.network, "network_samples")
    train_sample_scorer(
        network_df, read_with_schema(spark, args.labels, "label_log"), args.output
    )


@COMMANDS.add(
    required("--kind", "what the files are", choices=list(_FILE_READERS)),
    _FILES,
    _ZONE_CONFIG,
    OUTPUT,
)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load label logs, query lists or zone files into a table, quarantining invalid lines."""
    write_with_quarantine(
        _FILE_READERS[args.kind](_read_files(spark, args, args.kind)), args.output
    )


@COMMANDS.add(
    _FILES,
    _ZONE_CONFIG,
    optional(
        "--records", "Parquet table of the served records; by default the last reload's"
    ),
    OUTPUT,
)
def reload_zones(spark: SparkSession, args: Namespace) -> None:
    """Replace entire zones in the served DNS record table from their latest valid files."""
    versions = catalogs.open_zone_versions(spark, args.output)
    records_df = spark.read.parquet(args.records) if args.records else versions.latest()
    outcomes_df = catalogs.reload_zones(
        _read_files(spark, args, lab_files.ZONE), records_df, args.output
    )
    outcomes_df.groupBy("outcome").count().show()


@COMMANDS.add(
    _FILES,
    _ZONE_CONFIG,
    required("--records", "Parquet table of the served records"),
    required("--requests", "Parquet table of logged DNS requests"),
    OUTPUT,
)
def preview_zones(spark: SparkSession, args: Namespace) -> None:
    """Show which logged DNS queries would resolve differently if the zone files were deployed."""
    tables = map(spark.read.parquet, (args.requests, args.records))
    impact_df = catalogs.write_zone_change_impact(
        *tables, _read_files(spark, args, lab_files.ZONE), args.output
    )
    impact_df.groupBy("effect").sum("requests").show()


@COMMANDS.add(
    _FILES,
    optional("--tasks", "Parquet table of the catalog; by default the last one"),
    OUTPUT,
)
def register_tasks(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest valid JSON descriptor of each task into the catalog."""
    catalog = catalogs.task_catalog(spark, args.output)
    tasks_df = spark.read.parquet(args.tasks) if args.tasks else catalog.latest()
    catalogs.register_descriptors(
        _read_files(spark, args, lab_files.DESCRIPTOR), tasks_df, args.output
    )


def _read_files(spark: SparkSession, args: Namespace, kind: str) -> DataFrame:
    if args.files.rstrip("/").endswith(".parquet"):
        return read_with_schema(spark, args.files, "lab_files")
    if kind != lab_files.ZONE:
        return lab_files.read_folder(spark, args.files, kind)
    if not args.zone_config:
        raise InputError("a folder of zone files needs --zone-config")
    origins = zone_files.read_zone_origins(spark, args.zone_config)
    return zone_files.read_zone_folder(spark, args.files, origins)


def _save_or_show(df: DataFrame, output_dir: str | None, table_name: str) -> None:
    if output_dir:
        overwrite_table(df, f"{output_dir}/{table_name}")
    else:
        df.show(truncate=False)
