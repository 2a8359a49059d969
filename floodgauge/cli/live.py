"""Subcommands that run streaming jobs on directories of Parquet files until stopped."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from floodgauge.analysis.commands import ATTACK_TASK_PREFIX, Targets
from floodgauge.cli.options import (
    LABELS,
    POLICY_OPTIONS,
    TASKS,
    CommandRegistry,
    Option,
    descriptor_file,
    finite_number,
    optional,
    policy_from_args,
    positive_number,
    required,
    window_length,
)
from floodgauge.operators.selection import SERVICE_INTERFACE
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.sources.series import FEED_BY_SERIES, NETWORK
from floodgauge.sources.tables import read_with_schema
from floodgauge.streaming import controller, metrics, runs, scoring, service
from floodgauge.streaming.job import DEFAULT_INTERVAL, StreamJob

COMMANDS = CommandRegistry()


def _feed_options(text: str, count: int = 1) -> tuple[Option, ...]:
    return (
        required("--input", text, nargs=count),
        required("--output", "folder for the results, the state and the checkpoint"),
        optional(
            "--interval",
            "seconds between batches",
            DEFAULT_INTERVAL,
            type=positive_number,
        ),
        optional(
            "--once", "process the files that are there, then stop", action="store_true"
        ),
        optional(
            "--max-batch-bytes",
            "work off a backlog in steps of about this size",
            type=int,
        ),
    )


def _parse_tag_value(text: str) -> tuple[str, str]:
    tag, value = text.split("=", 1)
    return tag, value


_SAMPLE_FEED = _feed_options("folder in which network samples arrive")
_REQUEST_FEED = _feed_options("folder in which DNS requests arrive")
_SERIES = optional(
    "--series", "what the feed holds", NETWORK, choices=list(FEED_BY_SERIES)
)
_TARGETS = (
    required(
        "--descriptor",
        "JSON file that describes the replica's task",
        type=descriptor_file,
    ),
    optional(
        "--attack-prefix",
        "name prefix of the tasks to end on attack",
        ATTACK_TASK_PREFIX,
    ),
)


@COMMANDS.add(
    *_SAMPLE_FEED,
    *_TARGETS,
    optional("--interface", "the interface to watch on each host", SERVICE_INTERFACE),
    *POLICY_OPTIONS,
)
def autoscale(spark: SparkSession, args: Namespace) -> None:
    """Detect attacks, make scaling decisions, and append each scheduler command to a table once."""
    targets = Targets(args.descriptor, args.attack_prefix)
    job = controller.Autoscaler(
        spark, args.output, targets, policy_from_args(args), args.interface
    )
    _run_streaming_job(job, args)


@COMMANDS.add(
    *_feed_options("folder in which the rows of the series arrive"),
    _SERIES,
    required("--keys", "tags that tell one scaled thing from another", nargs="+"),
    optional("--tags", "TAG=VALUE filters", nargs="+", type=_parse_tag_value),
    optional("--match", "TAG=REGEX filters", nargs="+", type=_parse_tag_value),
    required("--metric", "field to scale on"),
    required("--low_in", "level below which a replica is released", type=int),
    required("--high_in", "level above which a replica is started", type=int),
    optional(
        "--baseline", "level below which a series is idle; by default none", type=int
    ),
    optional(
        "--ratio_inout", "ratio above which high load is an attack", type=finite_number
    ),
    optional("--ratio-to", "field that the ratio divides by", DEFAULT_POLICY.ratio_to),
    optional(
        "--tolerate", "stray samples in a window", DEFAULT_POLICY.tolerate, type=int
    ),
    optional(
        "--window", "samples in a window", DEFAULT_POLICY.window, type=window_length
    ),
)
def control(spark: SparkSession, args: Namespace) -> None:
    """Run the controller on any metric and append each action with its supporting counts."""
    policy = replace(policy_from_args(args), metric=args.metric, ratio_to=args.ratio_to)
    selection = args.series, args.keys, dict(args.tags or ()), dict(args.match or ())
    _run_streaming_job(
        controller.MetricController(spark, args.output, *selection, policy), args
    )


@COMMANDS.add(*_feed_options("folder in which decisions arrive"), *_TARGETS)
def deliver_commands(spark: SparkSession, args: Namespace) -> None:
    """Convert another detector's decisions into scheduler commands."""
    targets = Targets(args.descriptor, args.attack_prefix)
    _run_streaming_job(controller.CommandSink(spark, args.output, targets), args)


@COMMANDS.add(*_SAMPLE_FEED, *POLICY_OPTIONS)
def watch_decisions(spark: SparkSession, args: Namespace) -> None:
    """Append the controller's decision for each sample, excluding late arrivals."""
    _run_streaming_job(
        controller.DecisionStream(spark, args.output, policy_from_args(args)), args
    )


@COMMANDS.add(
    *_SAMPLE_FEED,
    optional("--show", "rows of each batch's evidence to print", 0, type=int),
    *POLICY_OPTIONS,
)
def watch_evidence(spark: SparkSession, args: Namespace) -> None:
    """Record each controller action with its input samples and their votes."""
    _run_streaming_job(
        controller.EvidenceStream(
            spark, args.output, policy_from_args(args), args.show
        ),
        args,
    )


@COMMANDS.add(*_SAMPLE_FEED, LABELS, *POLICY_OPTIONS)
def watch_detector(spark: SparkSession, args: Namespace) -> None:
    """Compute hourly scores for the rule-based detector against stored labels."""
    labels_df = read_with_schema(spark, args.labels, "label_log")
    _run_streaming_job(
        scoring.DetectorScoreStream(
            spark, args.output, labels_df, policy_from_args(args)
        ),
        args,
    )


@COMMANDS.add(
    *_SAMPLE_FEED, required("--model", "folder of a model saved by train-scorer")
)
def watch_attacks(spark: SparkSession, args: Namespace) -> None:
    """Score every service sample with a trained attack model."""
    _run_streaming_job(scoring.AttackScoreStream(spark, args.output, args.model), args)


@COMMANDS.add(
    *_feed_options("folder in which the rows of the series arrive"),
    _SERIES,
    optional(
        "--tags", "TAG=VALUE filters; by default eth1", nargs="*", type=_parse_tag_value
    ),
    optional("--fields", "fields to keep; by default both byte rates", nargs="+"),
)
def watch_metrics(spark: SparkSession, args: Namespace) -> None:
    """Filter samples by tag and append the selected fields."""
    options = {
        "tags": None if args.tags is None else dict(args.tags),
        "fields": args.fields,
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    _run_streaming_job(
        metrics.MetricStream(spark, args.output, series=args.series, **overrides), args
    )


@COMMANDS.add(*_SAMPLE_FEED)
def watch_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest five samples for each series."""
    _run_streaming_job(metrics.LatestSamplesStream(spark, args.output), args)


@COMMANDS.add(*_SAMPLE_FEED)
def watch_traffic(spark: SparkSession, args: Namespace) -> None:
    """Aggregate service traffic by host and minute."""
    _run_streaming_job(metrics.TrafficRollupStream(spark, args.output), args)


@COMMANDS.add(
    *_feed_options(
        "folders in which container stats and network samples arrive", count=2
    )
)
def watch_pairs(spark: SparkSession, args: Namespace) -> None:
    """Join each DNS container reading to its host's recent network samples."""
    _run_streaming_job(metrics.MetricPairStream(spark, args.output), args)


@COMMANDS.add(*_feed_options("folder in which task events arrive"), TASKS)
def watch_runs(spark: SparkSession, args: Namespace) -> None:
    """Track the current users and attacks for each run."""
    _run_streaming_job(
        runs.RunStateStream(
            spark, args.output, read_with_schema(spark, args.tasks, "tasks")
        ),
        args,
    )


@COMMANDS.add(*_REQUEST_FEED)
def watch_load(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each server's load and response times over sliding windows."""
    _run_streaming_job(service.ServerLoadStream(spark, args.output), args)


@COMMANDS.add(*_REQUEST_FEED)
def watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize DNS requests by client."""
    _run_streaming_job(service.ClientSessionStream(spark, args.output), args)


@COMMANDS.add(*_feed_options("folder in which health probes arrive"))
def watch_servers(spark: SparkSession, args: Namespace) -> None:
    """Log server up/down status changes."""
    _run_streaming_job(service.ServerStatusStream(spark, args.output), args)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    batch_options = {"max_batch_bytes": args.max_batch_bytes}
    if args.once:
        job.catch_up(*args.input, **batch_options)
    else:
        job.start(
            *args.input, interval=args.interval, **batch_options
        ).awaitTermination()
