"""Streaming jobs that write the live controller's decisions, evidence and scheduler commands."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from floodgauge.analysis.commands import Targets, build_action_commands
from floodgauge.functions.votes import ACTIONS, COUNT_COLUMNS, NONE, null_as_false
from floodgauge.operators.selection import (
    SERVICE_INTERFACE,
    filter_tag_regex,
    filter_tags,
    service_samples,
    tagged_samples,
    drop_nulls,
)
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import (
    EVENT_ORDER,
    HOST,
    INBOUND,
    NETWORK_SAMPLES,
    OUTBOUND,
    SERIES,
    InputError,
    column_names,
    require_columns,
)
from floodgauge.sinks.partitioned import PartitionedTable, by_hour
from floodgauge.sinks.versioned import STEP_COLUMN, StepLog
from floodgauge.sources.lab_files import decode_path
from floodgauge.sources.series import NETWORK, get_series_schema
from floodgauge.streaming.job import SteppedJob
from floodgauge.streaming.live_controller import LiveController
from floodgauge.streaming.steps import ARRIVAL

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_SERIES_ACTION_SCHEMA = (
    "hostname string, interface_name string, ts timestamp, seq bigint, action string"
)

HOST_ACTION_SCHEMA = "hostname string, ts timestamp, seq bigint, action string"
DECISION_SCHEMA = f"{_SERIES_ACTION_SCHEMA}, scaled_after boolean"
EVIDENCE_SCHEMA = f"""
    {_SERIES_ACTION_SCHEMA}, scaled_before boolean, {_COUNTS_SCHEMA}, recency int, sample_ts timestamp,
    sample_seq bigint, {INBOUND} bigint, {OUTBOUND} bigint"""
COMMAND_SCHEMA = f"""
    {HOST_ACTION_SCHEMA}, method string, task string, dockerimage string, mem string, nodename string,
    descriptor string"""


@dataclass
class DecisionStream(SteppedJob):
    """Appends a decision for every sample of every series, processing samples in arrival order."""

    policy: Policy = DEFAULT_POLICY

    feed_schemas = (NETWORK_SAMPLES,)
    order = ARRIVAL

    @property
    def table(self) -> StepLog:
        return StepLog(self.spark, f"{self.output}/decisions", DECISION_SCHEMA)

    def select(self, network: DataFrame) -> DataFrame:
        return tagged_samples(network)

    def take(self, samples: DataFrame, step: int) -> None:
        with LiveController(self, SERIES, self.policy).advance(
            samples, step
        ) as decisions:
            self.table.write(decisions.select(column_names(DECISION_SCHEMA)), step)

    def result(self) -> DataFrame:
        return self.table.read().drop(STEP_COLUMN)


@dataclass
class EvidenceStream(DecisionStream):
    """Appends the exact samples the controller evaluated for each action, with the vote counts.

    If ``show_rows`` is set, also prints that many evidence rows per step.
    """

    show_rows: int = 0

    @property
    def table(self) -> StepLog:
        return StepLog(self.spark, f"{self.output}/evidence", EVIDENCE_SCHEMA)

    def take(self, samples: DataFrame, step: int) -> None:
        window_sample = F.col("seen")
        sample_exprs = {
            "recency": F.col("place") + 1,
            **{f"sample_{name}": window_sample[name] for name in EVENT_ORDER},
            **{name: window_sample[name] for name in (INBOUND, OUTBOUND)},
        }
        with LiveController(self, SERIES, self.policy).advance(
            samples, step
        ) as decisions:
            windows = decisions.select(
                "*", "grounds.*", F.posexplode("grounds.window").alias("place", "seen")
            )
            self.table.write(
                windows.withColumns(sample_exprs).select(column_names(EVIDENCE_SCHEMA)),
                step,
            )
        if self.show_rows:
            evidence = self.table.read([step]).drop(STEP_COLUMN)
            evidence.orderBy(*EVENT_ORDER, "recency").show(
                self.show_rows, truncate=False
            )


@dataclass
class MetricController(SteppedJob):
    """Runs the controller on any metric of a named series, and appends each action with its counts.

    ``keys`` are the tags that identify a scaling target. Rows are filtered to those whose tags equal
    ``tags`` and match the regular expressions in ``patterns``. ``policy`` defines the metric, the
    window and the thresholds.
    """

    series: str = NETWORK
    keys: Sequence[str] = SERIES
    tags: Mapping[str, str] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)
    policy: Policy = DEFAULT_POLICY

    fixed_settings = ("series", "keys")

    def __post_init__(self) -> None:
        if not self.keys:
            raise InputError("at least one key tag is needed")
        schema = StructType.fromDDL(get_series_schema(self.series))
        for role, expected_type, names in (
            ("tag", StringType, [*self.keys, *self.tags, *self.patterns]),
            ("metric", NumericType, self._metrics),
        ):
            known = [
                f.name
                for f in schema
                if isinstance(f.dataType, expected_type) and f.name != "seq"
            ]
            if unknown := [name for name in names if name not in known]:
                raise InputError(
                    f"unknown {role} {unknown[0]!r}; {self.series} has {known}"
                )

    @property
    def feed_schemas(self) -> tuple[str]:
        return (get_series_schema(self.series),)

    @property
    def table(self) -> StepLog:
        keys_ddl = "".join(f"{key} string, " for key in self.keys)
        action_ddl = "ts timestamp, seq bigint, action string, metric_value bigint, samples bigint"
        return StepLog(
            self.spark,
            f"{self.output}/actions",
            f"{keys_ddl}{action_ddl}, {_COUNTS_SCHEMA}",
        )

    def select(self, feed: DataFrame) -> DataFrame:
        for tag, pattern in self.patterns.items():
            feed = filter_tag_regex(feed, tag, pattern)
        return drop_nulls(filter_tags(feed, **self.tags), *self.keys)

    def take(self, samples: DataFrame, step: int) -> None:
        with LiveController(self, self.keys, self.policy).advance(
            samples, step
        ) as decisions:
            actions = decisions.where(F.col("action") != NONE).select(
                "*", "grounds.*", F.col(self.policy.metric).alias("metric_value")
            )
            self.table.write(actions.select(column_names(self.table.schema)), step)

    def result(self) -> DataFrame:
        return self.table.read().drop(STEP_COLUMN)

    @property
    def _metrics(self) -> list[str]:
        has_ratio = self.policy.ratio_inout is not None
        return [self.policy.metric, *([self.policy.ratio_to] if has_ratio else [])]


@dataclass
class Autoscaler(SteppedJob):
    """Monitors one interface per host and appends each scheduler command exactly once.

    It does not call the scheduler: an orchestrator consumes the table in ``<output>/commands``.
    """

    targets: Targets
    policy: Policy = DEFAULT_POLICY
    interface: str = SERVICE_INTERFACE

    feed_schemas = (NETWORK_SAMPLES,)
    fixed_settings = ("interface",)

    @property
    def table(self) -> StepLog:
        return StepLog(self.spark, f"{self.output}/commands", COMMAND_SCHEMA)

    def select(self, network: DataFrame) -> DataFrame:
        return service_samples(network, self.interface)

    def take(self, samples: DataFrame, step: int) -> None:
        with LiveController(self, HOST, self.policy).advance(
            samples, step
        ) as decisions:
            self.table.write(build_action_commands(decisions, self.targets), step)

    def result(self) -> DataFrame:
        return self.table.read().drop(STEP_COLUMN)


@dataclass
class CommandSink(SteppedJob):
    """Converts any detector's decisions to scheduler commands, one per host, timestamp and ``seq``.

    A file missing any of the four required columns fails the job. Individual rows with a null or an
    unknown action are written to ``<output>/quarantine`` instead.
    """

    targets: Targets

    feed_schemas = (HOST_ACTION_SCHEMA,)

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/commands"
        keys = [*HOST, *EVENT_ORDER]
        return PartitionedTable(self.spark, path, COMMAND_SCHEMA, keys, by_hour("ts"))

    def select(self, decisions: DataFrame) -> DataFrame:
        return decisions.withColumn("file", decode_path(F.col("_metadata.file_path")))

    def take(self, decisions: DataFrame, step: int) -> None:
        is_valid = null_as_false(F.col("action").isin(*ACTIONS))
        for name in self.table.keys:
            is_valid &= F.col(name).isNotNull()
        if not (invalid_rows := decisions.where(~is_valid)).isEmpty():
            for (file,) in invalid_rows.select("file").distinct().toLocalIterator():
                require_columns(self.spark.read.parquet(file), HOST_ACTION_SCHEMA, file)
            StepLog(self.spark, f"{self.output}/quarantine", invalid_rows.schema).write(
                invalid_rows, step
            )
        self.table.append_missing(
            build_action_commands(decisions.where(is_valid), self.targets)
        )

    def result(self) -> DataFrame:
        return self.table.read()
