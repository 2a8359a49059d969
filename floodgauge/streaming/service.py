"""Streaming jobs for the DNS service: server load, server status and client sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floodgauge.analysis.availability import SERVER, get_probe_states
from floodgauge.functions.clock import HOUR, floor_time, seconds_between
from floodgauge.functions.responses import answer_ms, request_counts
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.selection import drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import DNS_REQUESTS, EVENT_ORDER, HEALTH_PROBES, column_names
from floodgauge.session import session_settings
from floodgauge.sinks.partitioned import PartitionedTable, by_hour
from floodgauge.sinks.tables import read_if_exists, overwrite_table
from floodgauge.sinks.versioned import STEP_COLUMN, StepLog
from floodgauge.streaming.job import SteppedJob, WatermarkedJob
from floodgauge.streaming.pending import read_operator_state
from floodgauge.streaming.watermark import WATERMARK_COLUMN, deduplicate_stream
from floodgauge.workspace import cached

RESPONSE_SCHEMA = "server_name string, ts timestamp, seq bigint, answer_ms double"
LOAD_WINDOW_SCHEMA = """
    server_name string, window_start timestamp, requests bigint, answered bigint, mean_ms double,
    max_ms double"""
STATUS_CHANGE_SCHEMA = """
    server_name string, ts timestamp, seq bigint, is_up boolean, previous_seconds double"""
SERVER_STATE_SCHEMA = (
    "server_name string, ts timestamp, seq bigint, is_up boolean, since timestamp"
)
SESSION_SCHEMA = """
    client_id bigint, first_ts timestamp, last_ts timestamp, requests bigint, unanswered bigint"""


@dataclass
class ServerLoadStream(SteppedJob):
    """Aggregates each server's load and response times over sliding windows, with no lateness limit.

    Requests are deduplicated into a log partitioned by hour, and each step recomputes the affected
    windows from that log. Out-of-order and duplicate requests may therefore arrive at any time.
    """

    length: str = "60 seconds"
    slide: str = "30 seconds"

    feed_schemas = (DNS_REQUESTS,)
    fixed_settings = ("length", "slide")

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/windows"
        keys = [*SERVER, "window_start"]
        return PartitionedTable(
            self.spark, path, LOAD_WINDOW_SCHEMA, keys, by_hour("window_start")
        )

    @property
    def log(self) -> PartitionedTable:
        path = f"{self.output}/requests"
        return PartitionedTable(
            self.spark, path, RESPONSE_SCHEMA, EVENT_ORDER, by_hour("ts")
        )

    def select(self, requests: DataFrame) -> DataFrame:
        valid_requests = drop_nulls(requests, *SERVER)
        return valid_requests.select(
            *SERVER, *EVENT_ORDER, answer_ms().alias("answer_ms")
        )

    def take(self, requests: DataFrame, step: int) -> None:
        self.log.append_missing(requests)
        window = F.window("ts", self.length, self.slide)
        join_keys = [*SERVER, "window"]
        first_hour = floor_time("window.start", HOUR)
        hours = F.sequence(first_hour, "window.end", F.expr("INTERVAL 1 HOUR"))
        with cached(requests.select(*SERVER, window).distinct()) as affected_windows:
            candidates = self.log.around(
                affected_windows.select(F.explode(hours).alias("ts"))
            )
            window_stats = (
                skew_aware_join(
                    candidates.select("*", window), affected_windows, join_keys, "semi"
                )
                .groupBy(*SERVER, F.col("window.start").alias("window_start"))
                .agg(
                    F.count("*").alias("requests"),
                    F.count("answer_ms").alias("answered"),
                    F.avg("answer_ms").alias("mean_ms"),
                    F.max("answer_ms").alias("max_ms"),
                )
            )
            self.table.upsert(window_stats, step)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class ServerStatusStream(SteppedJob):
    """Appends a row whenever a probe shows that a server came up or went down.

    Servers are initially down. A probe older than the server's latest one is only logged as late.
    """

    feed_schemas = (HEALTH_PROBES,)

    @property
    def table(self) -> StepLog:
        return StepLog(self.spark, f"{self.output}/changes", STATUS_CHANGE_SCHEMA)

    def select(self, probes: DataFrame) -> DataFrame:
        return get_probe_states(probes)

    def result(self) -> DataFrame:
        return self.table.read().drop(STEP_COLUMN)

    def take(self, probes: DataFrame, step: int) -> None:
        state_df = self.state.before(step, SERVER_STATE_SCHEMA).withColumn(
            "is_new", F.lit(False)
        )
        combined = probes.withColumn("is_new", F.lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
        probe = F.struct(*EVENT_ORDER, "is_up")
        is_on_time = F.col("is_new") & ~null_as_false(probe <= F.col("previous"))
        is_change = is_on_time & (
            F.col("is_up") != null_as_false(F.col("previous.is_up"))
        )
        timeline = (
            Timeline.of(combined, SERVER, ["is_new", *EVENT_ORDER])
            .distinct()
            .max_before(previous=probe)
            .with_columns(
                since=F.when(is_change, F.col("ts")).otherwise(F.col("since"))
            )
            .latest_before(earlier=F.col("since"))
        )
        with cached(timeline.rows) as history:
            prev_duration = seconds_between("earlier", "ts").alias("previous_seconds")
            changes = history.where(is_change).select(
                *SERVER, *EVENT_ORDER, "is_up", prev_duration
            )
            self.table.write(changes, step)
            self.report_late(
                history.where(probe < F.col("previous")).select(probes.columns), step
            )
            last_probe = F.max(probe.withField("since", F.coalesce("since", "earlier")))
            next_state = history.groupBy(*SERVER).agg(last_probe.alias("last"))
            self.state.save(next_state.select(*SERVER, "last.*"), step)


@dataclass
class ClientSessionStream(WatermarkedJob):
    """Sessionizes each client's requests, splitting on inactivity longer than ``gap``.

    A session is emitted and evicted from state once any request that could extend it would be
    late by more than ``lateness``.
    """

    gap: str = "10 seconds"
    lateness: str = "1 minute"

    feed_schemas = (DNS_REQUESTS,)

    def start(self, *feeds: str, **options) -> StreamingQuery:
        merge_before_shuffle = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        with session_settings(self.spark, {merge_before_shuffle: "true"}):
            return super().start(*feeds, **options)

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        sessions = (
            deduplicate_stream(drop_nulls(requests, "client_id"), self.lateness)
            .groupBy(F.session_window(WATERMARK_COLUMN, self.gap), "client_id")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                *request_counts(),
            )
        )
        sink = sessions.drop("session_window").writeStream.format("parquet")
        return sink.option("path", f"{self.output}/closed")

    def save_pending(self) -> None:
        """Write the sessions that are still open to ``<output>/open``."""
        state_df = read_operator_state(self, "sessionWindowStateStoreSaveExec")
        if state_df is not None:
            sessions = state_df.drop("session_window").toDF(
                *column_names(SESSION_SCHEMA)
            )
            overwrite_table(sessions, f"{self.output}/open")

    def result(self) -> DataFrame:
        """Return the closed sessions, plus the open sessions as of the job's last catch-up."""
        closed, pending = (
            read_if_exists(self.spark, f"{self.output}/{name}", SESSION_SCHEMA)
            for name in ("closed", "open")
        )
        return closed.unionByName(
            pending.join(closed, ["client_id", "first_ts"], "anti")
        )
