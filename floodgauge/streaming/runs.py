"""Track the current label of every run from the stream of scheduler events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.runs import (
    START,
    filter_start_and_kill_events,
    to_instance_deltas,
    pair_starts_with_kills,
    compute_running_totals,
)
from floodgauge.schemas import EVENT_ORDER, TASK_EVENTS
from floodgauge.sinks.partitioned import NUM_KEY_BUCKETS, PartitionedTable, by_key_hash
from floodgauge.streaming.job import SteppedJob
from floodgauge.workspace import cached

RUN_STATE_SCHEMA = """
    run_id string, last_ts timestamp, running_tasks bigint, num_users bigint,
    active_attacks bigint, peak_users bigint, attacks_started bigint"""
RUNNING_TASK_SCHEMA = "run_id string, task string, instances bigint"


@dataclass
class RunStateStream(SteppedJob):
    """Maintains user and attack counts per run. Micro-batches must arrive in event-time order.

    The state holds the number of running instances of each task. These are added to a run's next
    step as start events with a null timestamp, so they sort before all of its kill events. Each
    step reads and rewrites only the table ``buckets`` that contain one of its runs.
    """

    tasks: DataFrame
    buckets: int = NUM_KEY_BUCKETS

    feed_schemas = (TASK_EVENTS,)
    fixed_settings = ("buckets",)

    @property
    def table(self) -> PartitionedTable:
        return self._by_run("runs", RUN_STATE_SCHEMA, ["run_id"])

    @property
    def running(self) -> PartitionedTable:
        return self._by_run("running", RUNNING_TASK_SCHEMA, ["run_id", "task"])

    def select(self, task_events: DataFrame) -> DataFrame:
        return filter_start_and_kill_events(task_events).select(
            "run_id", *EVENT_ORDER, "op", "task"
        )

    def take(self, events: DataFrame, step: int) -> None:
        running = (
            self.running.around(events)
            .where("instances > 0")
            .join(events, "run_id", "semi")
        )
        event_log = events.withColumn("instances", F.lit(1)).unionByName(
            running.withColumn("op", F.lit(START)), allowMissingColumns=True
        )
        with cached(pair_starts_with_kills(event_log)) as paired:
            count_cols = (
                "running_tasks",
                "num_users",
                "active_attacks",
                "attacks_started",
            )
            sum_aggs = [F.sum(name).alias(name) for name in count_cols]
            max_aggs = [F.max(name).alias(name) for name in ("last_ts", "peak_users")]
            self.table.accumulate(
                self._effects(events, paired), step, [*sum_aggs, *max_aggs]
            )
            num_running = F.sum(
                F.when(F.col("end").isNull(), F.col("instances")).otherwise(0)
            )
            self.running.upsert(
                paired.groupBy("run_id", "task").agg(num_running.alias("instances")),
                step,
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _by_run(self, name: str, schema: str, keys: list[str]) -> PartitionedTable:
        path = f"{self.output}/{name}"
        return PartitionedTable(
            self.spark, path, schema, keys, by_key_hash(["run_id"], self.buckets)
        )

    def _effects(self, events: DataFrame, paired: DataFrame) -> DataFrame:
        """Return each event's count deltas, with the run's resulting user count as ``peak_users``."""
        deltas = (
            to_instance_deltas(paired)
            .join(self.tasks.select("task", "users", "attack_node"), "task", "left")
            .unionByName(
                events.select("run_id", *EVENT_ORDER), allowMissingColumns=True
            )
        )
        instances = F.col("instances")
        attacks = F.when(F.col("attack_node").isNotNull(), instances)
        totals = compute_running_totals(
            deltas,
            ["run_id"],
            tasks=instances,
            users=instances * F.col("users"),
            attacks=attacks,
        )
        return totals.rows.where(F.col("ts").isNotNull()).select(
            "run_id",
            F.col("ts").alias("last_ts"),
            F.col("tasks_change").alias("running_tasks"),
            F.col("users_change").alias("num_users"),
            F.col("attacks_change").alias("active_attacks"),
            F.col("users").alias("peak_users"),
            F.greatest("attacks_change", F.lit(0)).alias("attacks_started"),
        )
