"""Reconstruct task intervals and labels for each run from the scheduler log.

A ``start`` adds one instance of a task. A ``kill`` ends every running instance in its run whose
name starts with the given prefix. Once each instance is paired with its kill, any run state is a
running sum of signed deltas, which avoids iterating over the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import seconds_between
from floodgauge.functions.text import parse_megabytes
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.selection import drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import DNS_NODE_TYPE, EVENT_ORDER, PRIMARY_NODE, REPLICA_NODE
from floodgauge.workspace import materialize

START, KILL = "start", "kill"


def filter_start_and_kill_events(task_events: DataFrame) -> DataFrame:
    """Keep start and kill events with a non-null task. The scheduler also logs other operations."""
    return task_events.where(F.col("op").isin(START, KILL) & F.col("task").isNotNull())


def event_faults(task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return events that are ignored or start a task not in the catalog, with a ``reason``."""
    reason = (
        F.when(~F.col("op").isin(START, KILL), "ignored_op")
        .when(F.col("task").isNull(), "no_task")
        .when((F.col("op") == START) & F.col("is_known").isNull(), "unknown_task")
    )
    joined = task_events.join(
        tasks.select("task", F.lit(True).alias("is_known")), "task", "left"
    )
    return drop_nulls(
        joined.select(*task_events.columns, reason.alias("reason")), "reason"
    )


def get_dns_hosts(nodes: DataFrame) -> DataFrame:
    """Return ``cluster_name``, ``hostname`` and ``node`` for each DNS host in the inventory."""
    dns_nodes = nodes.where(F.col("node_type") == DNS_NODE_TYPE)
    return dns_nodes.select("cluster_name", "hostname", "node")


def pair_starts_with_kills(task_events: DataFrame) -> DataFrame:
    """Return each start with ``end`` set to the ``(ts, seq)`` of its matching kill, or null.

    Each start is expanded to one row per kill prefix matching its task name. Each row looks up the
    next kill with that exact prefix, and the earliest is kept. This avoids joining every start to
    every kill.
    """
    events = filter_start_and_kill_events(task_events)
    starts = events.where(F.col("op") == START).drop("op")
    kills = events.where(F.col("op") == KILL).select(
        "run_id",
        F.col("task").alias("prefix"),
        *EVENT_ORDER,
        F.struct(*EVENT_ORDER).alias("kill"),
    )
    prefixes = (
        starts.select("task")
        .distinct()
        .select(
            "task", F.explode(F.sequence(F.lit(0), F.length("task"))).alias("length")
        )
        .select("task", F.left("task", "length").alias("prefix"))
        .join(kills.select("prefix").distinct(), "prefix", "semi")
    )
    prefix_events = skew_aware_join(starts, prefixes, "task", "left").unionByName(
        kills, allowMissingColumns=True
    )
    return (
        Timeline.of(materialize(prefix_events), ["run_id", "prefix"])
        .upcoming(end=F.col("kill"))
        .rows.where(F.col("kill").isNull())
        .groupBy(starts.columns)
        .agg(F.min("end").alias("end"))
    )


def get_task_intervals(task_events: DataFrame) -> DataFrame:
    """Return the start and end of every task instance; the end is null if it was never killed."""
    return pair_starts_with_kills(task_events).select(
        "run_id",
        "task",
        F.col("seq").alias("start_seq"),
        F.col("ts").alias("start_ts"),
        F.col("end.seq").alias("end_seq"),
        F.col("end.ts").alias("end_ts"),
        seconds_between("ts", "end.ts").alias("seconds"),
    )


def to_instance_deltas(instances: DataFrame) -> DataFrame:
    """Split paired starts into a row with ``sign`` 1 at the start and one with -1 at the kill."""
    endpoints = F.array(
        F.struct("ts", "seq", F.lit(1).alias("sign")),
        F.struct("end.ts", "end.seq", F.lit(-1).alias("sign")),
    )
    passthrough_columns = [
        name for name in instances.columns if name not in (*EVENT_ORDER, "end")
    ]
    deltas = instances.select(*passthrough_columns, F.inline(endpoints))
    return deltas.where((F.col("sign") == 1) | F.col("seq").isNotNull())


def compute_running_totals(
    deltas: DataFrame, keys: Sequence[str], *event_columns: str, **metrics: Column
) -> Timeline:
    """Sum each per-instance metric over the instances running after each event, per key.

    The event's own contribution is ``<name>_change``. Null metrics count as zero. Event-level
    columns listed in ``event_columns`` are passed through to the output.
    """
    delta_aggs = [
        F.coalesce(F.sum(F.col("sign") * metric), F.lit(0)).alias(f"{name}_change")
        for name, metric in metrics.items()
    ]
    event_aggs = [F.max(name).alias(name) for name in event_columns]
    per_event = materialize(
        deltas.groupBy(*keys, *EVENT_ORDER).agg(*delta_aggs, *event_aggs)
    )
    return Timeline.of(per_event, keys).running_sum(
        **{n: F.col(f"{n}_change") for n in metrics}
    )


def count_running_users(task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the user count after each start or kill, and the change caused by that event."""
    return _count_running_users(task_events, _get_catalogued_deltas(task_events, tasks))


def compute_attack_flags(task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return a node's active attack count and ``ddos`` flag after each attack start or end."""
    attacks = drop_nulls(_get_catalogued_deltas(task_events, tasks), "attack_node")
    totals = compute_running_totals(
        attacks, ["run_id", "attack_node"], active_attacks=F.lit(1)
    )
    return totals.rows.select(
        "run_id",
        "seq",
        "ts",
        F.col("attack_node").alias("node"),
        "active_attacks",
        _attack_flag("active_attacks").alias("ddos"),
    )


def compute_node_memory_peaks(
    task_events: DataFrame, tasks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compare each run's peak reserved memory per node type with the cluster's capacity."""
    keys = ["run_id", "cluster_name", "node_type"]
    node_types = nodes.groupBy("cluster_name", F.col("node").alias("nodename")).agg(
        F.min("node_type").alias("node_type")
    )
    deltas = _get_catalogued_deltas(task_events, tasks)
    reservations = (
        skew_aware_join(deltas, node_types, ["cluster_name", "nodename"], "left")
        .withColumn("node_type", F.coalesce("node_type", "nodetype"))
        .withColumn("mb", parse_megabytes(F.col("mem")))
    )
    reserved = compute_running_totals(
        drop_nulls(reservations, "node_type", "mb"), keys, mb=F.col("mb")
    )
    capacity = nodes.groupBy("cluster_name", "node_type").agg(
        F.sum("mem_mb").alias("capacity_mb")
    )
    peaks = reserved.rows.groupBy(keys).agg(F.max("mb").alias("peak_mb"))
    return (
        skew_aware_join(peaks, capacity, ["cluster_name", "node_type"], "left")
        .select(*keys, "peak_mb", "capacity_mb")
        .withColumn("overbooked", F.col("peak_mb") > F.col("capacity_mb"))
    )


def build_label_lines(task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build each run's label file: an ``epoch,users,flag[,flag]`` line per load or attack change.

    The replica flag is included only for runs that attack the replica at least once.
    """
    node, sign = F.col("attack_node"), F.col("sign")
    totals = compute_running_totals(
        _get_catalogued_deltas(task_events, tasks),
        ["run_id"],
        users=F.col("users"),
        on_primary=(node == PRIMARY_NODE).cast("int"),
        on_replica=(node == REPLICA_NODE).cast("int"),
        notable=F.when((F.col("users") > 0) | node.isNotNull(), sign),
    )
    replica_attack_runs = (
        totals.rows.where(F.col("on_replica_change") > 0)
        .select("run_id", F.lit(True).alias("has_replica_flag"))
        .distinct()
    )
    replica_flag = F.when(F.col("has_replica_flag"), _attack_flag("on_replica"))
    line = F.concat_ws(
        ",", F.unix_seconds("ts"), "users", _attack_flag("on_primary"), replica_flag
    )
    return (
        totals.where(F.col("notable_change") > 0)
        .running_sum(line_no=F.lit(1))
        .attach(replica_attack_runs)
        .rows.select("run_id", F.col("line_no").cast("int"), line.alias("line"))
    )


def derive_labels(
    task_events: DataFrame, tasks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Derive labels for runs with no label log: one row per event and DNS host in its cluster."""
    deltas = materialize(
        _get_catalogued_deltas(task_events, tasks).select(
            "run_id", *EVENT_ORDER, "sign", "users", F.col("attack_node").alias("node")
        )
    )
    user_counts = _count_running_users(task_events, deltas, "cluster_name")
    per_host = user_counts.join(get_dns_hosts(nodes), "cluster_name")
    # Attack deltas have a null hostname, so they sort before the label rows of the same event.
    combined = per_host.unionByName(
        drop_nulls(deltas, "node"), allowMissingColumns=True
    )
    aggregated = combined.groupBy(
        "run_id", "node", *EVENT_ORDER, "hostname", "num_users"
    ).agg(F.sum("sign").alias("attack_change"))
    timeline = Timeline.of(
        materialize(aggregated), ["run_id", "node"], [*EVENT_ORDER, "hostname"]
    )
    labels = drop_nulls(
        timeline.running_sum(attacks=F.col("attack_change")).rows, "hostname"
    )
    return labels.select(
        "seq",
        "ts",
        "run_id",
        "hostname",
        "num_users",
        _attack_flag("attacks").alias("ddos"),
    )


def _get_catalogued_deltas(task_events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the start and end deltas of known tasks' instances, with their catalog columns."""
    return to_instance_deltas(pair_starts_with_kills(task_events)).join(tasks, "task")


def _count_running_users(
    task_events: DataFrame, deltas: DataFrame, *event_columns: str
) -> DataFrame:
    events = filter_start_and_kill_events(task_events).select(
        "run_id", *EVENT_ORDER, *event_columns
    )
    with_noop_events = deltas.unionByName(events, allowMissingColumns=True)
    totals = compute_running_totals(
        with_noop_events, ["run_id"], *event_columns, num_users=F.col("users")
    )
    return totals.rows.select(
        "run_id",
        "seq",
        "ts",
        F.col("num_users_change").alias("user_change"),
        "num_users",
        *event_columns,
    )


def _attack_flag(count_column: str) -> Column:
    return null_as_false(F.col(count_column) > 0).cast("int")
