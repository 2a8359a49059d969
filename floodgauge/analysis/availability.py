"""Server and cluster availability from health probes. A probe without a response counts as down."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import seconds_between
from floodgauge.functions.responses import request_counts
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.asof import asof_join
from floodgauge.operators.selection import drop_nulls
from floodgauge.operators.stretches import intervals
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER
from floodgauge.workspace import materialize

SERVER = ("server_name",)


def get_probe_states(probes: DataFrame) -> DataFrame:
    """Return the ``is_up`` state of each probe with a non-null server name."""
    is_up = null_as_false(F.col("responded")).alias("is_up")
    return drop_nulls(probes, *SERVER).select(*SERVER, *EVENT_ORDER, is_up)


def get_state_changes(states: DataFrame) -> Timeline:
    """Return each server's first probe and state changes, with the previous state in ``was_up``."""
    with_previous = (
        Timeline.of(states, SERVER).distinct().latest_before(was_up=F.col("is_up"))
    )
    return with_previous.where(~F.col("is_up").eqNullSafe(F.col("was_up")))


def server_availability(probes: DataFrame) -> DataFrame:
    """Return the up and down intervals of each server; the last interval is open-ended."""
    timeline = Timeline.of(get_probe_states(probes), SERVER).distinct()
    return intervals(timeline, F.col("is_up")).select(
        *SERVER,
        "start_ts",
        "start_seq",
        "end_ts",
        F.col("state").alias("is_up"),
        F.col("length").alias("probes"),
    )


def find_cluster_outages(probes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the intervals since each cluster's first probe in which none of its servers was up."""
    servers = nodes.select(F.col("hostname").alias("server_name"), "cluster_name")
    changes = get_state_changes(get_probe_states(probes)).attach(servers).rows
    up_delta = F.col("is_up").cast("int") - null_as_false(F.col("was_up")).cast("int")
    deltas = materialize(
        drop_nulls(changes, "cluster_name")
        .groupBy("cluster_name", "ts")
        .agg(F.sum(up_delta).alias("gain"))
    )
    up_counts = Timeline.of(deltas, ["cluster_name"], ["ts"]).running_sum(
        servers_up=F.col("gain")
    )
    return (
        intervals(up_counts, F.col("servers_up") == 0)
        .where("state")
        .select("cluster_name", "start_ts", "end_ts")
        .withColumn("seconds", seconds_between("start_ts", "end_ts"))
    )


def count_requests_by_probe_state(requests: DataFrame, probes: DataFrame) -> DataFrame:
    """Count total and unanswered requests by server and probe state as of the request time."""
    server_requests = drop_nulls(requests, *SERVER).select(
        *SERVER, *EVENT_ORDER, "response_ms"
    )
    state = (
        F.when(F.col("is_up"), "up").when(~F.col("is_up"), "down").otherwise("unprobed")
    )
    joined = asof_join(server_requests, get_probe_states(probes), SERVER)
    return joined.rows.groupBy(*SERVER, state.alias("probe_state")).agg(
        *request_counts()
    )
