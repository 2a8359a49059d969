"""Exact statistics from the DNS request log: query mix, server load, client activity, latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.analysis.labels import get_labelled_rows
from floodgauge.functions.clock import MINUTE, floor_time, micros_between, shift_time
from floodgauge.functions.names import canonical_name
from floodgauge.functions.responses import answer_ms
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.ranking import exact_percentiles, histogram
from floodgauge.operators.selection import drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER, REPLICA_NODE


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests, selecting only ``ts``, ``seq`` and ``columns`` before the shuffle."""
    return requests.select(*EVENT_ORDER, *columns).distinct()


def query_mix(requests: DataFrame) -> DataFrame:
    """Compute the request count, distinct name count and share of requests per record type."""
    per_type = (
        deduplicate_requests(requests, "qtype", "qname")
        .groupBy(F.upper("qtype").alias("qtype"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(canonical_name("qname")).alias("distinct_names"),
        )
    )
    total = per_type.agg(F.sum("requests")).scalar()
    return per_type.withColumn("share", F.col("requests") / total)


def get_top_names(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most requested names per server, with their share of its load."""
    per_name = (
        deduplicate_requests(
            drop_nulls(requests, "server_name", "qname"), "server_name", "qname"
        )
        .groupBy("server_name", canonical_name("qname").alias("qname"))
        .agg(F.count("*").alias("requests"))
    )
    per_server = per_name.groupBy("server_name").agg(F.sum("requests").alias("total"))
    # Spark applies the top-N limit per partition before the shuffle, so busy servers cause no skew.
    rank_window = Window.partitionBy("server_name").orderBy(F.desc("requests"), "qname")
    return (
        per_name.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(per_server, "server_name")
        .withColumn("share", F.col("requests") / F.col("total"))
        .select("server_name", "place", "qname", "requests", "share")
    )


def compute_server_load(requests: DataFrame) -> DataFrame:
    """Compute the request count, share of fleet load and response times per server and minute."""
    per_server = (
        deduplicate_requests(
            drop_nulls(requests, "server_name"), "server_name", "response_ms"
        )
        .groupBy("server_name", floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count(answer_ms()).alias("answered"),
            F.avg(answer_ms()).alias("mean_ms"),
            F.max(answer_ms()).alias("max_ms"),
        )
    )
    per_minute = per_server.groupBy("minute_start").agg(
        F.sum("requests").alias("total")
    )
    return (
        skew_aware_join(per_server, per_minute, "minute_start")
        .withColumn("share", F.col("requests") / F.col("total"))
        .select(
            "server_name",
            "minute_start",
            "requests",
            "share",
            "answered",
            "mean_ms",
            "max_ms",
        )
    )


def compute_replica_balance(
    requests: DataFrame, probes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the replica's request share and probe response status per cluster and minute."""
    minute = floor_time("ts", MINUTE).alias("minute_start")
    servers = nodes.select(
        F.col("hostname").alias("server_name"), "cluster_name", "node"
    )
    load = (
        deduplicate_requests(requests, "server_name")
        .groupBy("server_name", minute)
        .count()
    )
    responses = (
        probes.where("responded").select("server_name", minute, "responded").distinct()
    )
    is_replica = F.col("node") == REPLICA_NODE
    total = F.sum("count")
    replica_requests = F.coalesce(F.sum(F.when(is_replica, F.col("count"))), F.lit(0))
    return (
        load.unionByName(responses, allowMissingColumns=True)
        .join(servers, "server_name")
        .groupBy("cluster_name", "minute_start")
        .agg(
            total.alias("requests"),
            replica_requests.alias("replica_requests"),
            (replica_requests / total).alias("replica_share"),
            null_as_false(F.bool_or(is_replica & F.col("responded"))).alias(
                "replica_responded"
            ),
        )
        .where(F.col("requests").isNotNull())
    )


def compute_client_pacing(requests: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each client's inter-arrival times, in ms."""
    request_times = drop_nulls(requests, "client_id").select("client_id", *EVENT_ORDER)
    lagged = (
        Timeline.of(request_times, ["client_id"])
        .distinct()
        .latest_before(previous=F.col("ts"))
    )
    gap_ms = micros_between("previous", "ts") / 1000
    return lagged.rows.groupBy("client_id").agg(
        F.count("*").alias("requests"),
        F.avg(gap_ms).alias("mean_gap_ms"),
        F.stddev_samp(gap_ms).alias("stddev_gap_ms"),
    )


def compute_user_ramp(requests: DataFrame) -> DataFrame:
    """Count active clients per server and minute, with the change from the previous minute."""
    client_counts = (
        drop_nulls(requests, "client_id", "server_name")
        .groupBy("server_name", floor_time("ts", MINUTE).alias("minute_start"))
        .agg(F.count_distinct("client_id").alias("clients"))
    )
    # To compute the delta, add each count to its own minute and subtract it from the next.
    is_current_minute = F.col("delay") == 0
    clients = F.col("clients")
    return (
        client_counts.withColumn("delay", F.explode(F.lit([0, MINUTE])))
        .groupBy(
            "server_name",
            shift_time("minute_start", F.col("delay")).alias("minute_start"),
        )
        .agg(
            F.max(F.when(is_current_minute, clients)).alias("active_clients"),
            F.sum(F.when(is_current_minute, clients).otherwise(-clients)).alias(
                "client_change"
            ),
        )
        .where(F.col("active_clients").isNotNull())
    )


def compare_latency_under_attack(
    requests: DataFrame, labels: DataFrame, bucket_size: int = 100
) -> DataFrame:
    """Compute latency and unanswered request counts by user count bucket and attack state."""
    keys = ["user_band", "ddos"]
    latencies = drop_nulls(requests, "server_name").select(
        F.col("server_name").alias("hostname"), *EVENT_ORDER, answer_ms().alias("ms")
    )
    user_band = F.col("num_users") - F.pmod("num_users", F.lit(bucket_size))
    counts = histogram(
        get_labelled_rows(latencies, labels).withColumn("user_band", user_band),
        keys,
        "ms",
    )
    latency_ms = F.col("ms")
    occurrences = F.col("occurrences")
    num_answered = F.sum(F.when(latency_ms.isNotNull(), occurrences).otherwise(0))
    totals = counts.groupBy(keys).agg(
        F.sum(occurrences).alias("requests"),
        (F.sum(occurrences) - num_answered).alias("unanswered"),
        F.try_divide(F.sum(latency_ms * occurrences), num_answered).alias("mean_ms"),
    )
    percentiles = exact_percentiles(counts, keys, "ms", {"p50_ms": 50, "p95_ms": 95})
    return totals.join(percentiles, keys, "left")
