"""Request log statistics computed with bounded memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.requests import deduplicate_requests
from floodgauge.functions.clock import DAY, HOUR, floor_time, utc_date
from floodgauge.functions.names import canonical_name
from floodgauge.functions.responses import answer_ms
from floodgauge.operators.selection import drop_nulls

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
COUNTERS_PER_HEAVY_NAME = 128


def estimate_response_time_percentiles(
    requests: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p95 and p99 response times per server, per day and overall.

    Each estimate is an observed response time with a rank error of at most ``1 / accuracy``.
    """
    answered = drop_nulls(requests, "server_name").where(answer_ms().isNotNull())
    quantiles = F.percentile_approx("response_ms", [0.5, 0.95, 0.99], accuracy)
    grain = (
        F.when(F.col("server_name").isNotNull(), "server")
        .when(F.col("request_date").isNotNull(), "day")
        .otherwise("total")
    )
    return (
        deduplicate_requests(answered, "server_name", "response_ms")
        .withColumn("request_date", utc_date("ts"))
        .groupingSets(
            [["server_name"], ["request_date"], []], "server_name", "request_date"
        )
        .agg(
            F.count("*").alias("answered"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
        )
        .select(grain.alias("grain"), "*")
    )


def build_hourly_summaries(requests: DataFrame) -> DataFrame:
    """Return the request count and HyperLogLog sketches of clients and names for each hour."""
    return (
        deduplicate_requests(requests, "client_id", "qname")
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
            F.hll_sketch_agg(canonical_name("qname"), SKETCH_BITS).alias("names"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct clients and names by hour, by day and in total."""

    def period_struct(grain: str, start: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    periods = F.array(
        period_struct("hour", F.col("hour_start")),
        period_struct("day", floor_time("hour_start", DAY)),
        period_struct("total", F.lit(None).cast("timestamp")),
    )
    return (
        summaries.select("*", F.inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("distinct_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("distinct_names"),
        )
    )


def find_heavy_hitter_names(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the exact set of names with more than ``min_share`` of all requests, with counts.

    The first pass counts requests in a fixed number of hash buckets. A heavy hitter can only be in
    a bucket above the threshold, and there are fewer than ``1 / min_share`` such buckets. The
    second pass counts only the names in those buckets, pruning over 99% of the infrequent names.
    """
    canonical = drop_nulls(requests, "qname").withColumn(
        "qname", canonical_name("qname")
    )
    bucket = F.pmod(
        F.xxhash64("qname"), F.lit(round(COUNTERS_PER_HEAVY_NAME / min_share))
    )
    by_bucket = deduplicate_requests(
        canonical.withColumn("bucket", bucket), "bucket"
    ).groupBy("bucket")
    bucket_counts = by_bucket.count()
    heavy_buckets = (
        bucket_counts.withColumn(
            "floor", bucket_counts.agg(F.sum("count") * min_share).scalar()
        )
        .where(F.col("count") > F.col("floor"))
        .collect()
    )
    return (
        deduplicate_requests(
            canonical.where(bucket.isin([row.bucket for row in heavy_buckets])), "qname"
        )
        .groupBy("qname")
        .agg(F.count("*").alias("estimated_requests"))
        .where(
            F.col("estimated_requests")
            > (heavy_buckets[0].floor if heavy_buckets else 0)
        )
    )
