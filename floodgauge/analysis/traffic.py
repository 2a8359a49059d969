"""Network traffic analysis: rollups, gap and surge detection, and capacity modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.labels import get_labelled_rows
from floodgauge.analysis.runs import get_dns_hosts, filter_start_and_kill_events
from floodgauge.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    shift_time,
)
from floodgauge.operators.ranking import exact_percentiles, histogram
from floodgauge.operators.recurrence import apply_recurrence
from floodgauge.operators.selection import service_samples, tagged_samples, drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND, OUTBOUND, SERIES

MAX_PLAUSIBLE_BYTES = 1_000_000_000


def is_plausible(column: str) -> Column:
    """Check that a rate is in range. Collectors report counter wraps as negative or huge rates."""
    return F.col(column).between(0, MAX_PLAUSIBLE_BYTES)


def filter_plausible_samples(network: DataFrame) -> DataFrame:
    """Keep service samples whose inbound and outbound rates are both in the plausible range."""
    return service_samples(network).where(
        is_plausible(INBOUND) & is_plausible(OUTBOUND)
    )


def roll_up_traffic(
    network: DataFrame, nodes: DataFrame, high_in: int = DEFAULT_POLICY.high_in
) -> DataFrame:
    """Roll up hourly service traffic by host, cluster and fleet, with a grand total.

    Samples are aggregated once per host and hour; coarser grains reuse those partial aggregates.
    """
    hourly = (
        service_samples(network)
        .distinct()
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "hostname")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col(INBOUND) > high_in).alias("high_samples"),
            F.sum(F.col(INBOUND).cast("double")).alias("sum_in"),
            F.count(INBOUND).alias("count_in"),
            F.sum(F.col(OUTBOUND).cast("double")).alias("sum_out"),
            F.count(OUTBOUND).alias("count_out"),
            F.max(INBOUND).alias("max_in"),
        )
    )
    grains = F.lit(["host", "cluster", "fleet", "total"])
    rolled_up = (
        hourly.join(nodes.select("hostname", "cluster_name"), "hostname", "left")
        .withColumn("host", F.col("hostname"))
        .rollup("hour_start", "cluster_name", "hostname")
        .agg(
            grains[F.bit_count(F.grouping_id())].alias("grain"),
            F.sum("samples").alias("samples"),
            F.count_distinct("host").alias("hosts"),
            F.sum("high_samples").alias("high_samples"),
            F.try_divide(F.sum("sum_in"), F.sum("count_in")).alias("mean_in"),
            F.try_divide(F.sum("sum_out"), F.sum("count_out")).alias("mean_out"),
            F.max("max_in").alias("max_in"),
        )
    )
    return rolled_up.select("grain", *rolled_up.drop("grain").columns)


def find_sample_gaps(network: DataFrame, factor: float = 3) -> DataFrame:
    """Find gaps in each series longer than ``factor`` times its median sampling interval."""
    gaps = (
        Timeline.of(tagged_samples(network).select(*SERIES, "ts"), SERIES, ["ts"])
        .distinct()
        .latest_before(gap_start=F.col("ts"))
        .with_columns(gap=micros_between("gap_start", "ts"))
    )
    medians = exact_percentiles(
        histogram(gaps.rows, SERIES, "gap"), SERIES, "gap", {"usual": 50}
    )
    long_gaps = gaps.attach(medians).where(F.col("gap") > F.col("usual") * factor)
    return long_gaps.rows.select(
        *SERIES,
        "gap_start",
        F.col("ts").alias("gap_end"),
        (F.col("gap") / MICROS_PER_SECOND).alias("seconds"),
        (F.col("usual") / MICROS_PER_SECOND).alias("usual_seconds"),
    )


def flag_traffic_surges(
    network: DataFrame,
    surge_threshold: int = DEFAULT_POLICY.high_in,
    normal_smoothing: int = 8,
    surge_smoothing: int = 64,
) -> DataFrame:
    """Flag samples above ``surge_threshold`` that are more than twice their host's baseline.

    The baseline is an exponential moving average. Each sample has weight ``1 / normal_smoothing``,
    or ``1 / surge_smoothing`` if it is a surge, so a sustained attack raises the baseline slowly.
    """

    def update_baseline(baseline: int, inbound: int) -> int:
        if inbound < baseline:
            return baseline - (baseline - inbound) // normal_smoothing
        in_surge = inbound > surge_threshold and inbound > 2 * baseline
        return baseline + (inbound - baseline) // (
            surge_smoothing if in_surge else normal_smoothing
        )

    columns = ["hostname", *EVENT_ORDER, INBOUND]
    samples = service_samples(network).where(is_plausible(INBOUND)).select(columns)
    timeline = apply_recurrence(
        Timeline.of(samples, HOST).distinct(), INBOUND, update_baseline
    )
    baseline = F.col("state_before")
    is_surge = F.col(INBOUND) > F.greatest(F.lit(surge_threshold), 2 * baseline)
    return timeline.rows.select(
        *columns, baseline.alias("baseline_in"), is_surge.alias("is_surge")
    )


def fit_capacity_model(
    network: DataFrame, labels: DataFrame, high_in: int = DEFAULT_POLICY.high_in
) -> DataFrame:
    """Fit a linear regression of attack-free inbound traffic on user count, per run and host.

    ``users_at_high`` is the user count at which the predicted traffic reaches ``high_in``.
    """
    slope = F.col("bytes_per_user")
    intercept = F.col("base_bytes")
    return (
        get_labelled_rows(service_samples(network).where(is_plausible(INBOUND)), labels)
        .where(F.col("ddos") == 0)
        .groupBy("run_id", "hostname")
        .agg(
            F.count("*").alias("samples"),
            F.regr_slope(INBOUND, "num_users").alias("bytes_per_user"),
            F.regr_intercept(INBOUND, "num_users").alias("base_bytes"),
            (F.min("num_users") < F.max("num_users")).alias("load_varied"),
        )
        .where("load_varied")
        .drop("load_varied")
        .withColumn("users_at_high", F.when(slope >= 1, (high_in - intercept) / slope))
    )


def suggest_thresholds(
    network: DataFrame, labels: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Suggest thresholds for each host from its attack-free traffic under load.

    The thresholds are approximate quantiles with a rank error of at most ``1 / accuracy``.
    """
    inbound = F.col(INBOUND)
    outbound = F.col(OUTBOUND)
    quantiles = F.percentile_approx(inbound, [0.1, 0.3, 0.9], accuracy)
    return (
        get_labelled_rows(
            service_samples(network).where((inbound > 0) & (outbound > 0)), labels
        )
        .where((F.col("ddos") == 0) & (F.col("num_users") > 0))
        .groupBy("hostname")
        .agg(
            F.count("*").alias("samples"),
            quantiles[0].alias("baseline"),
            quantiles[1].alias("low_in"),
            quantiles[2].alias("high_in"),
            F.percentile_approx(inbound / outbound, 0.95, accuracy).alias(
                "ratio_inout"
            ),
        )
    )


def compute_task_event_impact(
    task_events: DataFrame, nodes: DataFrame, network: DataFrame, seconds: int = 60
) -> DataFrame:
    """Compare inbound traffic on a cluster's DNS hosts just before and after each task event.

    Running totals are computed once per host and looked up at the start, midpoint and end of each
    event's window. This avoids duplicating samples where windows overlap.
    """
    event = F.struct("ts", "op", "task").alias("event")
    boundaries = (
        filter_start_and_kill_events(task_events)
        .join(get_dns_hosts(nodes), "cluster_name")
        .select("hostname", "seq", event, F.explode(F.lit([-1, 0, 1])).alias("edge"))
        .withColumn("ts", shift_time("event.ts", F.col("edge") * seconds))
    )
    samples = drop_nulls(service_samples(network), INBOUND).select(
        "hostname", *EVENT_ORDER, INBOUND, F.lit(1).alias("is_sample")
    )
    combined = samples.unionByName(boundaries, allowMissingColumns=True)
    totals = (
        Timeline.of(combined, HOST, ["ts", "is_sample", "seq"])
        .distinct()
        .running_sum(
            seen=F.col("is_sample"), received=F.col(INBOUND).cast("decimal(20, 0)")
        )
    )

    def window_delta(total_column: str, start: int) -> Column:
        sign = F.when(F.col("edge") == start + 1, 1).when(F.col("edge") == start, -1)
        return F.coalesce(F.sum(sign * F.col(total_column)), F.lit(0))

    def mean_inbound(start: int) -> Column:
        return F.try_divide(
            window_delta("received", start).cast("double"), window_delta("seen", start)
        )

    return (
        drop_nulls(totals.rows, "edge")
        .groupBy("seq", "hostname", "event.ts", "event.op", "event.task")
        .agg(
            window_delta("seen", -1).alias("samples_before"),
            window_delta("seen", 0).alias("samples_after"),
            mean_inbound(-1).alias("mean_in_before"),
            mean_inbound(0).alias("mean_in_after"),
        )
    )
