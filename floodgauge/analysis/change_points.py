"""Change point detection: segment a run into phases using only its traffic."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from floodgauge.operators.asof import asof_join
from floodgauge.operators.selection import service_samples
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND, OUTBOUND
from floodgauge.workspace import materialize

# Added to rates before the log transform, so noise on an idle host is not detected as a change.
IDLE_BYTES = 1000
# Variance floor, so a tiny step in flat traffic is not detected as a change.
MIN_VARIANCE = 0.01


def segment_traffic(
    network: DataFrame, span: int = 6, threshold: float = 5.5
) -> DataFrame:
    """Split each host's service traffic into segments of steady load, one row per segment.

    ``change_score`` measures how strongly a segment differs from the previous one; it is null for
    a host's first segment. See ``find_change_points`` for ``span`` and ``threshold``. High rates
    are not filtered out, as medians are robust to counter wraparound. Negative rates are treated
    as null, and one traffic direction is enough to detect a change.
    """
    rates = {
        field: F.when(F.col(field) >= 0, F.col(field)) for field in (INBOUND, OUTBOUND)
    }
    samples = service_samples(network).withColumns(rates)
    timeline = Timeline.of(samples, HOST)
    change_points = materialize(find_change_points(timeline, span, threshold))
    segment_starts = change_points.withColumn("change_ts", F.col("ts"))
    segmented = asof_join(samples, segment_starts, HOST, slices=timeline.slices)
    return (
        segmented.rows.groupBy("hostname", "change_ts")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("samples"),
            F.percentile_approx(INBOUND, 0.5).alias("median_in"),
            F.percentile_approx(OUTBOUND, 0.5).alias("median_out"),
            F.max("score").alias("change_score"),
        )
        .drop("change_ts")
    )


def find_change_points(timeline: Timeline, span: int, threshold: float) -> DataFrame:
    """Return the samples at which a host's traffic level changes, with their ``score``.

    Levels are log-transformed rates, as noise grows with load, smoothed by a three-point median
    filter to remove isolated spikes. A sample's score is the t-statistic between the ``span``
    levels starting at it and the preceding ``span``, combined over both traffic directions. A
    change point has a score above ``threshold`` and no higher score within ``span - 1`` samples.
    """

    def lag(column: Column | str, offset: int) -> Column:
        return F.lag(column, offset).over(timeline.window)

    levels, moments, t_stats = {}, {}, []
    for field in (INBOUND, OUTBOUND):
        sorted_rates = F.sort_array(F.array(field, lag(field, 1), lag(field, 2)))
        level, mean, variance = (
            f"{field}_{name}" for name in ("level", "mean", "variance")
        )
        levels[level] = F.log(sorted_rates[1].cast("double") + IDLE_BYTES)
        moments |= {mean: F.avg(level), variance: F.var_samp(level)}
        std_error = F.sqrt(
            (F.col(variance) + lag(variance, span) + MIN_VARIANCE) / span
        )
        t_stats.append(
            F.coalesce((F.col(mean) - lag(mean, span)) / std_error, F.lit(0.0))
        )

    # Window frames are trailing, so each sample is evaluated ``delay`` rows later.
    delay = 2 * span - 1
    score = F.when(lag("ts", 2 * span + 1).isNotNull(), F.hypot(*t_stats))
    central_score = lag("score", span - 1)

    def detect_peak(frame: WindowSpec) -> dict[str, Column]:
        is_peak = central_score == F.max("score").over(frame)
        is_new_peak = is_peak & ~central_score.eqNullSafe(lag("score", span))
        lagged_order = {f"change_{name}": lag(name, delay) for name in EVENT_ORDER}
        return {"peak": F.when(is_new_peak, central_score), **lagged_order}

    return (
        timeline.with_lookback(2 + (span - 1) + span + (delay - 1))
        .trailing(3, lambda _: levels)
        .sliding(span, **moments)
        .trailing(span + 1, lambda _: {"score": score})
        .trailing(delay, detect_peak)
        .rows.where(F.col("peak") > threshold)
        .select(*timeline.keys, "change_ts", "change_seq", "peak")
        .toDF(*timeline.keys, *EVENT_ORDER, "score")
    )
