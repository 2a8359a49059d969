"""Evaluate the rule-based attack detector against ground truth labels and tune its thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.analysis.labels import build_labelled_timeline
from floodgauge.analysis.voting import with_votes
from floodgauge.functions.clock import seconds_between
from floodgauge.functions.scores import confusion_counts, f1_score, precision, recall
from floodgauge.functions.votes import null_as_false, ratio_exceeds
from floodgauge.operators.asof import asof_join, fit_slices
from floodgauge.operators.selection import service_samples
from floodgauge.operators.stretches import intervals
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND, OUTBOUND

_GRID_COLUMNS = ("high_in", "ratio_percent", "tolerate")


def score_detector(
    network: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the detector's confusion counts, precision and recall per run and host.

    Unlabelled samples are included in the windows but are not scored.
    """
    timeline = build_labelled_timeline(
        service_samples(network), labels, policy.window - 1
    )
    return (
        with_votes(timeline, policy)
        .rows.where(F.col("ddos").isNotNull())
        .groupBy("run_id", "hostname")
        .agg(*confusion_counts(F.col("vote_ddos"), F.col("ddos") == 1))
        .withColumns({"alarm_precision": precision(), "alarm_recall": recall()})
    )


def get_labelled_attacks(labels: DataFrame) -> DataFrame:
    """Return each attack interval, from its first attack label to the next non-attack label."""
    phases = intervals(Timeline.of(labels, ["run_id", "hostname"]), F.col("ddos") == 1)
    return phases.where("state").select(
        "run_id", "hostname", "start_seq", "start_ts", "end_ts"
    )


def compute_detection_delay(
    network: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first alarm and detection delay for each labelled attack; null if undetected."""
    samples = service_samples(network)
    slices = fit_slices(samples, labels, HOST)
    alarms = (
        with_votes(Timeline.of(samples, HOST, slices=slices), policy)
        .rows.where("vote_ddos")
        .select("hostname", *EVENT_ORDER, F.col("ts").alias("alarm_ts"))
    )
    attacks = get_labelled_attacks(labels)
    attack_starts = attacks.withColumns(
        {"ts": F.col("start_ts"), "seq": F.col("start_seq")}
    )
    first_alarm = F.when(
        ~null_as_false(F.col("alarm_ts") >= F.col("end_ts")), F.col("alarm_ts")
    )
    return asof_join(
        attack_starts, alarms, HOST, forward=True, slices=slices
    ).rows.select(
        *attacks.columns,
        first_alarm.alias("first_alarm_ts"),
        seconds_between("start_ts", first_alarm).alias("delay_seconds"),
    )


def tune_thresholds(
    network: DataFrame,
    labels: DataFrame,
    high_ins: Sequence[int] = range(10_000, 50_001, 5_000),
    ratio_percents: Sequence[int] = range(40, 121, 10),
    window: int = DEFAULT_POLICY.window,
) -> DataFrame:
    """Grid search over inbound threshold, ratio and tolerance, and flag the best F1 score.

    Samples are scanned once regardless of grid size. Each is reduced to the number of inbound and
    ratio thresholds it exceeds; with tolerance ``t``, a window raises an alarm for thresholds up
    to the ``t + 1``-th largest of these counts. The size of the resulting histogram depends only
    on the grid.
    """
    high_ins = sorted(set(high_ins))
    ratio_percents = sorted(set(ratio_percents))
    window_counts = _count_windows_by_thresholds_exceeded(
        network, labels, high_ins, ratio_percents, window
    )
    is_alarm = (F.col("high_rank") < F.col("highs")) & (
        F.col("ratio_rank") < F.col("ratios")
    )
    is_attack = F.col("attacked")
    cases = {
        "tp": is_alarm & is_attack,
        "fp": is_alarm & ~is_attack,
        "fn": ~is_alarm & is_attack,
    }
    scored = (
        window_counts.select(
            "*", F.posexplode(F.lit(high_ins)).alias("high_rank", "high_in")
        )
        .select(
            "*",
            F.posexplode(F.lit(ratio_percents)).alias("ratio_rank", "ratio_percent"),
        )
        .select(
            *_GRID_COLUMNS,
            *(F.when(case, F.col("count")).alias(n) for n, case in cases.items()),
        )
    )
    grid = network.sparkSession.createDataFrame(
        product(high_ins, ratio_percents, range(window)),
        "high_in bigint, ratio_percent int, tolerate int",
    )
    return (
        grid.unionByName(scored, allowMissingColumns=True)
        .groupBy(*_GRID_COLUMNS)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in cases))
        .withColumn("f1", f1_score())
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), *_GRID_COLUMNS)) == 1,
        )
    )


def _count_windows_by_thresholds_exceeded(
    network: DataFrame,
    labels: DataFrame,
    high_ins: Sequence[int],
    ratio_percents: Sequence[int],
    window: int,
) -> DataFrame:
    """Count labelled windows by label, tolerance, and inbound and ratio thresholds exceeded."""
    inbound = F.col(INBOUND)
    outbound = F.col(OUTBOUND)

    def count_true(conditions: list[Column]) -> Column:
        return sum(null_as_false(condition).cast("int") for condition in conditions)

    exceeded = {
        "highs": count_true([inbound > threshold for threshold in high_ins]),
        "ratios": count_true(
            [ratio_exceeds(inbound, outbound, p / 100) for p in ratio_percents]
        ),
    }
    labelled_windows = (
        build_labelled_timeline(service_samples(network), labels, window - 1)
        .with_columns(**exceeded)
        .trailing(
            window, lambda frame: {n: F.collect_list(n).over(frame) for n in exceeded}
        )
        .with_columns(**{name: F.sort_array(name, asc=False) for name in exceeded})
        .rows.where(F.col("ddos").isNotNull())
    )
    rank_cutoffs = [
        F.coalesce(F.get(name, "tolerate"), F.lit(0)).alias(name) for name in exceeded
    ]
    return (
        labelled_windows.withColumn("tolerate", F.explode(F.lit(list(range(window)))))
        .groupBy((F.col("ddos") == 1).alias("attacked"), "tolerate", *rank_cutoffs)
        .count()
    )
