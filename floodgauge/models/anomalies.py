"""Anomaly scoring against a baseline of benign traffic, to detect attacks not yet labelled.

A host's outbound traffic reflects its load, and under normal conditions predicts its inbound
traffic. The baseline profile holds the median and interquartile range (IQR) of the in/out ratio for
each order of magnitude of outbound traffic. Quantiles are used because even benign traffic contains
outliers such as downloads and glitches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.models.features import EXAMPLE_COLUMNS, build_labelled_examples
from floodgauge.models.training import is_held_out, require_examples
from floodgauge.operators.ranking import exact_percentiles, histogram
from floodgauge.sinks.tables import overwrite_table

# Each level's baseline is shrunk toward the global baseline, which counts as this many samples.
PRIOR_SAMPLES = 30
ALL_LEVELS = -1
MIN_IQR = 0.01
LOG_RATIO_DECIMALS = 3


def anomaly_scores(network: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Fit a baseline on two thirds of the runs, save it to ``<output>/profile``, score the rest."""
    examples = build_labelled_examples(network, labels)
    benign_examples = examples.where(~is_held_out() & (F.col("ddos") == 0))
    profile = overwrite_table(
        build_baseline_profile(require_examples(benign_examples)), f"{output}/profile"
    )
    scored = with_anomaly_score(examples.where(is_held_out()), profile)
    return scored.select(*EXAMPLE_COLUMNS, "score")


def build_baseline_profile(benign_examples: DataFrame) -> DataFrame:
    """Compute baseline statistics for each observed traffic ``level`` and for ``ALL_LEVELS``."""
    log_ratios = benign_examples.select(
        F.explode(F.array(_traffic_level(), F.lit(ALL_LEVELS))).alias("level"),
        F.round(_smoothed_log_ratio(), LOG_RATIO_DECIMALS).alias("shape"),
    )
    ratio_counts = histogram(log_ratios, ["level"], "shape")
    quartiles = exact_percentiles(
        ratio_counts, ["level"], "shape", {"low": 25, "usual": 50, "high": 75}
    )
    sample_counts = ratio_counts.groupBy("level").agg(
        F.sum("occurrences").alias("samples")
    )
    iqr = (F.col("high") - F.col("low") + MIN_IQR).alias("spread")
    return sample_counts.join(quartiles, "level").select(
        "level", "samples", "usual", iqr
    )


def with_anomaly_score(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``score``: the absolute deviation from the baseline median log ratio, in IQRs.

    The more samples a level has, the more weight its own baseline gets relative to the global one.
    """
    baselines = profile.select(
        "level", F.struct("samples", "usual", "spread").alias("norm")
    )
    global_baseline = (
        baselines.where(F.col("level") == ALL_LEVELS).select("norm").scalar()
    )
    weight = F.col("norm.samples") / (F.col("norm.samples") + PRIOR_SAMPLES)
    median, iqr = (
        F.coalesce(
            weight * F.col("norm")[field] + (1 - weight) * global_baseline[field],
            global_baseline[field],
        )
        for field in ("usual", "spread")
    )
    return (
        features.withColumn("level", _traffic_level())
        .join(baselines, "level", "left")
        .withColumn("score", F.abs(_smoothed_log_ratio() - median) / iqr)
        .drop("level", "norm")
    )


def _traffic_level() -> Column:
    return F.floor("log_out")


def _smoothed_log_ratio() -> Column:
    """Return the log ratio smoothed with the host's recent samples."""
    return (F.col("log_ratio") + F.col("recent_ratio")) / 2
