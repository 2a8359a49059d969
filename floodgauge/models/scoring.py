"""Evaluation metrics for detectors that output a probability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.functions.scores import (
    OUTCOMES,
    confusion_counts,
    f1_score,
    precision,
    recall,
)

PROBABILITY_DIGITS = 4


def detector_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and metrics at a 0.5 threshold per group of ``(ddos, probability)`` rows.

    AUC is computed from a histogram of the probabilities, so only the histogram is sorted.
    """
    probability_bin = F.round("probability", PROBABILITY_DIGITS).alias("level")
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy("level"))
        - negatives / 2
    )
    return (
        predictions.groupBy(*keys, probability_bin)
        .agg(*confusion_counts(F.col("probability") > 0.5, F.col("ddos") == 1))
        .withColumn("well_ordered", positives * negatives_below)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*OUTCOMES, "well_ordered")))
        .select(
            *keys,
            *OUTCOMES,
            F.try_divide("well_ordered", positives.cast("double") * negatives).alias(
                "roc_area"
            ),
            precision().alias("precision"),
            recall().alias("recall"),
            ((recall() + F.try_divide("tn", negatives)) / 2).alias("mean_recall"),
            f1_score().alias("f1"),
        )
    )
