"""Classification metrics that compare alarms with ground truth labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ("tp", "fp", "fn", "tn")


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return aggregates for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    cases = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [F.count_if(case).alias(name) for name, case in zip(OUTCOMES, cases)]


def precision() -> Column:
    """Return the fraction of alarms that are true positives, or null if there are no alarms."""
    return F.try_divide("tp", F.col("tp") + F.col("fp"))


def recall() -> Column:
    """Return the fraction of attack samples detected, or null if there are no attacks."""
    return F.try_divide("tp", F.col("tp") + F.col("fn"))


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall, or zero if there are no true positives."""
    twice_tp = 2 * F.col("tp")
    return F.coalesce(
        F.try_divide(twice_tp, twice_tp + F.col("fp") + F.col("fn")), F.lit(0.0)
    )
