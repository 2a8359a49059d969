"""Shared training utilities: fold assignment, model fitting and persistence."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.ranking import number_values
from floodgauge.schemas import InputError

NUM_FOLDS = 3
SEED = 7


def assign_folds(df: DataFrame, column: str) -> DataFrame:
    """Assign the sorted distinct values of ``column`` a round-robin ``fold`` (1, 2, 0, 1, ...).

    Samples from the same run or host are correlated, so whole runs or hosts are held out.
    """
    return number_values(df, column).select(
        column, (F.col("number") % NUM_FOLDS).cast("int").alias("fold")
    )


def with_run_folds(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep rows that belong to a run, adding its ``fold`` and count of labelled ``servers``."""
    server_counts = labels.groupBy("run_id").agg(
        F.count_distinct("hostname").alias("servers")
    )
    runs = assign_folds(labels, "run_id").join(server_counts, "run_id", "left")
    return skew_aware_join(df, runs, "run_id")


def is_held_out() -> Column:
    """Return whether a row is in fold 0, which is excluded from training."""
    return F.col("fold") == 0


def require_examples(examples: DataFrame) -> DataFrame:
    """Return ``examples``, raising ``InputError`` if it is empty."""
    if examples.isEmpty():
        raise InputError("there are no examples to train on")
    return examples


def fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Fit ``estimator`` on the named feature columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(require_examples(examples))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload ``model``, so that evaluation uses the same artifact as deployment."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
