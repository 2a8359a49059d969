"""Attack classifiers trained on labelled runs and evaluated on held-out runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.labels import TRAINING_MEANS, get_labelled_rows
from floodgauge.analysis.traffic import filter_plausible_samples
from floodgauge.models.features import (
    EXAMPLE_COLUMNS,
    SAMPLE_FEATURES,
    ROLLING_FEATURES,
    build_bucket_examples,
    build_labelled_examples,
    build_sample_features,
)
from floodgauge.models.scoring import detector_report
from floodgauge.models.training import (
    NUM_FOLDS,
    SEED,
    fit,
    is_held_out,
    save_and_reload,
)
from floodgauge.session import parallel_map
from floodgauge.sinks.tables import overwrite_table
from floodgauge.workspace import materialize

FEATURE_SETS = {
    "network": ("mean_in", "mean_out", "in_per_out"),
    "combined": (
        "mean_in",
        "mean_out",
        "in_per_out",
        "mean_cpu",
        "mean_memory",
        "cpu_per_out",
    ),
}


def fit_attack_model(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a class-balanced random forest that predicts the ``probability`` that ``ddos`` is 1.

    Regression on a 0/1 target selects the same splits as Gini impurity, and still works when the
    training data contains no attacks.
    """
    label = (F.col("ddos") == 1).cast("double")
    positive_rate = examples.agg(F.avg(label)).first()[0]
    weight = 0.5 / F.when(label == 1, positive_rate).otherwise(1 - F.lit(positive_rate))
    forest = RandomForestRegressor(
        labelCol="attacked",
        weightCol="weight",
        predictionCol="probability",
        numTrees=8,
        maxDepth=6,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.67",
        seed=SEED,
    )
    return fit(
        forest, examples.withColumns({"attacked": label, "weight": weight}), features
    )


def predict_attacks(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``probability`` and the 0/1 class ``predicted`` to a batch or streaming DataFrame."""
    probability = F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0))
    prediction_cols = {
        "probability": probability,
        "predicted": (probability > 0.5).cast("int"),
    }
    return model.transform(features_df).drop("features").withColumns(prediction_cols)


def train_sample_scorer(network: DataFrame, labels: DataFrame, output: str) -> str:
    """Train and save a model on per-sample features for streaming use, and return its path."""
    examples = get_labelled_rows(filter_plausible_samples(network), labels).withColumns(
        build_sample_features()
    )
    model = fit_attack_model(
        materialize(examples.select("ddos", *SAMPLE_FEATURES)), SAMPLE_FEATURES
    )
    path = f"{output}/model"
    model.write().overwrite().save(path)
    return path


def attack_classifier(network: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train on two thirds of the runs and score the samples of the held-out runs.

    Writes ``<output>/model`` and ``<output>/report``, which compares the metrics of the model and
    the fixed rule on the same held-out samples.
    """
    examples = build_labelled_examples(network, labels)
    model = fit_attack_model(
        examples.where(~is_held_out()), SAMPLE_FEATURES + ROLLING_FEATURES
    )
    saved_model = save_and_reload(model, f"{output}/model")
    scored = predict_attacks(saved_model, examples.where(is_held_out()))
    rule_score = F.col("rule_alarm").cast("double")
    score_cols = [F.col("probability").alias("model"), rule_score.alias("rule")]
    predictions = scored.unpivot("ddos", score_cols, "detector", "probability")
    overwrite_table(detector_report(predictions, ["detector"]), f"{output}/report")
    return scored.select(*EXAMPLE_COLUMNS, "probability", "predicted")


def cross_validate_features(
    network: DataFrame, stats: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Return out-of-fold predictions with and without container metrics, splitting folds by run.

    Writes the per-fold metrics of each feature set to ``<output>/report``.
    """
    ratios = {
        "in_per_out": F.try_divide("mean_in", "mean_out"),
        "cpu_per_out": F.try_divide("mean_cpu", "mean_out"),
    }
    features = {name: F.col(name) for name in TRAINING_MEANS} | ratios
    examples = build_bucket_examples(network, stats, labels, features)

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        test_df = examples.where(in_fold)
        train_df = examples.where(~in_fold)
        for name, columns in FEATURE_SETS.items():
            fold_predictions = predict_attacks(
                fit_attack_model(train_df, columns), test_df
            )
            test_df = fold_predictions.withColumnRenamed("probability", f"p_{name}")
        return test_df

    scored = reduce(
        DataFrame.union,
        parallel_map(network.sparkSession, score_fold, range(NUM_FOLDS)),
    )
    score_cols = [F.col(f"p_{name}").alias(name) for name in FEATURE_SETS]
    predictions = scored.unpivot(
        ["fold", "ddos"], score_cols, "feature_set", "probability"
    )
    overwrite_table(
        detector_report(predictions, ["feature_set", "fold"]), f"{output}/report"
    )
    return scored.select(
        "hostname", "bucket_start", "fold", "ddos", "p_network", "p_combined"
    )
