"""Feature engineering for traffic samples, without leaking future data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.labels import build_labelled_timeline, training_set
from floodgauge.analysis.traffic import filter_plausible_samples
from floodgauge.analysis.voting import with_votes
from floodgauge.models.training import with_run_folds
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import EVENT_ORDER, INBOUND, OUTBOUND
from floodgauge.workspace import materialize

EXAMPLE_COLUMNS = ("hostname", *EVENT_ORDER, "run_id", "ddos")
ROLLING_WINDOW_SAMPLES = 4
SAMPLE_FEATURES = ("log_in", "log_out", "log_ratio")
ROLLING_FEATURES = ("recent_in", "recent_ratio", "lowest_ratio")
MISSING_SENTINEL = -1.0


def build_sample_features() -> dict[str, Column]:
    """Build the log rates and log in/out ratio of a plausible sample. Floods have a high ratio."""
    log_in = F.log1p(INBOUND)
    log_out = F.log1p(OUTBOUND)
    return dict(zip(SAMPLE_FEATURES, (log_in, log_out, log_in - log_out)))


def build_bucket_examples(
    network: DataFrame,
    stats: DataFrame,
    labels: DataFrame,
    features: Mapping[str, Column],
) -> DataFrame:
    """Return the labelled rows of the training set with their ``fold`` and ``features``.

    Null or negative features become a sentinel below all valid values, which a tree can split on.
    """
    imputed = {
        name: F.when(value >= 0, value).otherwise(MISSING_SENTINEL)
        for name, value in features.items()
    }
    labelled = with_run_folds(training_set(network, stats, labels), labels)
    return materialize(labelled.withColumns(imputed))


def build_labelled_examples(network: DataFrame, labels: DataFrame) -> DataFrame:
    """Return plausible labelled samples with features, ``fold`` and the fixed rule's alarm."""
    rolling_aggs = dict(
        zip(ROLLING_FEATURES, (F.avg("log_in"), F.avg("log_ratio"), F.min("log_ratio")))
    )
    lookback = (ROLLING_WINDOW_SAMPLES - 1) + (DEFAULT_POLICY.window - 1)
    timeline = build_labelled_timeline(
        filter_plausible_samples(network), labels, lookback
    )
    voted = with_votes(timeline)
    featurized = voted.with_columns(**build_sample_features()).sliding(
        ROLLING_WINDOW_SAMPLES, **rolling_aggs
    )
    return materialize(
        with_run_folds(featurized.rows, labels).select(
            *EXAMPLE_COLUMNS,
            "fold",
            F.col("vote_ddos").alias("rule_alarm"),
            *SAMPLE_FEATURES,
            *ROLLING_FEATURES,
        )
    )
