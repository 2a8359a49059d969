"""Document quality scoring learned from pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred over another is the
logistic function of their strength difference. Strength is linear in the text features, so the
weights are fitted by logistic regression on feature differences. Pairs only give a relative
ranking, so the decision threshold is set at a quantile of all document strengths.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.llm.frames import bounded_sample
from floodgauge.llm.text_features import FEATURES, text_features
from floodgauge.operators.joins import skew_aware_join
from floodgauge.workspace import store_pass

QUALITY_THRESHOLD = 0.7
HISTOGRAM_BINS = 2**15
RIDGE = 1e-3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranker over ``text_features.FEATURES``. Weights are zero without training pairs."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, differences: np.ndarray) -> "Ranker":
        """Minimise logistic loss on winner-minus-loser feature differences by Newton's method."""
        if not len(differences):
            return cls((0.0,) * len(FEATURES))
        scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.05
        scaled = differences / scale
        weights = np.zeros(len(scale))
        for _ in range(_NEWTON_STEPS):
            error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
            gradient = RIDGE * weights - error_probs @ scaled / len(scaled)
            hessian = (
                scaled.T * (error_probs * (1 - error_probs)) @ scaled / len(scaled)
            )
            step = np.linalg.solve(hessian + RIDGE * np.eye(len(scale)), gradient)
            weights -= step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(tuple((weights / scale).tolist()))

    @classmethod
    def from_preferences(
        cls, features_df: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
    ) -> "Ranker":
        """Fit on at most ``max_pairs`` pairs of ``winner`` and ``loser`` document ids.

        ``features_df`` is the output of ``extract_features``. Pairs with a null or unknown id are
        skipped.
        """
        pairs = preferences.select("winner", "loser")
        for side in pairs.columns:
            features = features_df.select(F.col("doc_id").alias(side), "features")
            pairs = pairs.join(
                features.withColumnRenamed("features", f"of_{side}"), side
            )
        sample = bounded_sample(
            store_pass(pairs), F.struct("winner", "loser"), max_pairs
        )
        difference = F.zip_with(
            "of_winner", "of_loser", lambda winner, loser: winner - loser
        )
        return cls.fit(_collect_matrix(sample.select(difference)))

    @classmethod
    def from_labels(
        cls, labelled: DataFrame, max_rows: int = 20_000, max_pairs: int = 100_000
    ) -> "Ranker":
        """Fit on random pairs of a positive (``label`` 1) and a negative (``label`` 0) row.

        Pairs are drawn from a sample of at most ``max_rows`` rows per class.
        """
        key = F.struct("doc_id", "text_hash")
        positives, negatives = (
            _collect_matrix(bounded_sample(df, key, max_rows).select("features"))
            for df in (labelled.where("label = 1"), labelled.where("label = 0"))
        )
        num_pairs = min(max_pairs, len(positives) * len(negatives))
        rng = np.random.default_rng(0)
        return cls.fit(
            rng.choice(positives, num_pairs) - rng.choice(negatives, num_pairs)
        )

    def strength(self, features: Column) -> Column:
        """Compute a document's Bradley-Terry strength."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, w: value * w
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class QualityModel:
    """A ranker and the strength threshold that rejects ``reject_share`` of the training corpus."""

    ranker: Ranker
    threshold: float
    reject_share: float

    @classmethod
    def at_quantile(
        cls, ranker: Ranker, features_df: DataFrame, reject_share: float | None = None
    ) -> "QualityModel":
        """Set the threshold at a strength quantile, estimated from a histogram of all rows.

        The ``HISTOGRAM_BINS`` bins are never split, so ties cannot push the rejected fraction above
        ``reject_share``. If that is None, use the quantile that best separates rows by ``label``.
        """
        bin_width = sum(map(abs, ranker.weights)) / HISTOGRAM_BINS or 1.0
        signed_label = 2 * F.col("label") - 1 if reject_share is None else F.lit(0)
        histogram = sorted(
            features_df.groupBy(F.floor(ranker.strength(F.col("features")) / bin_width))
            .agg(F.count("*"), F.coalesce(F.sum(signed_label), F.lit(0)))
            .collect()
        )
        if not histogram:
            return cls(ranker, 0.0, 0.0)
        bins, counts, label_sums = np.array(histogram).T
        shares = (np.cumsum(counts) - counts) / counts.sum()
        quantiles = np.append(bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2) * bin_width
        if reject_share is None:
            errors = np.cumsum(label_sums) - label_sums
            best = np.flatnonzero(errors == errors.min())
            midpoint = quantiles[best[[0, -1]]].mean()
            reject_share = shares[best[np.abs(quantiles[best] - midpoint).argmin()]]
        cutoff_index = np.searchsorted(shares, reject_share, side="right") - 1
        return cls(ranker, float(quantiles[cutoff_index]), float(shares[cutoff_index]))

    def score(self, features: Column) -> Column:
        """Return the probability that a document is preferred over a baseline.

        The baseline is chosen so that a document at ``threshold`` scores ``QUALITY_THRESHOLD``.
        """
        baseline = self.threshold - math.log(
            QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)
        )
        return 1 / (1 + F.exp(baseline - self.ranker.strength(features)))


def extract_features(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and text ``features`` of each row."""
    return documents.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
        text_features(F.col(text_column)).alias("features"),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> tuple[QualityModel, DataFrame]:
    """Train a model and return it with each row's ``doc_id``, ``score`` and ``predicted`` label.

    ``predicted`` is 1 when the score is at least ``QUALITY_THRESHOLD``. The ranker is fitted on at
    most ``max_training_rows`` documents per class, where 1 means high quality; the threshold is a
    quantile over all documents. A document's score depends only on its full text.

    Null text is scored as empty text, and identical texts get identical scores. Rows with a null id
    are scored but excluded from training. Labels that are null, conflicting or not 0 or 1 are
    ignored; if either class is missing, every document passes. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    resolved_labels = (
        labels.select(
            F.col(id_column).alias("doc_id"), F.col(label_column).alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label"))
            .cast("int")
            .alias("label")
        )
    )
    labelled = store_pass(
        skew_aware_join(
            extract_features(documents, id_column, text_column),
            resolved_labels,
            "doc_id",
            "left",
        )
    )
    ranker = Ranker.from_labels(labelled, max_training_rows)
    model = QualityModel.at_quantile(ranker, labelled, reject_share)
    scores = labelled.select("doc_id", model.score(F.col("features")).alias("score"))
    return model, scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Keep rows that score at least ``QUALITY_THRESHOLD``, preserving all columns.

    Scores are computed inline, avoiding the shuffle of a join to precomputed scores, so this also
    works on unseen documents and streaming DataFrames.
    """
    return documents.where(
        model.score(text_features(F.col(text_column))) >= QUALITY_THRESHOLD
    )


def _collect_matrix(features: DataFrame) -> np.ndarray:
    """Collect a size-bounded DataFrame with one array column to the driver as a matrix."""
    values = features.toArrow().column(0).combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(-1, len(FEATURES))
