"""Tests for the quality ranker on held-out documents. Low-quality texts here are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodgauge.llm import corpus, quality, reports
from floodgauge.llm.text_features import FEATURES, compute_text_features
from tests.builders import collect_sorted, table
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose, read_recorded_rows

SCHEMA = "doc_id bigint, text string, score string, features string, label string, key string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    return (
        make_prose(seed).replace(" ", " $$$ ") if seed % 2 else f"buy{seed} now " * 60
    )


LABELED_DOCUMENTS = [(n, make_prose(n)) for n in range(30)] + [
    (n, make_low_quality_text(n)) for n in range(30, 40)
]


def test_held_out_predictions_are_accurate_without_data_leakage(
    spark, corpus_dir, tmp_path
):
    scores = collect_sorted(reports.quality_scores(spark, corpus_dir))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_recorded_rows(corpus_dir, "labels")
    }
    eval_pairs = [
        (labels[i], predicted)
        for i, is_held_out, _, predicted in scores
        if is_held_out and i in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in eval_pairs
                    if true_label == label
                ]
            )
            > 0.9
        )
    assert len(scores) == len(read_recorded_rows(corpus_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scores
    )

    flipped_label = F.when(corpus.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_df = corpus.read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = corpus.read_table(spark, corpus_dir, "documents").repartition(2)
    masked_df = documents_df.withColumns({"lang": F.lit("xx"), "source": F.lit("")})
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(reports.quality_scores(spark, str(tmp_path))) == scores


def test_fit_recovers_true_weights_from_simulated_preferences():
    rng = np.random.default_rng(0)
    true_weights = rng.normal(0, 1, len(FEATURES))
    feature_diffs = rng.random((40_000, len(FEATURES))) - rng.random(
        (40_000, len(FEATURES))
    )
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    ranker = quality.Ranker.fit(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.15)


def test_model_uses_custom_preferences_and_quantile_threshold(spark):
    features_df = quality.extract_features(
        table(spark, SCHEMA, LABELED_DOCUMENTS).coalesce(1)
    )
    pairs = [(30 + n % 4, n) for n in range(12)] + [(None, 1), (30, 999)]
    preferences_df = table(spark, "winner int, loser int", pairs)
    ranker = quality.Ranker.from_preferences(features_df, preferences_df)
    for quantile, expected_count in ((0, 40), (0.5, 20), (0.75, 10)):
        model = quality.QualityModel.at_quantile(ranker, features_df, quantile)
        filtered_df = features_df.where(
            model.score(F.col("features")) >= quality.QUALITY_THRESHOLD
        )
        ids = {doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")}
        assert model.reject_share == pytest.approx(quantile, abs=0.03) and ids >= set(
            range(30, 40)
        )
        assert expected_count <= len(ids) <= expected_count + 1


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(len(EDGE_CASE_TEXTS) - 1)
)
def test_features_stay_between_zero_and_one(text):
    values = compute_text_features(text.encode())
    assert len(values) == len(FEATURES) and all(0 <= value <= 1 for value in values)


def test_edge_case_rows_are_scored_and_filtered_on_full_text(spark):
    clean_rows = [
        (50, make_prose(50, 100_000)),
        (None, make_prose(51)),
        (52, make_prose(52)),
        (52, make_prose(52)),
    ]
    spam_rows = [
        (None, make_low_quality_text(53)),
        (52, make_low_quality_text(54)),
        (55, make_prose(55) + make_low_quality_text(55) * 300),
    ]
    documents_df = table(
        spark,
        SCHEMA,
        [*LABELED_DOCUMENTS, *clean_rows, *spam_rows, (60, None), (61, "")],
    )
    labels = [(n, int(n < 30)) for n in range(40)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    model, scores_df = quality.train_quality_model(
        documents_df, table(spark, LABEL_SCHEMA, labels)
    )
    null_score, empty_score = collect_sorted(scores_df.where("doc_id >= 60"), "score")
    assert (
        scores_df.count() == documents_df.count()
        and 0 <= null_score[0] == empty_score[0] <= 1
    )
    filtered_df = quality.drop_low_quality(documents_df, model).where(
        "length(text) > 0"
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        table(spark, SCHEMA, LABELED_DOCUMENTS[:30] + clean_rows)
    )


@pytest.mark.parametrize(
    "rows, labels",
    [(LABELED_DOCUMENTS, []), (LABELED_DOCUMENTS, [(35, 0)]), ([], [(1, 1), (2, 0)])],
)
def test_all_documents_pass_without_training_pairs(spark, rows, labels):
    _, scores_df = quality.train_quality_model(
        table(spark, SCHEMA, rows), table(spark, LABEL_SCHEMA, labels)
    )
    assert collect_sorted(scores_df, "predicted") == [(1,)] * len(rows)
