"""Per-stage, end-to-end and CLI tests for the corpus pipeline."""

import hashlib

import corpus_pipeline
from floodgauge.llm import __main__ as command_line
from floodgauge.llm import corpus
from floodgauge.llm.simhash import compute_fingerprint
from floodgauge.workspace import store_pass
from tests.builders import collect_sorted
from tests.llm.samples import read_recorded_rows


def test_each_stage_filters_previous_stage_output(spark, corpus_dir):
    df = input_df = corpus.read_table(spark, corpus_dir, "documents")
    texts_by_stage = [dict(collect_sorted(df, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = store_pass(stage(spark, df, corpus_dir))
        texts_by_stage.append(dict(collect_sorted(df, "doc_id", "text")))
        assert df.dtypes == input_df.dtypes and df.count() == len(texts_by_stage[-1])
        assert texts_by_stage[-1].items() < texts_by_stage[-2].items()
    _, filtered, deduplicated, mixed = texts_by_stage

    labels = read_recorded_rows(corpus_dir, "labels")
    assert (
        sum((row["doc_id"] in filtered) != row["quality"] for row in labels)
        < len(labels) / 50
    )
    fingerprints = {
        doc_id: compute_fingerprint(text.encode(), 3) % 2**64
        for doc_id, text in filtered.items()
    }
    for doc_id, value in fingerprints.items():
        similar_ids = [
            other_id
            for other_id in fingerprints
            if (value ^ fingerprints[other_id]).bit_count() <= 3
        ]
        assert (
            min(similar_ids) == doc_id
            if doc_id in deduplicated
            else len(similar_ids) > 1
        )

    expected = sorted(
        (i, hashlib.sha256(text.encode()).hexdigest()) for i, text in mixed.items()
    )
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir):
    documents_df = corpus.read_table(spark, corpus_dir, "documents")
    rows = [
        (None, None, None, None, None),
        *[(-1, "twice the same", "en", "src1", 14)] * 2,
    ]
    edge_case_df = spark.createDataFrame(rows, documents_df.schema).selectExpr(
        "*", "1 AS row", "2 AS epoch"
    )
    for df, expected in ((edge_case_df, [(-1,)]), (edge_case_df.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES:
            assert df.columns == edge_case_df.columns
            df = store_pass(stage(spark, df, corpus_dir))
        assert collect_sorted(df, "doc_id") == expected


def test_cli_writes_report(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda name: spark)
    command_line.main(["page_texts", "--data", corpus_dir, "--output", str(tmp_path)])
    report_df = spark.read.parquet(str(tmp_path / "page_texts"))
    assert report_df.count() == len(read_recorded_rows(corpus_dir, "pages"))
