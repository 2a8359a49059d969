"""Test file output when Spark tasks fail mid-write and are retried."""

import os
import subprocess
import sys
from pathlib import Path

from tokenizers import Tokenizer

from floodgauge.llm import corpus, token_records, warc
from floodgauge.llm.tokenizer import vocabulary_path
from tests.builders import collect_sorted
from tests.llm import failing_writers


def test_task_retry_does_not_lose_or_duplicate_records(spark, tmp_path):
    command = [sys.executable, "-m", failing_writers.__name__, str(tmp_path)]
    paths = [str(Path(__file__).parents[2]), *sys.path]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(paths)}
    subprocess.run(command, env=environment, check=True, timeout=600)
    assert (tmp_path / "failed-records").exists() and (
        tmp_path / "failed-archives"
    ).exists()

    encode = Tokenizer.from_file(vocabulary_path(corpus.TOKENIZER_FILE)).encode
    records_df = token_records.read_token_records(spark, f"{tmp_path}/tokens")
    assert [
        (doc_id, list(ids))
        for doc_id, ids in collect_sorted(records_df, "doc_id", "ids")
    ] == [(doc_id, [*encode(text).ids, 0]) for doc_id, _, text in failing_writers.ROWS]
    pages_df = warc.restore_payloads(warc.read_archives(spark, f"{tmp_path}/pages"))
    assert collect_sorted(pages_df) == [
        (*page, text.encode()) for *page, text in failing_writers.ROWS
    ]
