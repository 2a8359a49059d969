"""Write token records and WARC archives, failing the first attempt of every write task.

This script needs its own Spark session because the shared test session does not retry tasks.
"""

import sys
from pathlib import Path
from types import SimpleNamespace

from pyspark import TaskContext

from floodgauge.llm import corpus, part_files, token_records, warc
from floodgauge.llm.tokenizer import vocabulary_path
from floodgauge.session import create_session
from tests.llm.samples import make_prose

ROWS = [(i, f"http://site.example/{i}", make_prose(i % 70)) for i in range(100)]


def main(output_dir: str) -> None:
    def fail_first_attempt(target, records):
        for index, record in enumerate(records):
            if index == 20 and TaskContext.get().attemptNumber() == 0:
                Path(output_dir, f"failed-{Path(target).name}").touch()
                raise ConnectionError("made-up loss of a task")
            yield record

    def write_parts(target, suffix, records, *args):
        return part_files.write_parts(
            target, suffix, fail_first_attempt(target, records), *args
        )

    failing_part_files = SimpleNamespace(
        empty_folder=part_files.empty_folder, write_parts=write_parts
    )
    token_records.part_files = warc.part_files = failing_part_files
    spark = create_session(
        "failing writers", "local[2,2]", {"spark.sql.shuffle.partitions": "2"}
    )
    df = spark.createDataFrame(ROWS, "doc_id bigint, url string, text string")
    tokenizer_path = vocabulary_path(corpus.TOKENIZER_FILE)
    token_records.write_token_records(
        df, f"{output_dir}/tokens", tokenizer_path, 0, max_file_bytes=3000
    )
    warc.write_archives(df.toDF("page_id", "url", "html"), f"{output_dir}/pages")


if __name__ == "__main__":
    main(*sys.argv[1:])
