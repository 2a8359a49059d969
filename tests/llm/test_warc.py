"""Test the WARC binary layout and write/read round trip. All pages here are synthetic."""

import random
import struct
from types import SimpleNamespace

import pytest
import zstandard
from pyspark.errors import PythonException

from floodgauge.llm import part_files, reports, reports_sql, warc
from tests.builders import collect_sorted, table
from tests.llm.samples import make_prose, query_recorded_table

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string, first string"


def test_recorded_pages_match_reference_sql(spark, corpus_dir):
    expected = query_recorded_table(corpus_dir, "pages", reports_sql.WEB_ARCHIVE)
    assert collect_sorted(reports.web_archive(spark, corpus_dir)) == expected


def test_each_record_is_separate_zstd_frame_using_header_dictionary(spark, tmp_path):
    template = random.Random(0).randbytes(600).hex()
    pages = [
        (n, f"http://a.test/{n}", template + make_prose(n, 10)) for n in range(200)
    ]
    index = warc.write_archives(
        table(spark, PAGE_SCHEMA, pages).coalesce(2), str(tmp_path)
    ).collect()
    assert len(index) == 200
    for entry in index[::20]:
        path = tmp_path / "archives" / entry.file
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{pages[entry.page_id][2]}\r\n\r\n".encode())
        assert len(frame) < len(zstandard.compress(record)) / 3
        with path.open("rb") as file:
            assert next(warc.read_file(file, entry.offset))[0] == entry.page_id


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    long_text = make_prose(0, 200_000)
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    pages = [
        (1, "u:1", None),
        (2, None, ""),
        (4, "u:4", long_text),
        (3, "u:é \r\nX: y", long_text),
    ]
    pages += [
        (5, "u:5", nested_warc),
        (5, "u:5", nested_warc),
        (None, "u:0", nested_warc),
        (6, "u:6", "own"),
    ]
    warc.write_archives(
        table(spark, PAGE_SCHEMA, pages), str(tmp_path), max_file_bytes=1
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes", "url"
    ) == [
        (None, "revisit", 5, len(nested_warc.encode()), "u:0"),
        (1, "response", None, 0, "u:1"),
        (2, "revisit", 1, 0, warc.PLACEHOLDER_URL),
        (3, "response", None, len(long_text), "u:%C3%A9%20%0D%0AX:%20y"),
        (4, "revisit", 3, len(long_text), "u:4"),
        *[(5, "response", None, len(nested_warc.encode()), "u:5")] * 2,
        (6, "response", None, 3, "u:6"),
    ]
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    restored = collect_sorted(warc.restore_payloads(records_df), "page_id", "payload")
    assert restored == sorted(expected, key=lambda page: page[0] or 0)


def test_small_duplicates_remain_responses_and_truncation_is_detected(spark, tmp_path):
    pages_df = table(
        spark, PAGE_SCHEMA, [(n, "u:", "ab" if n < 2 else "abc") for n in range(4)]
    ).coalesce(1)
    index_df = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert collect_sorted(index_df.where("record_type = 'revisit'"), "page_id") == [
        (3,)
    ]
    last_entry = index_df.orderBy("offset").tail(1)[0]
    # Deliberately truncate the file before its last record.
    path = tmp_path / "archives" / last_entry.file
    path.write_bytes(path.read_bytes()[: last_entry.offset])
    with pytest.raises(PythonException, match="does not hold the records"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        warc.write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_part_file_writes_are_atomic_and_idempotent(tmp_path, monkeypatch):
    task_context = SimpleNamespace(partitionId=lambda: 4)
    monkeypatch.setattr(part_files.TaskContext, "get", lambda: task_context)

    def run_attempt(records):
        return list(
            part_files.write_parts(tmp_path.as_uri(), ".bin", records, max_bytes=100)
        )

    def fail_after_first_record():
        yield (b"one",)
        raise ConnectionError("made-up loss of an executor")

    with pytest.raises(ConnectionError):
        run_attempt(fail_after_first_record())
    assert not list(tmp_path.glob("part-*"))
    first_result = run_attempt([(b"one",), (b"two",)])
    assert (
        run_attempt([(b"one",), (b"two",)])
        == first_result
        != run_attempt([(b"two",), (b"one",)])
    )
    assert (tmp_path / first_result[0][0]).read_bytes() == b"onetwo"
