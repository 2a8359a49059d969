"""Test chunked BPE and token records against the tokenizer libraries run on unchunked text."""

import base64
import hashlib
import random
import struct
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodgauge.llm import byte_bpe, corpus, reports
from floodgauge.llm.byte_bpe import (
    SPLIT_PATTERN,
    ChunkingConfig,
    decode_to_bytes,
    encode_texts,
)
from floodgauge.llm.crc32c import crc32c
from floodgauge.llm.token_records import NO_ID, read_token_records, write_token_records
from floodgauge.llm.tokenizer import TextEncoder, resident, vocabulary_path
from tests.builders import collect_sorted, table
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose, read_recorded_rows

SCHEMA = "doc_id bigint, text string, ids string, start string, range string"
RANKS, TOKENIZER = map(vocabulary_path, (corpus.RANKS_FILE, corpus.TOKENIZER_FILE))
FRAGMENTS = [*"  \n\t''aZé7!  \x1c漢", "re", "ll", "s", "the", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

library = cache(Tokenizer.from_file)
read_cached_bytes = cache(lambda path: Path(path).read_bytes())


@cache
def whole_text_encoder():
    lines = map(bytes.split, read_cached_bytes(RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def library_ids(text, path=TOKENIZER):
    return library(path).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def scan_records(content):
    """Parse records sequentially using TFRecord framing, without the index."""

    def compute_masked_crc(message):
        checksum = bitwise_crc32c(message)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    while content:
        end = 12 + struct.unpack_from("<Q", content)[0]
        payload = content[12:end]
        assert (content[8:12], content[end : end + 4]) == (
            compute_masked_crc(content[:8]),
            compute_masked_crc(payload),
        )
        doc_id, _, *ids = struct.unpack(f"<qB{(len(payload) - 9) // 2}H", payload)
        yield doc_id, ids
        content = content[end + 4 :]


@settings(database=None, deadline=None, max_examples=500)
@given(EDGE_CASE_TEXT, st.integers(1, 12), st.integers(0, 8))
def test_merged_chunk_pretokens_match_full_scan(text, size, overlap):
    splitter = regex.compile(SPLIT_PATTERN)
    chunks = [
        (
            start,
            byte_bpe.find_stable_boundaries(
                text[start : start + size + overlap], splitter
            ),
        )
        for start in range(0, len(text), size)
    ]
    assert sum(
        byte_bpe.merge_chunk_pretokens(text, chunks, splitter), []
    ) == splitter.findall(text)


def test_ordinary_text_resynchronises_within_overlap():
    splitter = regex.compile(SPLIT_PATTERN)
    text = make_prose(0, 2000)
    rescans = []

    class SplitterSpy:
        def match(self, *args):
            rescans.append(args)
            return splitter.match(*args)

    starts = range(0, len(text), 200)
    chunks = [
        (s, byte_bpe.find_stable_boundaries(text[s : s + 240], splitter))
        for s in starts
    ]
    assert sum(
        byte_bpe.merge_chunk_pretokens(text, chunks, SplitterSpy()), []
    ) == splitter.findall(text)
    assert len(rescans) <= byte_bpe.UNSTABLE_PRETOKENS


def test_edge_case_rows_match_unchunked_encoding_and_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(1)),
        (50, make_prose(2, 20_000)),
        (50, make_prose(3)),
    ]
    rows += [rows[4], rows[6], rows[6]]
    encoded_df = encode_texts(
        table(spark, SCHEMA, rows), RANKS, ChunkingConfig(SPLIT_PATTERN, 25, 10)
    )
    actual = encoded_df.withColumn(
        "bytes", decode_to_bytes(spark, F.col("ids"), RANKS)
    ).collect()
    encode = whole_text_encoder().encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert encode_texts(table(spark, SCHEMA, []), RANKS).collect() == []


def test_decode_returns_raw_bytes_or_null(spark):
    emoji_ids = whole_text_encoder().encode_ordinary("\U0001f600")
    ids_df = table(
        spark,
        "ids array<int>",
        zip([emoji_ids[:1], emoji_ids, [], None, [None], [-1], [10**6]]),
    )
    decoded = [
        row[0]
        for row in ids_df.select(decode_to_bytes(spark, ids_df.ids, RANKS)).collect()
    ]
    assert decoded == [
        b"\xf0\x9f\x98",
        "\U0001f600".encode(),
        b"",
        None,
        None,
        None,
        None,
    ]


def test_recorded_documents_round_trip_through_bpe(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        ids = whole_text_encoder().encode_ordinary(text)
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        return doc_id, len(ids), *hashes

    expected = sorted(
        build_expected_row(d["doc_id"], d["text"])
        for d in read_recorded_rows(corpus_dir, "documents")
    )
    assert collect_sorted(reports.bpe_round_trip(spark, corpus_dir)) == expected


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_per_word_encoding_matches_library_ids(texts):
    encoder = resident(TextEncoder, read_cached_bytes(TOKENIZER))
    actual = encoder.encode(pa.array(["skipped ", *texts]).slice(1))
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoder = TextEncoder(read_cached_bytes(path))
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert not encoder.by_word and actual == [library_ids(text, path) for text in texts]


def test_crc32c_matches_bitwise_reference():
    rng = random.Random(0)
    messages = [
        b"123456789",
        *(rng.randbytes(size) for size in [*range(260), 5000, 40_001]),
    ]
    assert crc32c(messages).tolist() == [0xE3069283, *map(bitwise_crc32c, messages[1:])]


def test_records_are_written_in_id_order_and_support_random_access(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twin"),
        (20, "twin"),
        (20, "zed"),
    ]
    rows += [(100 + n, make_prose(n, 30)) for n in range(30)]
    documents_df = table(spark, SCHEMA, rows[::-1])
    output_dir = str(tmp_path / "a b")
    index_df = write_token_records(
        documents_df, output_dir, TOKENIZER, end_id=0, max_file_bytes=600
    )
    sequences = [[*library_ids(text), 0] for _, text in rows]
    files = sorted(Path(output_dir, "records").iterdir())
    stored = [record for file in files for record in scan_records(file.read_bytes())]
    assert len(files) > 5 and stored == list(
        zip([NO_ID, *(row[0] for row in rows[1:])], sequences)
    )

    starts = accumulate(map(len, sequences), initial=0)
    expected = list(zip((row[0] for row in rows), starts, sequences))
    assert read_token_records(spark, output_dir).collect() == expected
    shuffled, shuffled_again = (
        read_token_records(spark, output_dir, seed=1).collect() for _ in range(2)
    )
    assert (
        shuffled == shuffled_again != expected
        and sorted(shuffled, key=lambda r: r.start) == expected
    )
    assert (
        read_token_records(spark, output_dir, index_df.where("doc_id = 129")).collect()
        == expected[-1:]
    )

    with pytest.raises(FileExistsError):
        write_token_records(documents_df, output_dir, TOKENIZER, end_id=0)
    # Flip one bit to trigger a checksum failure.
    corrupted = bytearray(files[-1].read_bytes())
    corrupted[25] ^= 1
    files[-1].write_bytes(corrupted)
    with pytest.raises(PythonException, match="fails its checksums"):
        read_token_records(spark, output_dir).collect()


def test_records_support_large_token_ids_long_texts_and_empty_input(spark, tmp_path):
    text = make_prose(0, 60_000)
    for name, rows in (("long", [(1, text)]), ("empty", [])):
        write_token_records(
            table(spark, SCHEMA, rows), str(tmp_path / name), TOKENIZER, 70_000
        )
        expected = [(1, 0, [*library_ids(text), 70_000])] if rows else []
        assert read_token_records(spark, str(tmp_path / name)).collect() == expected


def test_recorded_documents_round_trip_through_token_files(spark, corpus_dir):
    expected, start = [], 0
    for document in sorted(
        read_recorded_rows(corpus_dir, "documents"), key=lambda d: d["doc_id"]
    ):
        ids = [*library_ids(document["text"]), 0]
        expected.append(
            (document["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted(reports.token_files(spark, corpus_dir)) == expected
