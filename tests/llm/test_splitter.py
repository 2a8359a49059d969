"""Test pre-tokenization against tiktoken for every Unicode letter and digit."""

from pathlib import Path

import pytest
import regex
import tiktoken

from floodgauge.llm.byte_bpe import (
    SPLIT_PATTERN,
    ChunkingConfig,
    Vocabulary,
    encode_texts,
)
from floodgauge.llm.corpus import RANKS_FILE
from floodgauge.llm.splitter import PreTokenizer
from floodgauge.llm.tokenizer import vocabulary_path
from tests.builders import collect_sorted, table


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(vocabulary_path(RANKS_FILE)).read_bytes())


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {token: rank for rank, token in vocabulary.tokens.items()}
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_splitting_matches_tiktoken_for_all_assigned_characters(
    vocabulary, library_ids
):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    splitter = PreTokenizer(SPLIT_PATTERN)
    for start in range(0, len(assigned_chars), 50):
        text = "".join(
            f"a{character}'s " for character in assigned_chars[start : start + 50]
        )
        assert vocabulary.encode(splitter.findall(text)).tolist() == library_ids(text)


def test_recent_unicode_characters_encode_across_chunk_boundaries(spark, library_ids):
    texts = [
        "\u088f's",
        "plain words, then a\u0c5c's 1\U00011de0're " * 9,
        "x\u088f" * 70 + "'d",
    ]
    documents_df = table(spark, "doc_id bigint, text string", list(enumerate(texts)))
    chunking = ChunkingConfig(chunk_chars=16, overlap_chars=4)
    actual = collect_sorted(
        encode_texts(documents_df, vocabulary_path(RANKS_FILE), chunking)
    )
    assert [list(ids) for _, ids in actual] == list(map(library_ids, texts))


def test_pattern_without_unicode_properties_is_used_unchanged():
    assert PreTokenizer(r"\S+|\s+").findall("a\u088f  b") == ["a\u088f", "  ", "b"]
