"""Byte-level BPE that parallelises the tokenisation of long texts across tasks.

Pre-tokenisation is the expensive step. It runs left to right but is stateless: once two scans
share a boundary, all their later boundaries match. Each text is therefore split into overlapping
chunks that are pre-tokenised independently and merged where their boundaries resynchronise. The
pre-tokens are then encoded. Single-chunk texts need no merge and no shuffle.
"""

import base64
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.llm.batches import map_rows, values_of
from floodgauge.llm.frames import text_or_empty
from floodgauge.llm.splitter import PreTokenizer
from floodgauge.llm.tokenizer import WORD_CACHE_SIZE, resident, broadcast_vocabulary
from floodgauge.session import shuffle_partitions

# The pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The end of a chunk can truncate its last pre-token and change the previous one, as in "'r|e".
UNSTABLE_PRETOKENS = 2

_CHUNK_SCHEMA = "doc_id bigint, digest binary, start bigint, text string"


@dataclass(frozen=True)
class ChunkingConfig:
    """Pre-tokenisation settings. ``chunk_chars`` and ``overlap_chars`` do not affect the output.

    ``pattern`` must match at every position and contain no capture groups or lookbehinds.
    """

    pattern: str = SPLIT_PATTERN
    chunk_chars: int = 16_384
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if self.chunk_chars < 1 or self.overlap_chars < 0:
            raise ValueError(
                "chunk_chars must be positive and overlap_chars not negative"
            )


class Vocabulary(dict):
    """A mapping from pre-tokens to packed token ids, using the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks_data: bytes):
        lines = map(bytes.split, ranks_data.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._merge = tiktoken.Encoding(
            "one piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, pre_token: str) -> bytes:
        ids = array("i", self._merge(pre_token)).tobytes()
        if len(self) < WORD_CACHE_SIZE and len(pre_token) < 32:
            self[pre_token] = ids
        return ids

    def encode(self, pre_tokens: Iterable[str]) -> np.ndarray:
        """Apply BPE merges to each pre-token separately and return the concatenated token ids."""
        return np.frombuffer(b"".join(map(self.__getitem__, pre_tokens)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes | None:
        """Return the concatenated token bytes, or None if any id is unknown."""
        try:
            return b"".join(map(self.tokens.__getitem__, ids))
        except KeyError:
            return None


def find_stable_boundaries(chunk: str, splitter: PreTokenizer) -> bytes:
    """Return a bitmap of the pre-token starts in ``chunk`` that subsequent text cannot change."""
    lengths = list(map(len, splitter.findall(chunk)))[:-UNSTABLE_PRETOKENS]
    is_boundary = np.zeros(len(chunk), bool)
    is_boundary[np.cumsum([0, *lengths])] = True
    return np.packbits(is_boundary).tobytes()


def merge_chunk_pretokens(
    text: str, chunks: Iterable[tuple[int, bytes]], splitter: PreTokenizer
) -> Iterator[list[str]]:
    """Yield batches of pre-tokens, given each chunk's offset and ``find_stable_boundaries`` bitmap.

    A chunk's last boundary lies in the overlap and is almost always shared with the next chunk.
    When it is not, e.g. for a pre-token longer than the overlap, ``text`` is scanned sequentially
    until a shared boundary is reached.
    """
    position = 0
    for start, bitmap in chain(chunks, [(len(text), b"\x80")]):
        stable = (
            start + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        ).tolist()
        offsets = [position]
        while (i := bisect_left(stable, offsets[-1])) < len(stable) and stable[
            i
        ] != offsets[-1]:
            offsets.append(splitter.match(text, offsets[-1]).end())
        offsets += stable[i + 1 :]
        position = offsets[-1]
        yield [text[begin:end] for begin, end in pairwise(offsets)]


def encode_texts(
    documents: DataFrame,
    ranks_file: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each text, identical to unchunked encoding.

    No special tokens are added. Null or empty text gives an empty array. Null document ids and
    duplicate rows or ids are preserved. Other columns are ignored; empty input returns no rows.
    """
    texts = documents.select(id_column, text_column)
    return _encode(texts, ranks_file, chunking, lambda ids, _: (ids,), "ids array<int>")


def decode_to_bytes(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """Decode an array of token ids to raw bytes; a slice of ids may end mid-character.

    Returns null if the array is null or contains a null or unknown id.
    """
    ranks_data = broadcast_vocabulary(spark, ranks_file)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        decode = resident(Vocabulary, ranks_data.value).decode
        texts = [None if ids is None else decode(ids) for ids in values_of(id_lists)]
        return pa.array(texts, pa.binary())

    return decode_ids(ids)


def round_trip(
    documents: DataFrame,
    ranks_file: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_to_bytes`` in one pass, using half the Python workers.

    Returns ``doc_id``, ``packed_ids`` as little-endian unsigned 32-bit integers, and ``decoded``.
    """

    def pack_and_decode(ids: np.ndarray, vocabulary: Vocabulary) -> tuple:
        return ids.astype("<u4").tobytes(), vocabulary.decode(ids.data)

    texts = documents.select(id_column, text_column)
    return _encode(
        texts,
        ranks_file,
        chunking,
        pack_and_decode,
        "packed_ids binary, decoded binary",
    )


def _encode(
    texts: DataFrame,
    ranks_file: str,
    chunking: ChunkingConfig,
    to_output: Callable[[np.ndarray, Vocabulary], tuple],
    output_schema: str,
) -> DataFrame:
    """Encode (id, text) rows into ``doc_id`` and the ``output_schema`` columns of ``to_output``."""
    spark = texts.sparkSession
    chunk_chars = chunking.chunk_chars
    window_chars = chunk_chars + chunking.overlap_chars
    ranks_data = broadcast_vocabulary(spark, ranks_file)
    splitter = PreTokenizer(chunking.pattern)

    def encode_document(doc_id: int, batches: Iterable[list[str]]) -> tuple:
        vocabulary = resident(Vocabulary, ranks_data.value)
        return doc_id, *to_output(
            np.concatenate(list(map(vocabulary.encode, batches))), vocabulary
        )

    def encode_single_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            encode_document(doc_id, [splitter.findall(text)]) for doc_id, text in rows
        )

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            digest = xxhash.xxh3_128_digest(text.encode())
            for start in range(0, len(text), chunk_chars):
                yield doc_id, digest, start, text[start : start + window_chars]

    def pre_tokenise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *chunk_key, chunk in rows:
            yield *chunk_key, chunk[:chunk_chars], find_stable_boundaries(
                chunk, splitter
            )

    def merge_and_encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _), group in groupby(rows, lambda row: row[:2]):
            chunk_texts, bitmaps, n_copies = {}, {}, 0
            for _, _, start, chunk_text, bitmap in group:
                chunk_texts[start], bitmaps[start] = chunk_text, bitmap
                n_copies += start == 0
            batches = merge_chunk_pretokens(
                "".join(chunk_texts.values()), bitmaps.items(), splitter
            )
            yield from [encode_document(doc_id, batches)] * n_copies

    texts = texts.toDF("doc_id", "text").select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    is_long = F.length("text") > chunk_chars
    n_partitions = shuffle_partitions(spark)
    chunks = map_rows(texts.where(is_long), split_into_chunks, _CHUNK_SCHEMA)
    repartitioned = chunks.repartition(n_partitions, "doc_id", "digest", "start")
    chunks_by_doc = (
        map_rows(repartitioned, pre_tokenise, f"{_CHUNK_SCHEMA}, marks binary")
        .repartition(n_partitions, "doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest", "start")
    )
    schema = f"doc_id bigint, {output_schema}"
    encoded_short = map_rows(texts.where(~is_long), encode_single_chunks, schema)
    return encoded_short.unionByName(map_rows(chunks_by_doc, merge_and_encode, schema))
