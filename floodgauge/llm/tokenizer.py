"""Text encoding with a ``tokenizers`` file, and broadcasting of vocabulary files to executors."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodgauge.llm.batches import slice_by_bytes
from floodgauge.llm.frames import text_or_empty

WORD_CACHE_SIZE = 400_000
_WORD_BATCH_SIZE = 4096
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_VISIBLE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the vocabulary bytes from a local path or URI, so executors need no local copy."""
    filesystem, file_path = FileSystem.from_uri(
        path if "://" in path else os.path.abspath(path)
    )
    with filesystem.open_input_file(file_path) as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts with ``tokenizers``, without adding special tokens, truncating or padding.

    With a byte-level pre-tokenizer, tokens never span word boundaries, so each distinct word is
    encoded once and cached. This gives the same ids several times faster. Texts that contain an
    added token, and all other tokenizers, fall back to encoding the full text directly.
    """

    def __init__(self, tokenizer_json: bytes, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = specials_as_text
        self.by_word = _splits_at_word_boundaries(json.loads(tokenizer_json))
        added_tokens = self.library.get_added_tokens_decoder().values()
        self._added = "|".join(re.escape(token.content) for token in added_tokens)
        vocabulary = self.library.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token[:1] == _BYTE_LEVEL_SPACE
            ]
        ] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as a uint32 array. ``texts`` must not contain nulls."""
        if not self.by_word:
            packed, fallback_indices = [b""] * len(texts), range(len(texts))
        elif self._added:
            has_added_token = pc.match_substring_regex(texts, self._added)
            packed, fallback_indices = (
                self._by_words(texts),
                pc.indices_nonzero(has_added_token).to_pylist(),
            )
        else:
            packed, fallback_indices = self._by_words(texts), []
        for index in fallback_indices:
            (packed[index],) = self._packed([texts[index].as_py()])
        return [np.frombuffer(ids, np.uint32) for ids in packed]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = _split_into_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only cache misses.

        Frequent words appear early, so cache entries are never evicted.
        """
        word_array = words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, word_array), object, len(word_array))
        misses = np.flatnonzero(np.equal(packed, None))
        is_alpha = pc.match_substring_regex(words.take(misses), r"^ \pL+$")
        is_alpha = is_alpha.to_numpy(zero_copy_only=False)
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]
        for indices, encode in (
            (alpha_misses, self._in_one_go),
            (other_misses, self._packed),
        ):
            for start in range(0, len(indices), _WORD_BATCH_SIZE):
                batch = indices[start : start + _WORD_BATCH_SIZE]
                packed[batch] = np.fromiter(
                    encode(word_array[batch].tolist()), object, len(batch)
                )
        to_cache = misses[: max(WORD_CACHE_SIZE - len(self._known), 0)]
        self._known.update(
            entry
            for entry in zip(word_array[to_cache], packed[to_cache])
            if len(entry[0]) < 32
        )
        return pa.array(packed, pa.binary())

    def _in_one_go(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed alphabetic words as one text, then split the ids by word."""
        (packed,) = self._packed(["".join(words)])
        word_offsets = 4 * np.flatnonzero(
            self._opens_word[np.frombuffer(packed, np.uint32)]
        )
        return [
            packed[start:end]
            for start, end in pairwise([*word_offsets.tolist(), len(packed)])
        ]

    def _packed(self, texts: list[str]) -> list[bytes]:
        encodings = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def resident(model: Callable, *arguments: object):
    """Return ``model(*arguments)``, cached across tasks. A worker caches one model at a time."""
    return model(*arguments)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Return the number of tokens in the full text, or zero for null."""
    vocabulary_broadcast = broadcast_vocabulary(spark, tokenizer_file)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encode = resident(TextEncoder, vocabulary_broadcast.value, False).encode
        return pa.array(
            [len(ids) for chunk in slice_by_bytes(texts) for ids in encode(chunk)],
            pa.int64(),
        )

    return count_tokens(text_or_empty(text))


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
    )


def _split_into_words(texts: pa.Array) -> pa.ListArray:
    """Split the texts at guaranteed pre-token boundaries, without copying them.

    Splits fall between an ASCII letter and a following ASCII non-letter, and at the last space or
    newline before a visible character. A newline is not part of the next word, so there is also a
    split after it.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets - text_offsets[0]] = True
    separators = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    separators = separators[_IS_VISIBLE[data[separators + 1]]]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    is_letter = _IS_LETTER[data]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    word_offsets = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
