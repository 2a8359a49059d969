"""Text style features in the range 0 to 1. All except ``brevity`` are normalized for length."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from floodgauge.llm.batches import values_of

# Repetition is measured in windows of this many words, as any long text repeats itself.
WINDOW_WORDS = 256

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "line_breaks": b"\n",
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "exclamations": b"!?",
    "symbols": bytes(
        set(string.punctuation.encode()) - set(f"{_SENTENCE_MARKS}!?".encode())
    ),
    "non_ascii": bytes(range(128, 256)),
}
_MEMBERSHIP = np.array(
    [[b in members for b in range(256)] for members in _BYTE_CLASSES.values()]
)

FEATURES = (
    *_BYTE_CLASSES,
    "commonest_byte",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "plain_words",
    "brevity",
)


def compute_text_features(text: bytes) -> list[float]:
    """Compute the ``FEATURES`` of an entire UTF-8 text."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    top_word_repeats = repeated_words = repeated_trigrams = 0
    for start in range(0, len(words), WINDOW_WORDS):
        window = words[start : start + WINDOW_WORDS]
        word_counts = Counter(window)
        top_word_repeats += max(word_counts.values()) - 1
        repeated_words += len(window) - len(word_counts)
        repeated_trigrams += len(window[2:]) - len(
            set(zip(window, window[1:], window[2:]))
        )
    byte_stats = [*(_MEMBERSHIP @ byte_counts).tolist(), max(byte_counts.max() - 1, 0)]
    word_stats = [
        top_word_repeats,
        sum(map(eq, words, words[1:])),
        repeated_words,
        repeated_trigrams,
    ]
    return [
        *(count / max(len(text), 1) for count in byte_stats),
        *(count / max(len(words), 1) for count in word_stats),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        sum(map(bytes.isalpha, words)) / max(len(words), 1),
        1 / math.sqrt(1 + len(words)),
    ]


def text_features(text: Column) -> Column:
    """Return ``compute_text_features`` as an array column, treating null as empty text."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_features(text or b"") for text in values_of(texts)],
            pa.list_(pa.float32()),
        )

    return features(text.cast("binary"))
