"""Pre-tokenization that splits text exactly as ``tiktoken`` does.

``tiktoken`` does not expose its matches, so ``regex`` does the splitting. The two libraries may use
different Unicode versions, and then disagree on whether a newer character is a letter or digit.
"""

import re
from functools import cache

import numpy as np
import regex
import tiktoken

_PROPERTY = re.compile(r"\\[pP]\{\w+\}")


class PreTokenizer:
    """A regex pre-tokenizer that uses ``tiktoken``'s definitions of Unicode properties."""

    def __init__(self, pattern: str):
        self._plain = self._amended = regex.compile(pattern)
        self._disputed = None
        if code_points := sorted(
            {c for name in _PROPERTY.findall(pattern) for c in _disputed(name)}
        ):
            self._amended = regex.compile(
                _PROPERTY.sub(_patch_unicode_property, pattern), regex.VERSION1
            )
            self._disputed = re.compile(
                rf"[\U{code_points[0]:08x}-\U0010ffff](?<={_to_character_class(code_points)})"
            )

    def findall(self, text: str) -> list[str]:
        """Return all pre-tokens, using the slower, patched pattern only if the text needs it."""
        needs_patch = (
            self._disputed and not text.isascii() and self._disputed.search(text)
        )
        return (self._amended if needs_patch else self._plain).findall(text)

    def match(self, text: str, position: int) -> regex.Match:
        """Match the pre-token that starts at ``position``."""
        return self._amended.match(text, position)


@cache
def _disputed(name: str) -> list[int]:
    """Return the code points that have the given Unicode property in only one of the libraries.

    ``tiktoken`` skips text that its pattern does not match, so encoding with one token per byte
    yields exactly the characters that it considers to have the property.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        name, pat_str=f"{name}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    chunks = (all_chars[start : start + 256] for start in range(0, len(all_chars), 256))
    tiktoken_matches = b"".join(map(bytes, map(probe.encode_ordinary, chunks))).decode()
    return sorted(map(ord, set(tiktoken_matches) ^ set(regex.findall(name, all_chars))))


def _patch_unicode_property(name: re.Match) -> str:
    code_points = _disputed(name[0])
    return (
        f"[{name[0]}~~{_to_character_class(code_points)}]" if code_points else name[0]
    )


def _to_character_class(code_points: list[int]) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
