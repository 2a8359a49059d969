"""Longest common subsequence (LCS) of two sequences in linear space.

Matches are found with Hirschberg's algorithm. Rows of the LCS length table are computed one block
of columns at a time, using an integer as a bit vector (Crochemore, Iliopoulos, Pinzon and Reid,
"A Fast and Practical Bit-Vector Algorithm for the Longest Common Subsequence Problem").
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate
from operator import add

BLOCK_COLUMNS = 4096


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence, in ascending order."""
    common = set(left) & set(right)
    rows = [position for position, value in enumerate(left) if value in common]
    matched = _align(
        [left[row] for row in rows], [value for value in right if value in common]
    )
    return [rows[position] for position in matched]


def _align(left: list, right: list) -> list[int]:
    """Match the common prefix and suffix, then align the remaining middle section."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    middle = _align_halves(
        left[prefix_len:end], right[prefix_len : len(right) - suffix_len]
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(end, len(left)),
    ]


def _common_prefix_length(left: list, right: list) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _align_halves(left: list, right: list) -> list[int]:
    """Halve ``left``, split ``right`` to maximise the total LCS length, and align each pair."""
    if not left or not right:
        return []
    if len(left) == 1:
        return [0] if left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    totals = list(map(add, forward, reversed(backward)))
    split = totals.index(max(totals))
    second_half = _align(left[mid:], right[split:])
    return _align(left[:mid], right[:split]) + [
        mid + position for position in second_half
    ]


def _lcs_lengths(left: list, right: list) -> list[int]:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    A set bit in ``no_gain`` marks a column of ``right`` that does not increase that length.
    """
    carries, gains = [0] * len(left), []
    for start in range(0, len(right), BLOCK_COLUMNS):
        block = right[start : start + BLOCK_COLUMNS]
        match_masks = defaultdict(int)
        for column, value in enumerate(block):
            match_masks[value] |= 1 << column
        no_gain = block_mask = (1 << len(block)) - 1
        for row, value in enumerate(left):
            if (matched := no_gain & match_masks.get(value, 0)) or carries[row]:
                total = no_gain + matched + carries[row]
                carries[row] = total >> len(block)
                no_gain = (total | (no_gain - matched)) & block_mask
        gains += reversed(f"{block_mask ^ no_gain:0{len(block)}b}")
    return list(accumulate(map(int, gains), initial=0))
