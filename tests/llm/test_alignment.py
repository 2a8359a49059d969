"""Tests for the bit-parallel longest common subsequence (LCS) against the textbook recursion."""

import random
from bisect import bisect_left
from functools import cache
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from floodgauge.llm import alignment
from floodgauge.llm.alignment import longest_common_subsequence

LINES = st.lists(st.integers(0, 5), max_size=25)


@settings(database=None, deadline=None, max_examples=500)
@given(LINES, LINES, st.sampled_from([1, 3, 8, alignment.BLOCK_COLUMNS]))
def test_alignment_is_a_longest_common_subsequence(left, right, block_columns):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    with patch.object(alignment, "BLOCK_COLUMNS", block_columns):
        positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


def test_lcs_of_large_permutation_is_longest_increasing_subsequence():
    shuffled = random.Random(0).sample(range(20_000), 20_000)
    lis_tails = []
    for value in shuffled:
        index = bisect_left(lis_tails, value)
        lis_tails[index : index + 1] = [value]
    matched = [
        shuffled[position]
        for position in longest_common_subsequence(shuffled, range(20_000))
    ]
    assert matched == sorted(matched) and len(matched) == len(lis_tails)
