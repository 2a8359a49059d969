"""Tests for Hilbert sharding: curve adjacency, shard balance and data skipping."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from floodgauge.llm import hilbert, reports
from tests.builders import at, collect_sorted, table
from tests.llm.samples import read_recorded_rows


def assert_balanced_contiguous_shards(assignments, num_shards):
    """Assert that ``(shard, slot)`` pairs, in curve order, form balanced, contiguous shards."""
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    grid = [(16 * x + y, f"name{x:02}", 3.0**y) for x in range(16) for y in range(16)]
    df = table(spark, "doc_id bigint, name string, size double", grid)
    output_dir = str(tmp_path)
    written_df = hilbert.write_shards(
        df, output_dir, ["name", "size"], shards=16, bits=4
    )
    cells = np.divmod(np.arange(256), 16)
    assert collect_sorted(written_df, "doc_id", "curve") == list(
        enumerate(hilbert.hilbert_index(cells, 4))
    )
    bounds = {"name": ("name05", "name06"), "size": (1.0, 20.0)}
    for column in bounds:
        assert (
            len(
                hilbert.find_matching_shards(
                    spark, output_dir, {column: bounds[column]}
                )
            )
            == 4
        )
    assert len(hilbert.find_matching_shards(spark, output_dir, bounds)) == 1
    expected = [(16 * x + y,) for x in (5, 6) for y in range(3)]
    assert (
        collect_sorted(hilbert.read_bounding_box(spark, output_dir, bounds), "doc_id")
        == expected
    )


@pytest.mark.parametrize("shards", [7, 500])
def test_shards_are_balanced_with_skew_nulls_and_duplicates(spark, shards):
    schema = "doc_id bigint, lang string, ratio double, seen timestamp, text string, shard string"
    rows = [(n, "en", 1.0, at(0), None, "old") for n in range(90)]
    rows += [
        (None, None, None, None, ""),
        (1, "en", 1.0, at(0)),
        (99, "", math.nan, at(0.000001)),
    ]
    rows += [(98, "é", math.inf, at(-9), "x" * 10**6), (97, None, -0.0, None)]
    input_df = table(spark, schema, rows)
    sharded_df = hilbert.assign_shards(input_df, ["lang", "ratio", "seen"], shards)
    assignments = collect_sorted(sharded_df, "curve", "doc_id", "shard", "slot")
    assert_balanced_contiguous_shards([row[2:] for row in assignments], shards)
    assert collect_sorted(
        sharded_df.drop("curve", "shard", "slot"), "doc_id", "lang", "seen", "text"
    ) == (collect_sorted(input_df, "doc_id", "lang", "seen", "text"))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    empty_df = table(spark, "doc_id bigint, lang string", [])
    assert hilbert.write_shards(empty_df, str(tmp_path), ["lang"], 4).collect() == []
    assert (
        hilbert.read_bounding_box(spark, str(tmp_path), {"lang": ("a", "z")}).collect()
        == []
    )


def test_recorded_documents_round_trip_through_balanced_shards(spark, corpus_dir):
    shards_df = reports.document_shards(spark, corpus_dir)
    texts = sorted(
        (d["doc_id"], d["text"].encode())
        for d in read_recorded_rows(corpus_dir, "documents")
    )
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted(shards_df, "doc_id", "size", "text_crc32") == expected
    assignments = collect_sorted(shards_df, "curve", "doc_id", "shard", "slot")
    assert_balanced_contiguous_shards([row[2:] for row in assignments], 40)
