"""Tests that range-partitioned operations match the same operations on a globally sorted list."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floodgauge.llm import batches
from floodgauge.llm.frames import bounded_sample, pack, unpack
from floodgauge.llm.ranges import SortedRanges
from floodgauge.session import session_settings
from tests.builders import collect_sorted, table


def test_offsets_and_neighbours_span_range_boundaries_with_skewed_key(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "", "hot", "hot", "hot", '"é']), n, n % 4)
        for n in range(200)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    df = table(spark, "key string, id bigint, weight int", rows)
    weight = F.col("weight")
    ranges = SortedRanges.of(df, "key", "id", weight=weight)
    assert ranges.count == 3 and max(ranges.weights) < 0.4 * sum(ranges.weights)

    ids = [row[1] for row in sorted_rows]
    offsets = accumulate((row[2] for row in sorted_rows), initial=0)
    actual_df = ranges.with_offset(df, "offset", weight)
    assert collect_sorted(actual_df, "id", "offset") == sorted(zip(ids, offsets))

    neighbour_cols = {
        "last": F.lag("id").over(ranges.window),
        "next": F.lead("id").over(ranges.window),
    }
    actual_df = (
        ranges.deal_with_neighbours(df)
        .withColumns(neighbour_cols)
        .where("NOT borrowed")
    )
    assert collect_sorted(actual_df, "id", *neighbour_cols) == sorted(
        zip(ids, [None, *ids], [*ids[1:], None])
    )


@pytest.mark.parametrize(
    "runs", [(90,), (1, 88, 1), (40, 3, 47), (10, 10, 30, 1, 1, 38)], ids=str
)
def test_ranges_replicate_nearest_rows_outside_runs_of_equal_values(spark, runs):
    kinds = [
        (None, "a")[run_index % 2]
        for run_index, length in enumerate(runs)
        for _ in range(length)
    ]
    df = table(spark, "id bigint, kind string", enumerate(kinds))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        ranges = SortedRanges.of(df, "id", "kind")
    expected = []
    for range_id, (first, last) in enumerate(zip(ranges.firsts, ranges.lasts)):
        preceding_ids = [n for n in range(first["id"]) if kinds[n] != first["kind"]]
        following_ids = [
            n for n in range(last["id"], len(kinds)) if kinds[n] != last["kind"]
        ]
        expected += [(range_id, n) for n in preceding_ids[-1:] + following_ids[:1]]
    partitioned_df = ranges.deal_with_neighbours(df)
    assert (
        ranges.count == 9
        and collect_sorted(partitioned_df.where("borrowed"), "range", "id") == expected
    )


def test_ranges_are_balanced_by_size_and_count_each_row_once(spark):
    size = F.when(F.col("id") >= 900, 100_000).when(F.col("id") >= 10, 5)
    counts = SortedRanges.of(spark.range(1000), "id", size=size).weights
    assert sum(counts) == 1000 and counts[0] > 900 and max(counts[1:]) < 50


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), F.col("id"), 20) for n in (1, 7)
    )
    assert (
        collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)
        and single_partition_df.count() == 20
    )


def test_pack_and_unpack_handle_dotted_and_conflicting_column_names(spark):
    df = table(spark, "row int, `a.b` int, Slot int", [(1, 2, 3)])
    unpacked_df = unpack(pack(df, slot=F.col("row") + 8), "slot")
    assert unpacked_df.columns == ["row", "a.b", "slot"] and unpacked_df.collect() == [
        (1, 2, 9)
    ]


def test_slices_respect_byte_limit_except_for_single_oversized_rows(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 100)
    texts = ["x" * size for size in (10, 500, 30, 30, 30, 0, 90)]
    chunks = list(batches.slice_by_bytes(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)
