"""Test SimHash grouping against bitwise reference fingerprints and an all-pairs comparison."""

import re

import numpy as np
import pytest
import xxhash

from floodgauge.llm import reports
from floodgauge.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    group_near_duplicates,
)
from floodgauge.llm.vantage_tree import (
    LEAF_ROWS,
    Shard,
    hamming,
    find_candidate_leaves,
    build_spanning_edges,
)
from tests.builders import collect_sorted, table
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose, read_recorded_rows

SCHEMA = "doc_id bigint, text string, fingerprint string, key int, copy int"


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints():
    """Generate isolated fingerprints, chains with steps of 1-4 bits, and one dense cluster."""
    rng, points = np.random.default_rng(0), set()

    def flip_bits(point, num_bits):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(64, num_bits, replace=False)
        )

    for point in rng.integers(0, 2**64, 500, np.uint64).tolist():
        for _ in range(rng.choice([1, 1, 6])):
            points.add(point := flip_bits(point, rng.integers(1, 5)))
    points.update(flip_bits(2**63, rng.integers(4)) for _ in range(900))
    return np.array(sorted(points), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b a b", make_prose(0, 70_000)], ids=range(13)
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(
        (text or "").encode(), 3
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("bits", [0, 3, 7])
def test_tree_finds_all_close_pairs_and_prunes_leaves(bits):
    points = make_clustered_fingerprints()
    shard = Shard(points)
    actual = sorted(pair for block in shard.pairs(points, bits) for pair in zip(*block))
    assert actual == sorted(zip(*np.nonzero(hamming(points[:, None], points) <= bits)))
    visits = sum(
        len(rows) for _, rows, _ in find_candidate_leaves(shard.tree, points, bits)
    )
    assert visits < 0.8 * len(points) * len(shard.leaves)


@pytest.mark.parametrize("bits", [0, 1, 3, 20, 64])
def test_self_join_finds_all_close_pairs_in_either_order(bits):
    points = make_clustered_fingerprints()
    actual = np.zeros((len(points), len(points)), bool)
    for left, right in Shard(points).pairs(points, bits, np.zeros_like(points)):
        actual[left, right] = actual[right, left] = True
    assert np.array_equal(actual, hamming(points[:, None], points) <= bits)


def test_tree_splits_points_that_differ_in_only_one_lane():
    shard = Shard(np.arange(-2000, 2000) << 52)
    assert sorted(np.concatenate(shard.leaves)) == list(range(4000))
    assert max(map(len, shard.leaves)) <= LEAF_ROWS


def test_distance_lower_bounds_are_valid_and_prune_most_leaves_of_large_tree():
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 2**17)
    shard = Shard(points)
    queries = points[:200]
    visits = 0
    for leaf, rows, bounds in find_candidate_leaves(
        shard.tree, queries, 3, np.zeros_like(queries)
    ):
        min_distances = hamming(queries[rows, None], points[shard.leaves[leaf]]).min(
            axis=1
        )
        assert (hamming(bounds, 0) <= min_distances).all()
        visits += len(rows)
    assert visits < 0.025 * len(queries) * len(shard.leaves)


def test_spanning_edges_preserve_components_across_shards(spark):
    points = make_clustered_fingerprints()
    close_pairs = points[np.argwhere(hamming(points[:, None], points) <= 3)].tolist()
    fingerprints_df = table(
        spark, "fingerprint bigint", [(point,) for point in points.tolist()]
    )
    edges = collect_sorted(build_spanning_edges(fingerprints_df, 3, shard_rows=120))
    assert reference_components(points.tolist(), edges) == reference_components(
        points.tolist(), close_pairs
    )
    assert len(edges) < len(close_pairs) / 4


def brute_force_groups(texts):
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    close_pairs = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    component_ids = reference_components(hashes, close_pairs)
    return sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in hashes.items()
    )


def test_recorded_document_groups_match_brute_force(spark, corpus_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_recorded_rows(corpus_dir, "documents")
    ]
    assert collect_sorted(
        reports.near_duplicates(spark, corpus_dir)
    ) == brute_force_groups(texts)


def test_near_duplicate_grouping_is_transitive(spark):
    words = make_prose(5, 1200).split()
    texts = [(shift, " ".join(words[shift : shift + 1000])) for shift in range(200)]
    expected = brute_force_groups(texts)
    actual = collect_sorted(
        group_near_duplicates(table(spark, SCHEMA, texts)), "doc_id", "component_id"
    )
    assert actual == [(doc_id, component_id) for doc_id, _, component_id in expected]
    diffs = [
        int(digest, 16) ^ int(expected[component_id][1], 16)
        for _, digest, component_id in expected
    ]
    assert max(diff.bit_count() for diff in diffs) > 3


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = make_prose(1, 30_000)
    duplicate_text = make_prose(2)
    unique_text = make_prose(3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, long_text + " end"),
        (4, long_text.upper(), "kept", 7, 7),
    ]
    rows += [
        (6, duplicate_text),
        (6, duplicate_text),
        (None, duplicate_text),
        (None, unique_text),
        (5, make_prose(4)),
    ]
    documents_df = table(spark, SCHEMA, rows)
    assert collect_sorted(
        group_near_duplicates(documents_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 6), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (5, 4), (5, 5), (6, 6), (6, 6)],
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        table(spark, SCHEMA, [rows[i] for i in (0, 4, 5, 8, 9)])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, SCHEMA, [])).collect() == []
