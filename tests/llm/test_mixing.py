"""Tests for source mixing.

Token budgets are checked against hand-computed hierarchies and an iterative reference
implementation. Document selection is checked against a sorted list.
"""

import random
from collections import Counter, defaultdict

import pytest

from floodgauge.llm import corpus, reports
from floodgauge.llm.mixing import Level, Recipe, allocate_leaf_budgets, mix_sources
from floodgauge.session import session_settings
from tests.builders import collect_sorted, table

SCHEMA = "doc_id bigint, lang string, source string, tokens bigint, path string, epoch string"
TOKENS = "tokens"


def collect_budgets(spark, sizes, recipe):
    leaves_df = table(spark, "path array<string>, tokens bigint", sizes.items())
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe).collect()
    }


def reference_budgets(budget, sizes, weights, depth=0):
    """Allocate by weight, iteratively redistributing the surplus from children at capacity."""
    if depth == len(next(iter(sizes))):
        return {next(iter(sizes)): budget}
    children = defaultdict(dict)
    for path, size in sizes.items():
        children[path[depth]][path] = size
    allocated = dict.fromkeys(children, 0.0)
    for _ in children:
        unsaturated = [
            name for name in children if allocated[name] < sum(children[name].values())
        ]
        rate = (budget - sum(allocated.values())) / (
            sum(weights[name] for name in unsaturated) or 1
        )
        for name in unsaturated:
            allocated[name] = min(
                allocated[name] + rate * weights[name], sum(children[name].values())
            )
    child_budgets = [
        reference_budgets(allocated[name], children[name], weights, depth + 1)
        for name in children
    ]
    return {path: value for budgets in child_budgets for path, value in budgets.items()}


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    levels = [Level("lang", {"xx": 0}), Level("source", {("fr", "b"): 3})]
    sizes = {
        ("en", "a"): 10,
        ("en", "b"): 140,
        ("fr", "a"): 900,
        ("fr", "b"): 900,
        ("xx", "a"): 9,
    }
    small_budgets = collect_budgets(spark, sizes, Recipe(levels, tokens=200))
    assert [small_budgets[path] for path in sizes] == [10, 90, 25, 75, 0]
    large_budgets = collect_budgets(
        spark, sizes, Recipe(levels, tokens=700, max_epochs=2)
    )
    assert [large_budgets[path] for path in sizes] == [20, 280, 100, 300, 0]


def test_budgets_match_iterative_reference(spark):
    rng = random.Random(0)
    weights = {name: rng.choice([0.1, 1, 1, 5]) for name in "ABCabcd12345"}
    paths = [
        (d, lang, s)
        for d in "ABC"
        for lang in "abcd"
        for s in "12345"
        if rng.random() < 0.6
    ]
    sizes = {path: int(10 ** rng.uniform(0, 5)) for path in paths}
    actual = collect_budgets(
        spark, sizes, Recipe([Level(c, weights) for c in "xyz"], share=0.6)
    )
    assert actual == pytest.approx(
        reference_budgets(0.6 * sum(sizes.values()), sizes, weights), abs=0.51
    )


def test_surplus_from_many_small_sources_is_redistributed_to_large_sources(spark):
    sizes = {(f"small{n}",): 1 + n % 3 for n in range(3000)} | {
        ("a",): 9000,
        ("b",): 9000,
    }
    actual = collect_budgets(
        spark, sizes, Recipe([Level("source", {"b": 3})], tokens=10_000)
    )
    assert actual == sizes | {("a",): 1000, ("b",): 3000}


def test_each_leaf_selects_shortest_prefix_that_meets_budget(spark):
    sources = ["hot"] * 8 + ["rare", None]
    rows = [(n, "en", sources[n % 10], 1 + n * 7 % 23) for n in range(300)]
    documents_df = table(spark, SCHEMA, rows)
    levels = [Level("lang"), Level("source")]
    columns = ("source", "epoch", "draw", "doc_id", "tokens")
    candidates = mix_sources(
        documents_df, Recipe(levels, share=9, max_epochs=3), TOKENS
    )
    candidates, expected, tokens_by_source = (
        collect_sorted(candidates, *columns),
        [],
        Counter(),
    )
    for candidate in candidates:
        if tokens_by_source[candidate[0]] < 900:
            expected.append(candidate)
            tokens_by_source[candidate[0]] += candidate[-1]
    orders = [
        [row[3] for row in candidates if row[:2] == ("rare", epoch)]
        for epoch in range(3)
    ]
    assert (
        len(candidates) == 900
        and orders[0] != orders[1]
        and sorted(orders[0]) == sorted(orders[1])
    )
    assert {row[1] for row in expected} == {0, 1, 2}
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5}):
        mixed_df = mix_sources(
            documents_df.repartition(4), Recipe(levels, 2700, max_epochs=3), TOKENS
        )
        assert collect_sorted(mixed_df, *columns) == expected
    reseeded_df = mix_sources(
        documents_df, Recipe(levels, 2700, max_epochs=3, seed=1), TOKENS
    )
    assert collect_sorted(reseeded_df, "doc_id") != sorted(
        (row[3],) for row in expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "en", "twins", 5, "kept"),
        (1, "en", "twins", 5, "kept"),
        (None, None, None, 1),
    ]
    rows += [
        (2, "en", "giant", 10**12),
        (3, "en", "blank", None),
        (4, "en", "blank", -5),
    ]
    documents_df = table(spark, SCHEMA, rows)
    recipe = Recipe([Level("source")], tokens=7)
    mixed_df = mix_sources(documents_df, recipe, TOKENS, with_order=False)
    assert collect_sorted(mixed_df) == collect_sorted(table(spark, SCHEMA, rows[:4]))
    assert mix_sources(table(spark, SCHEMA, []), corpus.RECIPE, TOKENS).collect() == []


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="weights"):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError, match="recipe"):
        Recipe([Level("lang")], max_epochs=0)


def test_recorded_corpus_mixture_matches_target_weights(spark, corpus_dir):
    mixed_pdf = reports.source_mixture(spark, corpus_dir).toPandas()
    for column, level in (("domain", corpus.DOMAINS), ("lang", corpus.LANGUAGES)):
        token_shares = (
            mixed_pdf.groupby(column).n_tokens.sum() / mixed_pdf.n_tokens.sum()
        )
        assert token_shares.to_dict() == pytest.approx(level.weights, abs=0.04)
    assert (
        set(mixed_pdf.epoch) == {0, 1}
        and not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    )
