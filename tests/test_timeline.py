"""Sliced timelines match a sequential per-key reference, regardless of slice boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from floodgauge.operators import recurrence
from floodgauge.operators.asof import asof_join
from floodgauge.operators.ranking import (
    exact_percentiles,
    histogram,
    number_values,
    running_top_n,
)
from floodgauge.operators.recurrence import apply_recurrence
from floodgauge.operators.slicing import SLICES_PER_PARTITION, Slices
from floodgauge.operators.stretches import intervals
from floodgauge.operators.timeline import SLICE, Timeline
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import store_pass
from tests.builders import at, collect_sorted, table

SCHEMA = "key string, ts timestamp, seq bigint, value bigint"


def make_random_rows(num_rows, seed=0):
    """Generate distinct rows with tied timestamps, mostly null values, a hot key and a null key."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot"] * 5 + ["warm", None, None, f"cold{seq}"]),
            at(rng.randrange(num_rows // 4)),
            seq,
            rng.choice([None] * 6 + [rng.randrange(-50, 50)]),
        )
        for seq in range(num_rows)
    ]


def reference_histories(rows):
    """Yield each row's ``seq`` with the preceding, current and following values for its key."""
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1:3])), key=lambda r: r[0]
    ):
        group = list(group)
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            yield row[2], values[:index], values[index], values[index + 1 :]


def present(values):
    return [value for value in values if value is not None]


@pytest.mark.parametrize("count", [40, 600])
def test_window_operations_match_sequential_reference(spark, either_slicing, count):
    rows = make_random_rows(count)
    value = F.col("value")
    timeline = (
        Timeline.of(table(spark, SCHEMA, rows + rows[::7]), ["key"])
        .trailing(5, lambda window: {"recent": F.collect_list(value).over(window)})
        .running_sum(total=value)
        .max_before(record=value)
        .latest(last=value)
        .latest_before(previous=value)
        .upcoming(coming=value)
        .following(next=F.coalesce(value, F.lit(99)))
    )
    expected = [
        (
            seq,
            present([*before[-4:], current]),
            sum(present([*before, current])) if present([*before, current]) else None,
            max(present(before), default=None),
            [None, *present([*before, current])][-1],
            [None, *present(before)][-1],
            [*present([current, *after]), None][0],
            (99 if after[0] is None else after[0]) if after else None,
        )
        for seq, before, current, after in reference_histories(rows)
    ]
    columns = ("seq", "recent", "total", "record", "last", "previous", "coming", "next")
    assert collect_sorted(timeline.rows, *columns) == sorted(expected)


def test_chained_windows_share_one_lookback(spark, tiny_slices):
    rows = [(key, ts, seq, seq) for key, ts, seq, _ in make_random_rows(200)]
    timeline = (
        Timeline.of(table(spark, SCHEMA, rows), ["key"])
        .with_lookback(3)
        .trailing(2, lambda window: {"pair": F.first("value").over(window)})
        .trailing(3, lambda window: {"oldest": F.first("pair").over(window)})
    )
    expected = [
        (seq, [*before[-3:], current][0])
        for seq, before, current, _ in reference_histories(rows)
    ]
    assert collect_sorted(timeline.rows, "seq", "oldest") == sorted(expected)


def test_hot_key_with_single_timestamp_is_split_evenly(spark, tiny_slices):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(60_000).select(
        F.when(is_hot, -1).otherwise(F.col("id") % 500).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 0).otherwise(F.col("id"))).alias("ts"),
        F.col("id").alias("seq"),
    )
    timeline = Timeline.of(df, ["key"])
    max_slice_size = (
        timeline.sliced.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    slice_count = SLICES_PER_PARTITION * shuffle_partitions(spark)
    assert max_slice_size < 2 * 60_000 / slice_count
    assert len(timeline.slices.cut_keys) == 1
    assert timeline.slices.cut_count < slice_count


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, tiny_slices):
    rows = make_random_rows(100)
    timeline = Timeline.of(table(spark, SCHEMA, rows + [rows[3]] * 200), ["key"])
    result = timeline.trailing(3, lambda window: {"size": F.count("*").over(window)})
    assert timeline.slices.has_crowded_position
    expected = [
        (seq, min(len(before) + 1, 3))
        for seq, before, _, _ in reference_histories(rows)
    ]
    assert collect_sorted(result.rows, "seq", "size") == sorted(expected)


def test_small_and_empty_tables_are_not_split(spark):
    assert not Slices.fit(table(spark, SCHEMA, make_random_rows(600)), ["key"]).is_split
    assert not Slices.fit(table(spark, SCHEMA, []), ["key"]).is_split


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, either_slicing, forward):
    rows = make_random_rows(300)
    changes = [
        (key, ts, seq, seq) for key, ts, seq, _ in make_random_rows(240, seed=1)[:60]
    ]

    def find_asof_value(key, ts):
        candidates = sorted(
            (t, seq)
            for k, t, seq, _ in changes
            if key is not None and k == key and (t >= ts if forward else t <= ts)
        )
        return candidates[0 if forward else -1][1] if candidates else None

    joined = asof_join(
        table(spark, SCHEMA, rows).drop("value"),
        table(spark, SCHEMA, changes),
        ["key"],
        forward=forward,
    )
    expected = [(seq, find_asof_value(key, ts)) for key, ts, seq, _ in rows]
    assert collect_sorted(joined.rows, "seq", "value") == expected


def test_duplicates_are_removed_regardless_of_slice_size(spark, either_slicing):
    rows = make_random_rows(100)
    skewed_df = table(
        spark, SCHEMA, rows + [(*rows[3][:3], value) for value in range(200)]
    )
    changes = table(spark, SCHEMA, rows[:20]).withColumnRenamed("value", "change")
    for timeline in (
        asof_join(skewed_df, changes, ["key"]),
        Timeline.of(skewed_df, ["key"]).distinct(),
    ):
        assert collect_sorted(timeline.rows, "seq") == [(seq,) for seq in range(100)]


def test_non_decaying_recurrence_is_exact(spark, either_slicing):
    rows = [
        ("hot" if n % 8 == 0 else f"k{n // 2}", at(n), n, n % 7) for n in range(160)
    ]
    result = apply_recurrence(
        Timeline.of(table(spark, SCHEMA, rows), ["key"]),
        "value",
        lambda acc, x: acc + x,
    )
    expected = [
        (seq, [*before, current][0] + sum(before))
        for seq, before, current, _ in reference_histories(rows)
    ]
    assert collect_sorted(result.rows, "seq", "state_before") == sorted(expected)


def test_state_correction_propagates_across_constant_slices_in_one_pass(
    spark, tiny_slices, monkeypatch
):
    passes = []
    monkeypatch.setattr(
        recurrence, "store_pass", lambda df: passes.append(1) or store_pass(df)
    )
    rows = [("idle", at(seq), seq, 0 if seq else 7) for seq in range(320)]
    timeline = Timeline.of(table(spark, SCHEMA, rows), ["key"])
    result = apply_recurrence(
        timeline, "value", lambda state, value: state - (state - value) // 8
    )
    assert collect_sorted(result.rows.groupBy("state_before").count()) == [(7, 320)]
    assert timeline.slices.cut_count > 30 and len(passes) == 2


def test_running_top_n_keeps_largest_distinct_values(spark, either_slicing):
    rng = random.Random(2)
    rows = [
        (key, ts, seq, rng.randrange(60)) for key, ts, seq, _ in make_random_rows(150)
    ]
    ranked = running_top_n(
        Timeline.of(table(spark, SCHEMA, rows), ["key"]), F.col("value"), 3
    )
    expected = [
        (seq, sorted({*before, current})[::-1][:3])
        for seq, before, current, _ in reference_histories(rows)
    ]
    assert collect_sorted(ranked.rows, "seq", "top") == sorted(expected)


def test_zero_duration_intervals_are_preserved(spark, either_slicing):
    states = [(0, 1), (1, 1), (2, 0), (2, 1), (5, 1), (6, 0)]
    df = table(
        spark,
        SCHEMA,
        [("k", at(t), seq, is_up) for seq, (t, is_up) in enumerate(states)],
    )
    result = intervals(Timeline.of(df, ["key"]), F.col("value") == 1)
    assert collect_sorted(
        result, "start_seq", "start_ts", "end_ts", "state", "length"
    ) == [
        (0, at(0), at(2), True, 2),
        (2, at(2), at(2), False, 1),
        (3, at(2), at(6), True, 2),
        (5, at(6), None, False, 1),
    ]


def test_percentiles_use_nearest_rank(spark, either_slicing):
    values = {
        "even": [4, 1, 3, 2, None],
        "many": range(1, 41),
        "tied": [7, 7, 9],
        "no": [None],
    }
    df = table(
        spark, SCHEMA, [(key, None, None, v) for key in values for v in values[key]]
    )
    counts = histogram(df, ["key"], "value")
    result = exact_percentiles(counts, ["key"], "value", {"p50": 50, "p95": 95})
    assert collect_sorted(result) == [("even", 2, 4), ("many", 20, 38), ("tied", 7, 9)]


def test_values_are_numbered_by_code_point(spark, either_slicing):
    names = ["b", "B", "", "é", "a ", "a", '"', "\U0001f600", "￮"]
    numbered = number_values(
        table(spark, SCHEMA, [(name,) for name in names * 2]), "key"
    )
    assert collect_sorted(numbered, "number", "key") == list(
        enumerate(sorted(names), 1)
    )
