"""Split the history of skewed keys into consecutive slices.

A window partitioned by key sorts each key in one task, which fails once a busy host holds a large
share of the data. Fixed time buckets do not help when most rows fall in one bucket, so slice
boundaries are sampled from the data, as in range partitioning. They are literals in the plan, so a
row's slice is a pure function of the row and is stable across task retries. Sampling only affects
load balancing; results do not depend on the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.schemas import EVENT_ORDER
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import cached, estimate_size_bytes

# A key with fewer rows than this is never split.
MIN_ROWS_SETTING = "spark.floodgauge.slice.minRows"
DEFAULT_MIN_ROWS = 500_000

# A slice is a fraction of a shuffle partition, so the number of boundaries, and the size of the
# related collects and broadcasts, does not grow with the data. Slices are small enough to balance
# under hash partitioning, and a key is only split if it would fill several of them.
SLICES_PER_PARTITION = 16
MIN_SLICES_PER_KEY = 4
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 32

_NUMBER_BITS = 20


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the keys of a table.

    To avoid resampling, they can be reused for any derived table with the same key and order
    columns and a similar or smaller number of rows between boundaries.
    ``has_crowded_position`` means that the duplicates of one row would fill a slice.
    ``row_estimate`` is zero for a table too small to sample. Like the boundaries, both affect only
    the query plan, never the result.
    """

    key_hash: Column
    position: Column
    tree_levels: tuple[Column, ...] = ()
    cut_count: int = 0
    cut_keys: tuple[int, ...] = ()
    has_crowded_position: bool = False
    row_estimate: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
    ) -> "Slices":
        """Compute slice boundaries from one sampling scan of the key and order columns."""
        dtypes = dict(df.dtypes)
        key_hash = F.xxhash64(F.lit(0), *keys)
        sort_cols = [
            F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c) for c in order
        ]
        position = F.struct(
            key_hash.alias("key"),
            *(col.alias(f"step{i}") for i, col in enumerate(sort_cols)),
        )
        positions_df = df.select(position.alias("position"))
        row_estimate, boundaries = _sample_boundaries(positions_df)
        if not boundaries:
            return cls(key_hash, position, row_estimate=row_estimate)
        distinct_boundaries = list(
            dict.fromkeys(boundary for _, boundary in boundaries)
        )
        return cls(
            key_hash,
            position,
            tree_levels=_build_search_tree(
                distinct_boundaries, positions_df.dtypes[0][1]
            ),
            cut_count=len(distinct_boundaries),
            cut_keys=tuple(sorted({key for key, _ in boundaries})),
            has_crowded_position=len(distinct_boundaries) < len(boundaries),
            row_estimate=row_estimate,
        )

    @property
    def is_split(self) -> bool:
        """Whether any key is split."""
        return self.cut_count > 0

    @property
    def in_cut_key(self) -> Column:
        """Whether a row's key is split. This tests a hash, so it does not allow data skipping."""
        return self.key_hash.isin(*self.cut_keys) if self.is_split else F.lit(False)

    def with_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number. A key's slices are numbered consecutively in sort order."""
        return self._search(
            df, name, self.position, lambda bound, position: bound <= position
        )

    def with_first_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the first slice number of each row's key."""
        return self._search(
            df, name, self.key_hash, lambda bound, key: bound["key"] < key
        )

    def with_last_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the last slice number of each row's key."""
        return self._search(
            df, name, self.key_hash, lambda bound, key: bound["key"] <= key
        )

    def _search(
        self, df: DataFrame, name: str, target: Column, precedes: Callable
    ) -> DataFrame:
        """Count the boundaries that precede ``target`` with a binary search, unrolled for codegen.

        The count is offset by a base derived from the key's hash, so a sort can distinguish most
        keys by this number alone; the key strings tend to share a prefix.
        """
        base = F.shiftleft(self.key_hash, _NUMBER_BITS)
        if not self.is_split:
            return df.withColumn(name, base)
        index = F.col(name)
        df = df.withColumns(
            {"_sought": F.when(self.in_cut_key, target), name: F.lit(0)}
        )
        for level in self.tree_levels:
            go_right = precedes(F.get(level, index), F.col("_sought"))
            df = df.withColumn(name, 2 * index + F.when(go_right, 1).otherwise(0))
        return df.withColumn(name, base + index).drop("_sought")


def _build_search_tree(boundaries: list[str], boundary_type: str) -> tuple[Column, ...]:
    """Build a binary search tree of sorted JSON boundaries: a literal array per level, root first."""
    offsets = [1 << height for height in reversed(range(len(boundaries).bit_length()))]
    levels = [",".join(boundaries[offset - 1 :: 2 * offset]) for offset in offsets]
    return tuple(
        F.from_json(F.lit(f"[{level}]"), f"array<{boundary_type}>") for level in levels
    )


def _sample_boundaries(positions_df: DataFrame) -> tuple[int, list[tuple[int, str]]]:
    """Return the estimated row count and the (key hash, JSON position) of each slice boundary.

    The initial sample is dense enough for the smallest slices. It is used to estimate the row
    count, then downsampled to match the slice size chosen for that count.
    """
    spark = positions_df.sparkSession
    slice_count = min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    if estimate_size_bytes(positions_df) < min_rows:
        return 0, []
    min_slice_rows = max(min_rows // MIN_SLICES_PER_KEY, 1)
    sample_fraction = min(SAMPLES_PER_SLICE / min_slice_rows, 1.0)
    with cached(positions_df.sample(fraction=sample_fraction, seed=0)) as sample_df:
        row_estimate = sample_df.count() / sample_fraction
        slice_rows = max(min_slice_rows, ceil(row_estimate / slice_count))
        if row_estimate <= MIN_SLICES_PER_KEY * slice_rows:
            return round(row_estimate), []
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        downsampled_df = sample_df.sample(
            fraction=stride / slice_rows / sample_fraction, seed=99
        )
        return round(row_estimate), _select_every_nth(downsampled_df, stride)


def _select_every_nth(sample_df: DataFrame, stride: int) -> list[tuple[int, str]]:
    key_window = Window.partitionBy("key")
    boundary = F.struct("position", "key", F.to_json("position").alias("text"))
    return (
        sample_df.select("position", "position.key")
        .withColumn("place", F.row_number().over(key_window.orderBy("position")))
        .withColumn("sampled", F.count("*").over(key_window))
        .where(
            (F.col("place") % stride == 0)
            & (F.col("sampled") > MIN_SLICES_PER_KEY * stride)
        )
        .agg(F.sort_array(F.collect_list(boundary)).alias("cuts"))
        .select(F.inline("cuts"))
        .select("key", "text")
        .collect()
    )
