"""Range partitioning over a global sort order, so ordered work on wide rows needs one shuffle.

Range boundaries and per-range totals are computed from the sort columns alone. Rows are then
assigned to ranges by a deterministic expression, so task retries produce the same assignment.
"""

import json
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType

from floodgauge.session import shuffle_partitions

RANGE = "range"
# When sampling range boundaries, a row gains one unit of weight per this many bytes, up to a cap.
BYTES_PER_WEIGHT_UNIT = 2048
MAX_SAMPLE_WEIGHT = 4096


def floor_index(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``, or 0 if there is none."""
    steps = [2**bit for bit in reversed(range(max(length, 1).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


@dataclass(frozen=True)
class SortedRanges:
    """Boundary keys and total weight of each range, with at most one range per shuffle partition."""

    order: tuple[str, ...]
    key_type: DataType
    firsts: list[dict]
    lasts: list[dict]
    weights: list[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *order: str,
        weight: Column | None = None,
        size: Column | None = None
    ) -> "SortedRanges":
        """Compute ranges over integer or string ``order`` columns, summing ``weight`` per range.

        Ranges are roughly balanced by row count, or by bytes if ``size`` estimates each row's size.
        """
        weight = F.lit(1) if weight is None else weight
        key = F.struct(*order).alias("key")
        if size is not None:
            sample_weight = F.least(
                F.greatest(size / BYTES_PER_WEIGHT_UNIT, F.lit(0)),
                F.lit(MAX_SAMPLE_WEIGHT),
            )
            zero_weights = F.array_repeat(F.lit(0), sample_weight.cast("int"))
            weight = F.explode(F.concat(F.array(weight), zero_weights))
        keys = df.select(key, weight.alias("weight"))
        range_stats = sorted(
            keys.repartitionByRange(shuffle_partitions(df.sparkSession), "key")
            .groupBy(F.spark_partition_id())
            .agg(
                F.min("key").alias("first"), F.max("key").alias("last"), F.sum("weight")
            )
            .collect()
        )
        return cls(
            order,
            keys.schema["key"].dataType,
            [first.asDict() for _, first, _, _ in range_stats],
            [last.asDict() for _, _, last, _ in range_stats],
            [total or 0 for *_, total in range_stats],
        )

    @property
    def count(self) -> int:
        """The number of ranges; an empty table has one."""
        return max(len(self.firsts), 1)

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by range and ordered by the sort columns."""
        return Window.partitionBy(RANGE).orderBy(*self.order)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a ``range`` column and repartition into one sorted partition per range."""
        return self._sorted(df.withColumn(RANGE, self._number))

    def deal_with_neighbours(
        self, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Partition like ``deal``, adding the nearest distinct row on either side of each range.

        These overlap rows are flagged as ``borrowed``. Consecutive rows count as duplicates if
        their last sort column is equal. A run of duplicates may span many ranges, which then all
        receive the two rows around the run. If ``df`` is expensive to compute, pass ``keys``, a
        DataFrame of just the sort columns.
        """
        key = F.struct(*self.order)
        home_range = F.col("home")

        def key_if_distinct(boundaries: list[dict]) -> Column:
            compare_column = self.order[-1]
            return F.when(
                ~F.col(compare_column).eqNullSafe(
                    F.get(self._keys(boundaries), home_range)[compare_column]
                ),
                key,
            )

        transitions = sorted(
            (df if keys is None else keys)
            .withColumn("home", self._number)
            .groupBy("home")
            .agg(
                F.min(key_if_distinct(self.firsts)).alias("first"),
                F.max(key_if_distinct(self.lasts)).alias("last"),
            )
            .collect()
        )
        min_range = self._farthest(
            -1, self.lasts, self.firsts, [row["first"] for row in transitions]
        )
        max_range = self._farthest(
            1, self.firsts, self.lasts, [row["last"] for row in transitions]
        )
        target_ranges = F.explode(F.sequence(min_range, max_range))
        replicated = df.withColumn("home", self._number).withColumn(
            RANGE, target_ranges
        )
        return self._sorted(
            replicated.withColumn("borrowed", home_range != F.col(RANGE)).drop("home")
        )

    def with_offset(self, df: DataFrame, name: str, weight: Column) -> DataFrame:
        """Add column ``name`` with the running total of ``weight`` over all preceding rows.

        ``weight`` must match the expression passed to ``of``.
        """
        range_offset = F.get(
            array_literal([0, *accumulate(self.weights)], LongType()), F.col(RANGE)
        )
        local_offset = F.sum(weight).over(
            self.window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.deal(df).withColumn(
            name, range_offset + F.coalesce(local_offset, F.lit(0))
        )

    @property
    def _number(self) -> Column:
        return floor_index(self._keys(self.firsts), self.count, F.struct(*self.order))

    def _farthest(
        self,
        direction: int,
        start_keys: list[dict],
        end_keys: list[dict],
        transitions: list[Row | None],
    ) -> Column:
        """Return the farthest range in ``direction`` from a row's ``home`` that needs the row.

        Start and end keys are relative to ``direction``. A range's transition is its last key that
        differs from the end key in the last sort column. A range with no transition propagates the
        overlap row it received.
        """
        compare_column = self.order[-1]
        home_range = F.col("home")
        overlap_keys = [None] * self.count
        farthest_ids = list(range(self.count))
        source_id = None
        for current_id, next_id in pairwise(range(self.count)[::direction]):
            if (
                end_keys[current_id][compare_column]
                != start_keys[next_id][compare_column]
            ):
                source_id, overlap_keys[current_id] = current_id, end_keys[current_id]
            elif transitions[current_id]:
                source_id, overlap_keys[current_id] = (
                    current_id,
                    transitions[current_id].asDict(),
                )
            if source_id is not None:
                farthest_ids[source_id] = next_id
        is_replicated = F.struct(*self.order) == F.get(
            self._keys(overlap_keys), home_range
        )
        return F.when(
            is_replicated, F.get(array_literal(farthest_ids, IntegerType()), home_range)
        ).otherwise(home_range)

    def _keys(self, keys: list[dict | None]) -> Column:
        return array_literal(keys, self.key_type)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, RANGE).sortWithinPartitions(
            RANGE, *self.order
        )
