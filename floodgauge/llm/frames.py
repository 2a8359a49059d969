"""Small DataFrame helpers that several corpus operators share."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def pack(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a struct and add ``temp_columns``, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(ROW), *(c.alias(name) for name, c in temp_columns.items())
    )


def unpack(packed_df: DataFrame, *new_columns: str) -> DataFrame:
    """Undo ``pack`` and append ``new_columns``, replacing input columns with the same names."""
    names = [
        name
        for name in packed_df.schema[ROW].dataType.names
        if name.lower() not in new_columns
    ]
    return packed_df.select(
        *(F.col(ROW)[name].alias(name) for name in names), *new_columns
    )


def lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up ``key`` in a small ``mapping``, returning ``default`` for missing or null keys."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def bounded_sample(
    rows: DataFrame, key: Column, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``, independently of partitioning.

    A pre-filter keeps about twice ``max_rows`` across all tasks, which limits the final merge.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)
