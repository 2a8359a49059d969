"""Shared vector search helpers for filtering valid vectors and merging top-k matches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score {score}"
RANKED_MATCHES_SCHEMA = "query_id bigint, rank int, vec_id bigint, score {score}"


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-empty, finite vector."""
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_valid_vector = (F.size("vector") > 0) & F.forall("vector", is_finite)
    return vectors.where(F.col("id").isNotNull() & is_valid_vector)


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension (the smallest on a tie) and its row count."""
    dimension_counts = vectors.groupBy(F.size("vector").alias("width")).count()
    return tuple(dimension_counts.orderBy(F.desc("count"), "width").first() or (0, 0))


def to_matrix(vectors: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a matrix with one row per vector."""
    return (
        vectors.flatten().to_numpy().astype(dtype, copy=False).reshape(len(vectors), -1)
    )


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``; tasks pre-limit to ``k``."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, *matches.columns[1:]).where(
        F.col("rank") <= k
    )
