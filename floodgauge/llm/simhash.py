"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms").

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a large group of duplicates costs no more than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.llm.batches import values_of
from floodgauge.llm.frames import pack, unpack
from floodgauge.llm.vantage_tree import build_spanning_edges
from floodgauge.operators.graph import connected_components
from floodgauge.operators.joins import skew_aware_join
from floodgauge.workspace import store_pass

HASH_SEED = 42
_HASHES_PER_TALLY = 2**16 - 1


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit found in over half the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_TALLY):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_TALLY].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Apply ``compute_fingerprint`` to a text column, returning a long. Null is treated as empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            compute_fingerprint(text or b"", shingle_words) for text in values_of(texts)
        ]
        return pa.array(values, pa.int64())

    return simhash(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the
    group's smallest id) and ``text_hash``, which distinguishes different texts with the same id.

    Null and blank texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Rows with a null id are also grouped, and a group with only null ids has a null
    ``component_id``. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 64")
    fingerprints = store_pass(
        documents.select(
            F.col(id_column).alias("doc_id"),
            fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
            F.xxhash64(text_column).alias("text_hash"),
        )
    )
    nodes = store_pass(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_spanning_edges(nodes, max_distance, shard_rows)
    )
    node_roots = store_pass(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("root"),
        )
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = skew_aware_join(
        fingerprints, skew_aware_join(node_roots, component_ids, "root"), "fingerprint"
    )
    return groups.select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``group_near_duplicates``.

    All columns are preserved, and exact duplicates are reduced to one row. A group with only null
    ids keeps one row per distinct text.
    """
    groups = group_near_duplicates(
        documents,
        shingle_words,
        max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    canonical = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = store_pass(
        canonical.select(_row_key("doc_id", "text_hash").alias("key"))
    )
    join_key = _row_key(id_column, F.xxhash64(text_column))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ranked = (
        pack(documents, key=join_key)
        .join(canonical_keys, "key", "left_semi")
        .withColumn("copy", row_number)
    )
    return unpack(ranked.where(F.col("copy") == 1))


def _row_key(id_column: str, text_hash: str | Column) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.concat_ws(":", id_column, text_hash)
