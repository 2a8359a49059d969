"""Named corpus reports: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in ``corpus.TABLES`` as ``<name>.parquet``. Reports that write
files use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.llm import (
    corpus,
    hilbert,
    kd_tree,
    kmeans_tree,
    mixing,
    page_diff,
    quality,
    simhash,
    token_records,
    warc,
)
from floodgauge.llm.corpus import read_table
from floodgauge.llm.tokenizer import token_count, vocabulary_path
from floodgauge.workspace import new_folder, store_pass

NEIGHBOURS = 5
QUANTISATION_SCALE = 256
END_OF_DOCUMENT_ID = 0
SHARDS = 40
SHARD_AXES = ("lang", "source", "n_chars")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours of every 50th embedding using a k-means tree."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return kmeans_tree.approximate_neighbours(
        embeddings, corpus.probes(embeddings), NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing template lines and boilerplate."""
    return page_diff.extract_main_text(read_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture for ``corpus.RECIPE``, one row per sampled document and epoch."""
    documents = read_table(spark, data_dir, "documents")
    tokens = token_count(spark, F.col("text"), vocabulary_path(corpus.TOKENIZER_FILE))
    token_counts = store_pass(
        documents.select("doc_id", "lang", "source", tokens.alias("n_tokens"))
    )
    domain = corpus.DOMAINS.name().alias("domain")
    return mixing.mix_sources(token_counts, corpus.RECIPE, F.col("n_tokens")).select(
        "doc_id", "epoch", "draw", domain, "lang", "source", "n_tokens"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(
        documents, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products of every 50th embedding after integer quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", kd_tree.quantise("embedding", QUANTISATION_SCALE)
    )
    return kd_tree.top_inner_products(embeddings, corpus.probes(embeddings), NEIGHBOURS)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records and return their stream offsets, sizes and checksums."""
    documents = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "tokens")
    tokenizer_file = vocabulary_path(corpus.TOKENIZER_FILE)
    token_records.write_token_records(
        documents, folder, tokenizer_file, END_OF_DOCUMENT_ID
    )
    return token_records.read_token_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return corpus.encode_and_decode(read_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back record metadata."""
    folder = new_folder(spark, "archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 40 shards of equal row counts, clustered by language, source and length.

    ``size`` is the text's byte length plus 16 bytes of row overhead. The layout is not stable when
    the shard count changes, so ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "shards")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sharded = hilbert.write_shards(
        documents, folder, SHARD_AXES, SHARDS, size_column="n_chars"
    )
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether its label was held out."""
    _, scores = quality.train_quality_model(
        read_table(spark, data_dir, "documents"),
        corpus.training_labels(spark, data_dir),
    )
    return scores.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )
