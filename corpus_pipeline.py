"""Corpus preparation pipeline: quality filtering, near-deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All but the last preserve the schema of ``docs``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.llm import corpus, mixing, quality, simhash
from floodgauge.llm.tokenizer import token_count, vocabulary_path
from floodgauge.workspace import store_pass

# Limit to one epoch so that mixing does not reintroduce duplicates into the deduplicated corpus.
RECIPE = replace(corpus.RECIPE, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the training labels and drop the documents it rejects."""
    model, _ = quality.train_quality_model(docs, corpus.training_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents to fill the token budget of each domain, language and source."""
    num_tokens = token_count(
        spark, F.col("text"), vocabulary_path(corpus.TOKENIZER_FILE)
    )
    return mixing.mix_sources(docs, RECIPE, num_tokens, with_order=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return corpus.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, writing intermediate Parquet to the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store_pass(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
