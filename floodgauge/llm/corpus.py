"""Corpus tables and settings shared by the named reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.llm.byte_bpe import round_trip
from floodgauge.llm.mixing import Level, Recipe
from floodgauge.llm.tokenizer import vocabulary_path
from floodgauge.schemas import InputError

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# The default data mixture. Sources missing from the domain mapping are treated as web text.
DOMAINS = Level(
    "source",
    weights={"web": 0.5, "wiki": 0.3, "books": 0.2},
    groups={
        f"src{number}": "wiki" if number < 15 else "books" for number in range(10, 20)
    },
    other="web",
)
LANGUAGES = Level(
    "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default_weight=0.05
)
RECIPE = Recipe([DOMAINS, LANGUAGES, Level("source")], share=0.8, max_epochs=2, seed=42)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or folder) and validate its required columns."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if missing := [name for name in TABLES[table] if name not in df.columns]:
        raise InputError(f"{table} lacks {', '.join(missing)}")
    return df


def probes(embeddings: DataFrame) -> DataFrame:
    """Return the fixed query set for vector search: every row whose id is divisible by 50."""
    return embeddings.where(F.col("vec_id") % 50 == 0)


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return each document's BPE ids, token count, and SHA-256 of the ids and the decoded bytes."""
    return round_trip(documents, vocabulary_path(RANKS_FILE)).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )
