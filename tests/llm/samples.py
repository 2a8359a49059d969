"""Synthetic texts for the corpus tests, and helpers to read the recorded corpus without Spark."""

import random

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "I'll say they're   done,\n\n and we've 12345 more ' s  ",
    "naïve ÉCOLE 漢字 \U0001f600\U0001f600 a b  c   d 　e \u0085f \x1c g\x00h",
    "before <|endoftext|> after<|endoftext|>",
    "a" * 3000,
    " " * 700 + "x" + "!" * 700 + "7" * 700,
]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an el in or ta ve lo mi su ka".split()

    def make_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(
        make_word() + rng.choice([""] * 10 + [",", "."]) for _ in range(num_words)
    )


def read_recorded_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a recorded table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_recorded_table(data_dir: str, table: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against one recorded table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.sql(f"SELECT * FROM ({statement}) ORDER BY ALL").fetchall()
