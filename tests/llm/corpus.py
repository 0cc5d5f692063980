"""Small test corpora. All texts, addresses and labels in this directory's tests are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from ordermill.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "score",
    "size",
    "draw",
    "copies",
    "whole",
    "words",
    "lines",
    "window",
    "fingerprint",
    "first",
    "count",
    "spare_one",
    "n_lines",
    "payload",
    "belief",
    "host",
    "_right_doc_id",
    "_kept",
    "col",
    "a.b",
)

LONG_TEXT = "\n".join(" ".join(f"w{n}x{k}" for k in range(10)) for n in range(15_000))

# Null and blank texts, a very long text, a duplicate row, a duplicate ID with different texts, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Zoë's ÉCOLE 😀 x y İ \x00 <|endoftext|>"),
    (6, LONG_TEXT),
    (7, "the same row twice over"),
    (7, "the same row twice over"),
    (8, "one id with a first text"),
    (8, "and also quite another wording here"),
    (None, "a text that nobody has numbered"),
    (None, "its neighbour lacks any number too"),
    (-9, "x" * 100_000),
]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with the rows shuffled across several partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def fetch_sql_rows(data_dir: Path, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "pages", "labels", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    return connection.execute(statement).fetchall()
