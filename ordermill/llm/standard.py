"""Inputs and settings shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from ordermill.llm import mixing, token_store, toxicity
from ordermill.llm.tokenizing import Vocabulary
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import table_path

DEFAULT_MIX_CONFIG = mixing.MixConfig(mixing.round_robin_weights(1, 2, 3), max_epochs=3)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the fold held out for evaluation, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def get_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary(path, EOS_TOKEN_ID, by_word=True)


def store_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = docs.sparkSession
    output_dir = target or new_scratch_path(spark, "tokens")
    token_store.write_tokens(docs, output_dir, get_vocabulary(tokenizer_dir))
    n_tokens = (length("ids") / token_store.TOKEN_DTYPE.itemsize).cast("long")
    stored_docs = token_store.read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )
