"""Score document quality using heuristic rules and similarity to trusted text relative to the raw corpus.

The score is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Here it is normalized by the document's n-gram
count and compared with a threshold, so that selection is deterministic.
"""

from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.llm import textbatch
from ordermill.llm.textbatch import (
    NON_ASCII,
    WHITE_SPACE,
    TextBatch,
    all_bytes_except,
    build_byte_class_table,
)

# A small number of buckets keeps per-bucket estimates reliable even with a small trusted set.
BUCKET_BITS = 13
PRIOR_COUNT = 8
REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_CLASSES = build_byte_class_table(all_bytes_except(WHITE_SPACE))
# N-gram tokenization preserves case and treats punctuation runs as tokens: both help separate junk from prose.
_WORD_AND_PUNCTUATION_CLASSES = build_byte_class_table(
    (ascii_letters + digits).encode() + NON_ASCII, all_bytes_except(WHITE_SPACE)
)
_NON_SYMBOL_BYTES = all_bytes_except(SYMBOLS)
_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to be kept.

    A ``min_score`` of -0.3 means the document's typical n-gram is about 3/4 as frequent in trusted text as in the
    raw corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.3


def fit_log_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return the log ratio of trusted to raw relative n-gram frequency for each hash bucket.

    Counts all texts in both DataFrames. Additive smoothing shrinks rare buckets toward 0. All log ratios are 0 if
    either DataFrame has no words.
    """
    trusted_counts = _ngram_counts(trusted)
    raw_counts = _ngram_counts(raw)
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``score`` for each row, without a shuffle.

    Duplicate rows are preserved. Words are split on ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in any 8-gram that occurs more than once in the text. ``base_failed`` flags
    documents with too few words or too many repeated words. A document is ``kept`` if it passes these rules and
    scores at least ``min_score``. Text with no words gets zero counts and a zero score, and fails the rules.
    """

    def compute_metrics(batch: TextBatch) -> pa.Array:
        buckets, text_indices = _ngrams(batch)
        ngram_counts = np.maximum(np.bincount(text_indices, minlength=len(batch)), 1)
        score = (
            np.bincount(text_indices, log_ratios[buckets], len(batch)) / ngram_counts
        )
        counts = [pa.array(values, pa.int64()) for values in _compute_text_stats(batch)]
        return pa.StructArray.from_arrays([*counts, score], [*COUNT_COLUMNS, "score"])

    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    metrics = docs.select(
        "doc_id",
        textbatch.apply_text_udf(
            "text", compute_metrics, f"{counts_schema}, score double"
        ).alias("measured"),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    score = col("score")
    fails_rules = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    passes_filter = ~fails_rules & (score >= thresholds.min_score)
    return metrics.select("doc_id", "measured.*").select(
        "doc_id",
        *COUNT_COLUMNS,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        score,
    )


def _ngram_counts(docs: DataFrame) -> np.ndarray:
    def iter_buckets(record_batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _ngrams(batch)[0]
            for batch in textbatch.iter_text_batches(record_batch["text"])
        )

    return textbatch.compute_histogram(
        docs.select(textbatch.to_utf8_bytes("text").alias("text")),
        iter_buckets,
        1 << BUCKET_BITS,
    )


def _ngrams(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    starts, ends, text_indices = batch.tokens(_WORD_AND_PUNCTUATION_CLASSES)
    unigrams = batch.hashes(starts, ends)
    bigrams, bigram_text_indices = textbatch.hash_token_pairs(unigrams, text_indices, 1)
    return textbatch.hash_to_buckets(
        np.concatenate([unigrams, bigrams]), BUCKET_BITS
    ), np.concatenate([text_indices, bigram_text_indices])


def _compute_text_stats(batch: TextBatch) -> tuple:
    """Compute the ``COUNT_COLUMNS`` values for each text."""
    starts, ends, text_indices = batch.tokens(_WORD_CLASSES)
    non_blank_lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in batch.texts
    ]
    return (
        np.bincount(text_indices, minlength=len(batch)),
        [
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
            for text in batch.texts
        ],
        [len(text.translate(None, _NON_SYMBOL_BYTES)) for text in batch.texts],
        [len(lines) - len(set(lines)) for lines in non_blank_lines],
        np.bincount(
            text_indices[_is_repeated(batch.hashes(starts, ends), text_indices)],
            minlength=len(batch),
        ),
    )


def _is_repeated(word_hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words inside a window that occurs more than once in the same text."""
    window_hashes = textbatch.combine_hashes(word_hashes, text_indices.view(np.uint64))
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        window_hashes = textbatch.combine_hashes(
            window_hashes[:-step], window_hashes[step:]
        )
        width = width + step
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[width - 1 :]
    )
    starts = starts[np.argsort(window_hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[starts]) == 0)
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[
        starts[np.concatenate([duplicate_indices, duplicate_indices + 1])][:, None]
        + np.arange(width)
    ] = True
    return is_repeated
