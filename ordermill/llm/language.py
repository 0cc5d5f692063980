"""Bayesian language identification for web pages, based on their text, markup and URL.

The posterior P(language | page) is proportional to:

    P(text | language) * P(declared language | language) * P(language | host)

The first factor is a byte-trigram model, trained on labelled documents. The other two are estimated from the pages
themselves, using the text model's probabilities as soft counts. Priors are smoothed hierarchically: host towards
domain, domain towards suffix, and suffix towards the whole crawl. The text likelihood dominates for long texts; the
other factors dominate for short or empty ones.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    zip_with,
)

from ordermill.frames import create_local_dataframe
from ordermill.llm import textbatch
from ordermill.llm.textbatch import TextBatch
from ordermill.operators.hot_keys import skew_aware_join, estimate_row_weight
from ordermill.sources.scratch import materialize

# Together these limit the broadcast model to 64 MB.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

# Interpolation weight of the pooled, all-language distribution in each language's trigram probabilities.
POOLED_SHARE = 0.01
# Pseudo-count that smooths a host, domain or suffix towards its parent level, and declarations towards being correct.
PRIOR_PAGES = 5.0
PRIOR_DECLARATION_ACCURACY = 0.9

_LETTER_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in ascii_lowercase else 0 for byte in range(256)
)
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    r"|&(?:amp|lt|gt|quot|apos|nbsp|#\w++);"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_MAX_HOST_LENGTH = 253
_HOST_LEVELS = ("suffix", "domain", "host")


class TextModel(NamedTuple):
    """Sorted language codes, and the log-probability of each trigram bucket (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def belief(self, spark: SparkSession, text: Column) -> Column:
        """Return the text's likelihood under each language, normalized to sum to 1, or zeros if it has no letters."""
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def score_batch(batch: TextBatch) -> pa.Array:
            buckets, text_indices = _trigrams(batch)
            # Each byte appears in three trigrams, so divide by 3 to count it once.
            log_likelihoods = (
                np.stack(
                    [
                        np.bincount(text_indices, row[buckets], len(batch))
                        for row in broadcast_log_probs.value
                    ],
                    axis=1,
                )
                / 3
            )
            likelihoods = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            has_letters = np.bincount(text_indices, minlength=len(batch))[:, None] > 0
            return pa.array(
                list(
                    has_letters * likelihoods / likelihoods.sum(axis=1, keepdims=True)
                ),
                pa.list_(pa.float64()),
            )

        return textbatch.apply_text_udf(lower(text), score_batch, "array<double>")


def train_text_model(docs: DataFrame) -> TextModel:
    """Train the trigram model on documents with a ``lang`` label. If there are none, the only language is ``und``."""
    labelled = docs.select(lower("lang").alias("lang"), "text").dropna(subset=["lang"])
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or ["und"]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages"
        )

    def iter_histogram_bins(record_batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        language_indices = record_batch["language"].to_numpy()
        for batch in textbatch.iter_text_batches(record_batch["text"]):
            buckets, text_indices = _trigrams(batch)
            yield (language_indices[: len(batch)] << BUCKET_BITS)[
                text_indices
            ] + buckets
            language_indices = language_indices[len(batch) :]

    language_index = array_position(lit(languages), col("lang")) - 1
    training_df = labelled.select(
        language_index.alias("language"),
        textbatch.to_utf8_bytes(lower("text")).alias("text"),
    )
    counts = textbatch.compute_histogram(
        training_df, iter_histogram_bins, len(languages) << BUCKET_BITS
    ).reshape(len(languages), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled = (frequencies.mean(axis=0) + 1 / frequencies.shape[1]) / 2
    return TextModel(
        languages,
        np.log((1 - POOLED_SHARE) * frequencies + POOLED_SHARE * pooled).astype(
            np.float32
        ),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return each row's ``page_id``, ``lang``, its ``probability``, ``text_lang``, ``declared_lang`` and ``host``.

    A factor is skipped if its evidence is missing: the page has no letters, no usable URL, or no declared language
    known to the model. With no evidence at all, the crawl's most common language is chosen. Ties are broken
    alphabetically by language code. A page is excluded from its own host prior, but its duplicates are not.

    The HTML is read once and never shuffled. Host counts are pre-aggregated before the shuffle, and those of large
    hosts are broadcast back, so the job tolerates arbitrary skew by host.
    """
    visible_text = regexp_replace("html", _MARKUP_PATTERN, " ")
    return _combine_language_evidence(
        pages,
        "page_id",
        visible_text,
        _extract_declared_lang("html"),
        _extract_host("url"),
        model,
    )


def identify_document_languages(docs: DataFrame, model: TextModel) -> DataFrame:
    """Like :func:`identify_languages`, for plain text by ``doc_id``: no declared language, and ``source`` as host."""
    return _combine_language_evidence(
        docs, "doc_id", col("text"), lit(None).cast("string"), col("source"), model
    )


def _combine_language_evidence(
    df: DataFrame,
    id_column: str,
    text: Column,
    declared_lang: Column,
    host: Column,
    model: TextModel,
) -> DataFrame:
    languages = model.languages
    text_likelihoods = model.belief(df.sparkSession, text)
    evidence = materialize(
        df.select(id_column, host, declared_lang, text_likelihoods).toDF(
            id_column, "host", "declared_lang", "belief"
        )
    )
    crawl_prior, declarations = _declaration_likelihoods(evidence, languages)
    joined = _with_host_language_counts(evidence, len(languages))
    joined = joined.join(broadcast(declarations), "declared_lang", "left").withColumn(
        "prior", lit(crawl_prior)
    )
    for level in _HOST_LEVELS:
        leave_one_out_counts = zip_with(
            f"{level}_pages",
            "belief",
            lambda total, own_count: greatest(total - own_count, lit(0.0)),
        )
        smoothed = zip_with(
            leave_one_out_counts,
            "prior",
            lambda count, parent_prior: count + PRIOR_PAGES * parent_prior,
        )
        joined = joined.withColumn("prior", coalesce(smoothed, "prior")).withColumn(
            "prior", _shares("prior")
        )

    has_letters = array_max("belief") > 0
    ones = lit([1.0] * len(languages))
    product = col("prior")
    for factor in (when(has_letters, col("belief")), col("declaration")):
        product = zip_with(product, coalesce(factor, ones), lambda x, y: x * y)
    posterior = joined.withColumn("posterior", product).withColumn(
        "posterior", _shares("posterior")
    )
    return posterior.select(
        id_column,
        _most_likely_language("posterior", languages).alias("lang"),
        array_max("posterior").alias("probability"),
        when(has_letters, _most_likely_language("belief", languages)).alias(
            "text_lang"
        ),
        "declared_lang",
        "host",
    )


def _declaration_likelihoods(
    evidence: DataFrame, languages: Sequence[str]
) -> tuple[list[float], DataFrame]:
    """Return the crawl-wide language prior, and a table of P(``declared_lang`` | true language).

    The table has one row per known language. Estimating it from the data discounts declarations that templates put
    on every page.
    """
    num_languages = len(languages)
    known_lang = when(col("declared_lang").isin(*languages), col("declared_lang"))
    page_counts = dict(
        evidence.groupBy(known_lang)
        .agg(_elementwise_sum("belief", num_languages))
        .collect()
    )
    crawl_counts = np.sum([np.ones(num_languages), *page_counts.values()], axis=0)
    prior_confusion = np.where(
        np.eye(num_languages),
        PRIOR_DECLARATION_ACCURACY,
        (1 - PRIOR_DECLARATION_ACCURACY) / max(num_languages - 1, 1),
    )
    confusion = (
        np.array([page_counts.get(code, np.zeros(num_languages)) for code in languages])
        + PRIOR_PAGES * prior_confusion
    )
    rows = zip(languages, (confusion / confusion.sum(axis=0)).tolist())
    likelihoods_df = create_local_dataframe(
        evidence.sparkSession, rows, "declared_lang string, declaration array<double>"
    )
    return (crawl_counts / crawl_counts.sum()).tolist(), likelihoods_df


def _with_host_language_counts(evidence: DataFrame, num_languages: int) -> DataFrame:
    """Add soft page counts per language for each row's host, domain and suffix, where present."""

    def sum_page_counts(level: str, counts_column: str) -> Column:
        return when(
            isnotnull(level), _elementwise_sum(counts_column, num_languages)
        ).alias(f"{level}_pages")

    def join_counts(
        df: DataFrame, level_counts: DataFrame, level: str, row_count_column: str
    ) -> DataFrame:
        return skew_aware_join(
            df,
            level_counts,
            [level],
            col(row_count_column),
            row_weight=estimate_row_weight(level) + num_languages / 4,
        ).drop(row_count_column)

    hosts = evidence.groupBy("host").agg(
        sum_page_counts("host", "belief"), F.count("*").alias("rows")
    )
    parent_levels = {
        "domain": substring_index("host", ".", -2),
        "suffix": substring_index("host", ".", -1),
    }
    counts = hosts = materialize(hosts.withColumns(parent_levels))
    for level in parent_levels:
        level_counts = hosts.groupBy(level).agg(
            sum_page_counts(level, "host_pages"), F.count("*").alias("hosts")
        )
        counts = join_counts(counts, level_counts, level, "hosts")
    return join_counts(evidence, counts.drop(*parent_levels), "host", "rows")


def _trigrams(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of the trigram centred on each letter byte. Non-letters all map to 0."""
    letters = batch.classify(_LETTER_TABLE).astype(np.uint32)
    positions = np.flatnonzero(letters[1:-1])
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[positions]
    text_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(positions, batch.bounds))
    )
    return (codes * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(
        np.intp
    ), text_indices


def _extract_host(url: str) -> Column:
    host = btrim(regexp_extract(lower(url), _HOST_PATTERN, 1), lit("."))
    return when(length(host).between(1, _MAX_HOST_LENGTH), host)


def _extract_declared_lang(html: str) -> Column:
    return lower(
        coalesce(
            *[
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _LANG_DECLARATION_PATTERNS
            ]
        )
    )


def _elementwise_sum(array_column: str, size: int) -> Column:
    return array(*[F.sum(col(array_column)[n]) for n in range(size)])


def _shares(weights: str) -> Column:
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    return zip_with(
        weights,
        array_repeat(total, F.size(weights)),
        lambda weight, weight_sum: weight / weight_sum,
    )


def _most_likely_language(weights: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(list(languages)), array_position(weights, array_max(weights)).cast("int")
    )
