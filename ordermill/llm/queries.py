"""Queries that run each corpus operator with its default settings, as functions of ``(spark, data_dir)``.

Tables are read from ``<data_dir>/<table>.parquet``. Queries that write files accept a ``target`` directory, which
defaults to scratch space. ``sql/`` has DuckDB equivalents of the exact queries for independent verification.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    sort_array,
)

from ordermill.frames import union_all
from ordermill.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
    standard,
    toxicity,
    warc,
)
from ordermill.llm.documents import filter_by_ids
from ordermill.llm.standard import read_table
from ordermill.llm.warc_format import DIGEST_LABEL
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, new_scratch_path


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of three or more lines, and return each document's text with removal counts."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed", size("removed_spans").alias("n_spans")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, then read the records back and resolve revisits."""
    output_dir = target or new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate(warc.pages_to_captures(read_table(spark, data_dir, "pages"))),
        output_dir,
    )
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, output_dir, payloads=False))
    )
    unprefixed_digest = replace("payload_digest", lit(DIGEST_LABEL)).alias(
        "payload_digest"
    )
    return records.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        standard.fit_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", standard.is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def stored_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write documents as token IDs, then read them back and return each one's location, length and checksum."""
    return standard.store_tokens(read_table(spark, data_dir, "documents"), target)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document using the base rules and its similarity to documents labeled high quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = filter_by_ids(
        docs, read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    )
    return quality.score_quality(docs, quality.fit_log_ratios(trusted, docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, and its source's target."""
    allocations = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), standard.DEFAULT_MIX_CONFIG
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark text, and a digest of the matched item IDs."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page (keyed by ``page_id``) and document (keyed by ``doc_id``).

    The text model is trained on the labels of documents outside the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = language.train_text_model(docs.filter(~standard.is_held_out()))
    predictions = run_in_parallel(
        spark,
        lambda: language.identify_document_languages(docs, model),
        lambda: language.identify_languages(pages, model),
    )
    return union_all(predictions).select(
        "doc_id", "page_id", *predictions[0].columns[1:]
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and the containment score of its best match."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("licenses").alias("n_licenses"),
        array_max("matches.containment").alias("containment"),
    )
