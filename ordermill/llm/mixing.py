"""Resample sources to target mixture weights, with a cap on the number of epochs per source.

Uses only built-in Spark expressions, and makes no assumptions about source cardinality or skew. Words are counted
once. Text is shuffled only when there are too many sources to broadcast, and never for large sources.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    when,
    xxhash64,
)

from ordermill.frames import join_null_safe, create_local_dataframe
from ordermill.llm.documents import row_struct
from ordermill.llm.spans import index_range
from ordermill.operators.hot_keys import skew_aware_join, estimate_row_weight
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.sources.scratch import materialize, materialize_observing, release

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]

# Right shift for each pass of the cutoff search, which resolves the 64-bit sampling hash from the high bits down.
_RADIX_SHIFTS = (52, 40, 0)


class MixConfig(NamedTuple):
    """Mixture settings: ``total_words`` (default: the corpus size) is split across sources according to ``weigh``."""

    weigh: WeightFunction
    max_epochs: float = 3
    total_words: int | None = None
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that looks up weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [col("source").asc_nulls_last()], rank=lit(1)
        )
        index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("rank")

    return add_weights


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` as many times as :func:`allocate_copies` assigns. Copies keep their ``doc_id``."""
    sizes = _document_sizes(docs, config.seed)
    rows = _with_copies(
        docs.select(row_struct(), "source", _sampling_hash(config.seed)),
        _build_sampling_plan(sizes, config),
    )
    release(sizes)
    return rows.select("row", explode(index_range(col("copies")))).select("row.*")


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    Each document gets one copy per full epoch in its source's target. For the remaining partial epoch, documents
    are sampled in seeded hash order, stopping at the point closest to the target. Each source is therefore within
    half a document of its target, and results are deterministic regardless of partitioning. Duplicate rows each
    count toward the size, and are sampled or skipped together. Null is treated as a separate source. Sources with
    no words are excluded from the mix.
    """
    sizes = _document_sizes(docs, config.seed)
    allocations = _with_copies(sizes, _build_sampling_plan(sizes, config))
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def water_fill(sources: DataFrame, total_words: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``total_words``, capped at ``max_epochs`` times its size.

    The excess from capped sources is redistributed among the rest until no more sources exceed their cap. If all
    sources are capped, the mix is smaller than requested. ``sources`` is scanned once per iteration, so it should
    be materialized.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )


def _build_sampling_plan(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, number of full epochs (``whole``) and hash cutoff for an extra copy."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources, metrics = materialize_observing(sources, words=F.sum("source_size"))
    total_words = (
        (metrics["words"] or 0) if config.total_words is None else config.total_words
    )
    targets = water_fill(
        materialize(config.weigh(sources)), total_words, config.max_epochs
    )
    target_words = F.round("target").cast("long")
    epoch_words = greatest("source_size", lit(1))
    targets = targets.withColumns(
        {
            "whole": call_function("div", target_words, epoch_words),
            "wanted": target_words % epoch_words,
        }
    )
    cutoffs = _find_sampling_cutoffs(
        sizes, targets.filter(col("wanted") > 0).select("source", "documents", "wanted")
    )
    return join_null_safe(targets.drop("weight", "wanted"), cutoffs, ["source"], "left")


def _find_sampling_cutoffs(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Find, per source, the hash at which the cumulative size exceeds ``wanted`` and whether it is inclusive.

    Sorting a source would put all of its rows in one task, so this uses radix selection instead. Each pass sums
    sizes by hash prefix (4,096 buckets in each of the first two passes, the full hash in the last) and narrows the
    search to the bucket in which the cumulative sum crosses the threshold.
    """
    search_state, is_candidate = wanted, lit(True)
    for shift in _RADIX_SHIFTS:
        candidates = _join_sources(sizes, search_state).filter(is_candidate)
        bucket = shiftright("draw", shift)
        histogram = candidates.groupBy(
            "source", "documents", "wanted", bucket.alias("cell")
        ).agg(F.sum("size").alias("words"))
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("cell")
        ) - col("words")
        remaining = col("wanted")
        search_state = histogram.withColumn(
            "wanted", remaining - preceding_words
        ).filter((remaining >= 0) & (remaining < col("words")))
        is_candidate = bucket == col("cell")
    return search_state.select(
        "source",
        col("cell").alias("cutoff"),
        (2 * remaining >= col("words")).alias("takes_cutoff"),
    )


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    sampling_hash = col("draw")
    cutoff = col("cutoff")
    extra_copy = when(
        (sampling_hash < cutoff) | ((sampling_hash == cutoff) & col("takes_cutoff")), 1
    ).otherwise(0)
    copies = (col("whole") + extra_copy).cast("int")
    return _join_sources(rows, plan).withColumn("copies", copies)


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return skew_aware_join(
        rows,
        sources,
        ["source"],
        col("documents"),
        row_weight=estimate_row_weight("source"),
    )
