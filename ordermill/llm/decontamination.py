"""Detect benchmark text in training documents by winnowing, to keep evaluation data out of the training set.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and selects the minimum hash of each sliding
window as a fingerprint. Two texts that share a full window select the same hash at the same offset in it, so a join
on fingerprints finds every shared window. Each match is then extended word by word, which also filters out hash
collisions.

The implementation uses only built-in Spark expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    reverse,
    shiftright,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
    zip_with,
)

from ordermill.frames import filter_without_pushdown
from ordermill.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    remove_by_keys,
    row_struct,
)
from ordermill.llm.spans import total_span_length, merge_spans, index_range, span
from ordermill.sources.scratch import materialize_for_join, materialize_observing

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Maximum number of 64-bit slots in the broadcast Bloom filter. With three million fingerprints (ten million
# benchmark words), the false positive rate is 1 in 200.
PREFILTER_SLOTS = 1 << 20

# Words are separated by non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the rows of ``docs`` flagged by :func:`find_contamination`. Duplicates of clean rows are kept."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        col("n_hit") > 0
    )
    keys_to_remove = contaminated.select(*DOCUMENT_KEY, lit(False).alias("spare_one"))
    return remove_by_keys(
        select_with_key(docs, row_struct()), keys_to_remove, DOCUMENT_KEY
    ).select("row.*")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return each document's key, ``n_words``, ``hit_spans`` (in words), their total ``n_hit``, and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A word is a hit if it is part of a match of ``window_words``
    consecutive words of an item, or of an entire shorter item. A to Z are lowercased, and ASCII punctuation separates
    words. Items without words match nothing. An item with a null id can match, but is omitted from ``item_ids``.
    Duplicate documents and duplicate items count once.

    The corpus is scanned once, and one small row per document is shuffled. If the benchmark fingerprints are too
    large to broadcast, the few corpus fingerprints that pass a Bloom filter are also shuffled, with their context.
    """
    ngram_words = min(ngram_words, window_words)
    words = col("words")
    min_match_words = least(F.size(words), lit(window_words))
    # Items shorter than a window are matched using single-n-gram windows, which keeps the number of widths small.
    width = when(min_match_words == window_words, window_words).otherwise(
        least(min_match_words, lit(ngram_words))
    )
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        min_match_words > 0
    )
    items, metrics = materialize_observing(
        items.withColumns({"needed": min_match_words, "width": width}),
        widths=collect_set("width"),
    )
    item_fingerprints = _winnow(items, window_words, ngram_words).select(
        "fingerprint",
        "item_id",
        "needed",
        col("before").alias("item_before"),
        col("onward").alias("item_onward"),
    )
    context_bytes = octet_length(concat_ws(" ", "item_before", "item_onward"))
    item_fingerprints = materialize_for_join(
        item_fingerprints.distinct(), 3 + context_bytes / 100
    )

    widths = explode(lit(sorted(metrics["widths"]) or [window_words]))
    texts = select_with_key(docs, _words("text").alias("words")).withColumn(
        "width", widths
    )
    # Always keep each document's first window, so clean documents are reported without a second scan.
    candidates = _prefilter_by_fingerprint(
        _winnow(texts, window_words, ngram_words),
        item_fingerprints,
        always=col("window") == 0,
    )
    joined = candidates.join(item_fingerprints, "fingerprint", "left")
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + _common_prefix_length("onward", "item_onward")
    extended = joined.select(
        *DOCUMENT_KEY, "n_words", "item_id", "needed", span(start, end).alias("shared")
    )
    is_hit = col("shared.end") - col("shared.start") >= col("needed")
    hits_by_doc = extended.groupBy(*DOCUMENT_KEY, "n_words").agg(
        merge_spans(collect_set(when(is_hit, col("shared")))).alias("hit_spans"),
        sort_array(collect_set(when(is_hit, col("item_id")))).alias("item_ids"),
    )
    return hits_by_doc.withColumn("n_hit", total_span_length(col("hit_spans")))


def _words(text_column: str) -> Column:
    text = coalesce(text_column, lit(""))
    # ``lower`` is much faster than ``translate``, and equivalent for ASCII-only text.
    lowercased = when(octet_length(text) == length(text), lower(text))
    lowercased = lowercased.otherwise(translate(text, ascii_uppercase, ascii_lowercase))
    return array_remove(split(lowercased, _SEPARATOR_PATTERN), "")


def _prefilter_by_fingerprint(
    df: DataFrame, item_fingerprints: DataFrame, always: Column
) -> DataFrame:
    """Keep the rows that pass a Bloom filter built from ``item_fingerprints``, or for which ``always`` is true."""

    def extract_bits(shift: int, size: int) -> Column:
        return shiftright("fingerprint", shift).bitwiseAND(size - 1).cast("int")

    # Use the middle bits: the high bits of a minimum hash are skewed, and the low bits are cleared.
    slot = extract_bits(26, PREFILTER_SLOTS)
    bit_1, bit_2, bit_3 = (
        call_function("shiftleft", lit(1).cast("long"), extract_bits(n, 64))
        for n in (8, 14, 20)
    )
    mask = bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3)
    bloom_filter = item_fingerprints.groupBy(slot.alias("cell")).agg(
        bit_or(mask).alias("set_bits")
    )
    probed = df.join(broadcast(bloom_filter), slot == col("cell"), "left")
    return probed.filter(always | (col("set_bits").bitwiseAND(mask) == mask)).select(
        *df.columns
    )


def _winnow(texts: DataFrame, window_words: int, ngram_words: int) -> DataFrame:
    """Replace ``words`` with one row per n-gram selected by its sliding windows of ``width`` words.

    The first window always produces a row. Each n-gram has a ``fingerprint``, a ``position``, the preceding words in
    ``before`` (nearest first) and the words starting at it in ``onward``. The windows are exploded within a single
    codegen loop, which shares ``words`` rather than copying it.
    """
    words = col("words")
    width = col("width")
    window = col("window")
    num_ngrams = window_words - ngram_words + 1
    offset_mask = (1 << (num_ngrams - 1).bit_length()) - 1

    def hash_ngram(*parts: Column | str) -> Column:
        return xxhash64(*parts).bitwiseAND(~offset_mask)

    # Index 0 is the word or n-gram just before the window. A hash's low bits carry its offset through ``least``.
    df = texts.withColumn(
        "window", explode(index_range(greatest(F.size(words) - width + 1, lit(1))))
    )
    df = df.withColumns(
        {
            f"word_{n}": xxhash64(get(words, window + (n - 1)))
            for n in range(window_words + 1)
        }
    )
    hashes = [
        hash_ngram(*[f"word_{n + i}" for i in range(ngram_words)])
        for n in range(num_ngrams + 1)
    ]
    tagged_hashes = [
        hashes[offset + 1].bitwiseOR(offset) for offset in range(num_ngrams)
    ]
    min_hash = when(
        width == window_words,
        least(*tagged_hashes) if num_ngrams > 1 else tagged_hashes[0],
    )
    min_hash = min_hash.otherwise(hash_ngram(F.slice(words, window + 1, width)))
    df = df.select(
        *texts.columns,
        "window",
        hashes[0].alias("departed"),
        min_hash.alias("smallest"),
    )

    offset = col("smallest").bitwiseAND(offset_mask).cast("int")
    min_changed = (offset == num_ngrams - 1) | (col("departed") <= col("smallest"))
    position = window + offset
    lookback = least(position, lit(num_ngrams - 1))
    return filter_without_pushdown(
        df, (window == 0) | (width != window_words) | min_changed
    ).select(
        *[name for name in texts.columns if name != "words"],
        "window",
        F.size(words).cast("long").alias("n_words"),
        col("smallest").bitwiseAND(~offset_mask).alias("fingerprint"),
        position.alias("position"),
        reverse(F.slice(words, position - lookback + 1, lookback)).alias("before"),
        F.slice(words, position + 1, window_words).alias("onward"),
    )


def _common_prefix_length(left: str, right: str) -> Column:
    matches = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return (array_position(array_append(matches, False), False) - 1).cast("int")
