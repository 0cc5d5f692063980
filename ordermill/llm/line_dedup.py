"""Deduplicate runs of lines across the corpus, such as menus, footers and quoted passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.frames import join_null_safe
from ordermill.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    dedup_sort_key,
    row_struct,
)
from ordermill.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    exclude_spans,
    index_range,
    span,
)
from ordermill.operators.hot_keys import skew_aware_join
from ordermill.sources.scratch import materialize, materialize_for_join, release

WINDOW_LINES = 3

_TRIM_CHARS = " \t\x0b\x0c\r"
# Use two hashes for a 128-bit key. With 64 bits, a trillion windows would produce thousands of collisions.
_WINDOW_KEY = ("high", "low")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return every row of ``docs`` with the lines found by :func:`find_repeated_spans` removed from ``text``.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_spans``, overwriting existing columns with those
    names. Null text stays null and counts as zero lines. Text with all lines removed becomes an empty string.
    """
    spans = find_repeated_spans(docs, window_lines)
    joined = join_null_safe(
        select_with_key(docs, row_struct()), spans, DOCUMENT_KEY, "left"
    )
    text = col("row.text")
    lines = col("lines")
    removed = col("removed_spans")
    empty_spans = array().cast(SPANS_TYPE)
    with_lines = joined.withColumns(
        {"lines": split(text, "\n"), "removed_spans": coalesce(removed, empty_spans)}
    )
    updated_row = (
        col("row")
        .withField(
            "text",
            when(
                size(removed) > 0, array_join(exclude_spans(lines, removed), "\n")
            ).otherwise(text),
        )
        .withField("n_lines", coalesce(array_size(lines), lit(0)).cast("long"))
        .withField("n_removed", total_span_length(removed))
        .withField("removed_spans", removed)
    )
    return with_lines.select(inline(array(updated_row)))


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the key and ``removed_spans`` (zero-based line numbers) of each document that repeats earlier lines.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. The first
    occurrence, ordered by ``doc_id`` and then position, is kept. Every later occurrence, even in the same document,
    is marked for removal along with any blank lines inside it, and the resulting spans are merged. A text hash
    breaks ties between different texts with the same ID. Exact duplicate rows count as one document and get the
    same result.

    Only hashes and positions are shuffled. Occurrences are aggregated map-side when finding the first one, and the
    most frequent windows are joined back by broadcast, so even a window in a third of the corpus causes no skew.
    """
    windows = materialize(_hash_line_windows(docs, window_lines))
    sort_key = dedup_sort_key(*DOCUMENT_KEY, "start")
    window_stats = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(sort_key).alias("first"), count("*").alias("occurrences")
    )
    repeated = skew_aware_join(
        windows,
        window_stats.filter(col("occurrences") > 1),
        _WINDOW_KEY,
        col("occurrences"),
    )
    duplicates_by_doc = repeated.filter(sort_key != col("first")).groupBy(*DOCUMENT_KEY)
    spans = duplicates_by_doc.agg(
        merge_spans(collect_set(span(col("start"), col("end")))).alias("removed_spans")
    )
    spans = materialize_for_join(spans, size("removed_spans"))
    release(windows)
    return spans


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its document key, hashes and line span."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, number: struct(
            number.alias("number"), btrim(line, lit(_TRIM_CHARS)).alias("content")
        ),
    )
    lines = col("lines")

    def build_window(start: Column) -> Column:
        contents = [lines[start + offset]["content"] for offset in range(window_lines)]
        return struct(
            xxhash64(*contents).alias("high"),
            xxhash64(lit(1), *contents).alias("low"),
            lines[start]["number"].alias("start"),
            (lines[start + window_lines - 1]["number"] + 1).alias("end"),
        )

    non_blank = select_with_key(
        docs,
        F.filter(numbered_lines, lambda line: line["content"] != "").alias("lines"),
    )
    return non_blank.select(
        *DOCUMENT_KEY,
        inline(transform(index_range(size(lines) - window_lines + 1), build_window))
    )
