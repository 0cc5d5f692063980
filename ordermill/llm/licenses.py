"""Detect license notices in documents, tolerating minor edits and comment markers.

Each text is split into overlapping windows of word shingles. MinHash LSH retrieves candidate notices that have a
similar window. Each candidate is then verified by exact containment: the fraction of the notice's shingles that
appear in the surrounding passage.

All document processing uses built-in Spark expressions.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.frames import filter_without_pushdown, create_local_dataframe, union_all
from ordermill.llm.license_notices import Notice, common_notices
from ordermill.llm.spans import index_range
from ordermill.sources import scratch

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
MAX_NOTICE_WORDS = 256


class LshBanding(NamedTuple):
    """LSH parameters: the number of bands per window, and the MinHash rows per band (1 or 2) for each notice."""

    bands: int
    rows: list[int]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and the supporting ``matches``.

    A notice matches a passage of up to about twice its length that contains at least ``min_containment`` of its
    shingles, ignoring case and punctuation. Each match has ``start`` and ``end`` word offsets, ``license`` and
    ``containment``. Only the best match per notice is reported, and it is suppressed if a better match for another
    notice overlaps most of it (e.g. two versions of the same license). The false negative rate of candidate
    retrieval is at most ``miss_probability``; see :func:`choose_banding`. Notices must have 3 to 256 words, so use
    a distinctive paragraph for long licenses.

    Documents with no match or no text get empty arrays. Rows with the same ID are aggregated together.
    Documents are scanned once per broadcast-sized batch of notices, and only candidate passages are shuffled.
    """
    notices = common_notices() if notices is None else notices
    notice_rows = [(notice_id, *notice) for notice_id, notice in enumerate(notices)]
    templates = create_local_dataframe(
        docs.sparkSession, notice_rows, "notice int, license string, text string"
    )
    templates = templates.select("notice", "license", _words("text").alias("words"))
    shingle_counts = [
        row[1]
        for row in sorted(templates.select("notice", _shingle_count("words")).collect())
    ]
    if (
        not shingle_counts
        or min(shingle_counts) < 1
        or max(shingle_counts) + SHINGLE_WORDS - 1 > MAX_NOTICE_WORDS
    ):
        raise ValueError(
            f"Give at least one notice, each of {SHINGLE_WORDS} to {MAX_NOTICE_WORDS} words"
        )
    banding = choose_banding(shingle_counts, min_containment, miss_probability)
    templates = templates.withColumn("rows", lit(banding.rows)[col("notice")])

    tokenized = docs.select("doc_id", _words("text").alias("words"))
    groups = [
        templates.filter(col("notice").between(*bounds))
        for bounds in _broadcast_groups(shingle_counts, banding.bands)
    ]
    matches = union_all(
        _verify_candidates(
            _find_candidates(tokenized, group, banding.bands), group, min_containment
        )
        for group in groups
    )
    best_matches = matches.groupBy("doc_id", "notice").agg(
        F.max("match").alias("match")
    )
    matches_by_doc = (
        union_all([best_matches, docs.select("doc_id")])
        .groupBy("doc_id")
        .agg(collect_set("match").alias("found"))
    )
    result = matches_by_doc.select(
        "doc_id", _suppress_overlapping_matches(col("found")).alias("matches")
    )
    return result.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def choose_banding(
    shingle_counts: Sequence[int], min_containment: float, miss_probability: float
) -> LshBanding:
    """Choose LSH parameters that keep the false negative rate at or below ``miss_probability`` for every notice.

    Windows with Jaccard similarity s collide in a band of r rows with probability s ** r. The notice with the lowest
    guaranteed similarity determines the number of bands. Notices that still meet the bound with two rows per band
    use two, which is more selective.
    """
    similarities = [
        min_jaccard_similarity(count, min_containment) for count in shingle_counts
    ]
    min_similarity = min(similarities)
    bands = (
        1
        if min_similarity == 1
        else math.ceil(math.log(miss_probability) / math.log(1 - min_similarity))
    )
    return LshBanding(
        bands,
        [2 if (1 - s**2) ** bands <= miss_probability else 1 for s in similarities],
    )


def min_jaccard_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between windows of a notice and an edited copy.

    Missing shingles split the retained ones into runs. The bound follows from the guaranteed overlap between the
    longest run and some window of the text.
    """
    min_retained = math.ceil(Fraction(str(min_containment)) * num_shingles)
    longest_run = math.ceil(min_retained / (num_shingles - min_retained + 1))
    overlap = min(
        longest_run,
        WINDOW_SHINGLES,
        math.ceil((longest_run + WINDOW_SHINGLES - WINDOW_STRIDE) / 2),
    )
    return overlap / (WINDOW_SHINGLES + min(num_shingles, WINDOW_SHINGLES) - overlap)


def _broadcast_groups(
    shingle_counts: Sequence[int], bands: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges of notice IDs whose LSH index entries fit in a single broadcast."""
    first_id = num_entries = 0
    for notice_id, count in enumerate(shingle_counts):
        if num_entries and num_entries + count * bands > scratch.BROADCAST_ROWS:
            yield first_id, notice_id - 1
            first_id, num_entries = notice_id, 0
        num_entries += count * bands
    yield first_id, len(shingle_counts) - 1


def _find_candidates(
    tokenized: DataFrame, templates: DataFrame, bands: int
) -> DataFrame:
    """Return LSH candidates: ``doc_id``, ``notice``, the ``passage`` to verify and its word offset ``origin``."""
    num_shingles = _shingle_count("words")
    window = col("window")
    window_starts = index_range(greatest(num_shingles - WINDOW_SHINGLES + 1, lit(1)))
    lsh_index = _explode_bands(templates, window_starts, bands).select(
        "notice",
        window.alias("offset"),
        size("words").alias("length"),
        _min_hash(0).alias("first_row"),
        when(col("rows") > 1, _min_hash(1)).alias("second_row"),
    )
    # The second MinHash row is part of the join condition, so it is only computed when the first row matches.
    join_condition = (_min_hash(0) == col("first_row")) & coalesce(
        _min_hash(1) == col("second_row"), lit(True)
    )
    collisions = _explode_bands(
        tokenized, index_range(num_shingles, WINDOW_STRIDE), bands
    ).join(broadcast(lsh_index), join_condition)
    margin = shiftright("length", 1) + WINDOW_SHINGLES
    passage_start = greatest(window - col("offset") - margin, lit(0))
    passage = array_join(
        F.slice("words", passage_start + 1, col("length") + 2 * margin), " "
    )
    return collisions.select(
        "doc_id", "notice", passage_start.alias("origin"), passage.alias("passage")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Keep candidates that meet ``min_containment``, each with a ``match`` struct that sorts higher when better."""
    notice_shingles = templates.select(
        "notice", "license", array_distinct(_shingles("words")).alias("wanted")
    )
    passages = candidates.withColumn("passage", split("passage", " ")).withColumn(
        "held", _shingles("passage")
    )
    joined = passages.join(broadcast(notice_shingles), "notice")
    joined = joined.withColumn("shared", size(array_intersect("wanted", "held")))
    containment = col("shared") / size("wanted")
    positions = transform(
        "held",
        lambda shingle, i: when(array_contains("wanted", shingle), col("origin") + i),
    )
    match = struct(
        containment.alias("containment"),
        "shared",
        "license",
        array_min("places").alias("start"),
        (array_max("places") + SHINGLE_WORDS).alias("end"),
    )
    verified = filter_without_pushdown(
        joined, containment >= min_containment
    ).withColumn("places", positions)
    return verified.select("doc_id", "notice", match.alias("match"))


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that are more than half covered by a better match, and sort the rest by position."""

    def suppresses(other: Column, match: Column) -> Column:
        overlap = least(other["end"], match["end"]) - greatest(
            other["start"], match["start"]
        )
        return (other > match) & (2 * overlap > match["end"] - match["start"])

    def to_output_struct(match: Column) -> Column:
        return struct(
            *[
                match[name].alias(name)
                for name in ("start", "end", "license", "containment")
            ]
        )

    retained = F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )
    return sort_array(transform(retained, to_output_struct))


def _explode_bands(
    tokenized: DataFrame, window_starts: Column, bands: int
) -> DataFrame:
    """Explode to one row per ``window`` and ``band``, with shingle hashes padded by repeating the last shingle.

    These rows exist only within a whole-stage codegen loop, so ``words`` is shared rather than copied.
    """

    def shingle_hash(offset: int) -> Column:
        start = least(col("window") + offset, _shingle_count("words") - 1)
        return xxhash64(*[get("words", start + i) for i in range(SHINGLE_WORDS)])

    windows = tokenized.withColumn("window", explode(window_starts))
    windows = windows.withColumns(
        {f"shingle_{offset}": shingle_hash(offset) for offset in range(WINDOW_SHINGLES)}
    )
    return windows.withColumn("band", explode(lit(list(range(bands)))))


def _min_hash(row: int) -> Column:
    seed = col("band") if row == 0 else bitwise_not("band")
    return least(
        *[xxhash64(seed, f"shingle_{offset}") for offset in range(WINDOW_SHINGLES)]
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingle_count(words_col: str) -> Column:
    return size(words_col) - (SHINGLE_WORDS - 1)


def _shingles(words_col: str) -> Column:
    starts = index_range(_shingle_count(words_col))
    return transform(
        starts,
        lambda start: array_join(F.slice(words_col, start + 1, SHINGLE_WORDS), " "),
    )
