"""Column expressions for text spans. A span is the half-open interval ``[start, end)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def index_range(count: Column, step: int = 1) -> Column:
    """Return an array equivalent to ``range(0, count, step)``, or null if the range is empty."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step)))


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    # Bind the sorted bounds to a lambda argument so the sort is evaluated once rather than on every reference.
    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(bounds), merge)[0]


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def exclude_spans(items: Column, spans: Column) -> Column:
    """Return the elements of ``items`` outside ``spans``, which must be sorted and disjoint."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(items))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )
    )
