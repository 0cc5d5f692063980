"""Group near-duplicate documents whose 64-bit SimHash fingerprints are within a small Hamming distance.

Identical fingerprints are deduplicated before the search. Spark partitions the distinct fingerprints into
bounded-size buckets so that every near pair shares a bucket, and sorts each bucket by Gray rank. Each task searches
its buckets with a :class:`GrayIndex` and emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermill.frames import lookup_join, union_all
from ordermill.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    dedup_sort_key,
    remove_by_keys,
    row_struct,
)
from ordermill.llm.gray_index import GrayIndex, gray_rank
from ordermill.llm.textbatch import TextBatch, apply_text_udf
from ordermill.operators.graphs import connected_components
from ordermill.operators.hot_keys import skew_aware_join
from ordermill.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_observing,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_ROWS = 100_000
HASH_SEED = 42


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`: the one with the smallest ``doc_id``.

    A text hash breaks ties between different texts with that ID. If the row has exact duplicates, one is kept.
    """
    members = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("group_size") > 1
    )
    key_counts = members.groupBy(
        *DOCUMENT_KEY, col("is_first").alias("spare_one")
    ).count()
    keys_to_remove = key_counts.filter(~col("spare_one") | (col("count") > 1)).drop(
        "count"
    )
    return remove_by_keys(
        select_with_key(docs, row_struct()), keys_to_remove, DOCUMENT_KEY
    ).select("row.*")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id``, ``group_size`` and whether it ``is_first`` in its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    A group's ID is its smallest non-null ``doc_id``, or null if there is none. Texts with no words have fingerprint
    0 and are grouped like any other. ``max_bucket_rows`` bounds per-task memory and does not affect the result.
    """
    fingerprints = materialize(
        select_with_key(docs, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    sort_key = dedup_sort_key(*DOCUMENT_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    roots = link_fingerprints(
        distinct.select("fingerprint"), max_distance, max_bucket_rows
    )
    with_roots = lookup_join(distinct, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"),
        F.sum("rows").alias("group_size"),
        count("*").alias("variants"),
    )
    duplicates = skew_aware_join(
        with_roots.drop("first"),
        groups.filter(col("group_size") > 1),
        ["root"],
        col("variants"),
    )
    first_key = coalesce("first", sort_key)
    return skew_aware_join(
        fingerprints,
        duplicates.drop("root", "variants"),
        ["fingerprint"],
        col("rows"),
        "left",
    ).select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (first_key == sort_key).alias("is_first"),
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a repeated shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    def hash_batch(batch: TextBatch) -> pa.Array:
        return pa.array([hash_text(utf8) for utf8 in batch.texts], pa.int64())

    return apply_text_udf(text, hash_batch, "long")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``root``, the smallest in its connected component. Roots are omitted."""
    if bucket_rows < 1 << (max_distance + 1):
        raise ValueError(
            "bucket_rows must be at least 2 ** (max_distance + 1), or buckets can't be split to fit"
        )
    bucketed = union_all(_assign_buckets(fingerprints, max_distance, bucket_rows))
    sorted_buckets = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", gray_rank(col("fingerprint"))
    )
    edges = sorted_buckets.mapInArrow(
        partial(_spanning_edges, max_distance=max_distance),
        "fingerprint long, root long",
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``bucket`` and ``fingerprint`` such that every near pair shares a bounded-size bucket.

    Fingerprints in a bucket agree on the bits of a mask. If the remaining bits are split into ``max_distance + 1``
    blocks, a near pair must also agree on at least one block (pigeonhole principle). This split is applied to the
    whole table, then recursively to any oversized bucket.
    """
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("long")), [0]
    while True:
        refined_masks = {
            mask: lit(_refine_mask(mask, max_distance + 1)).cast("array<long>")
            for mask in masks
        }
        mask_lookup = create_map(
            *chain.from_iterable(
                (lit(mask).cast("long"), refined_masks[mask]) for mask in masks
            )
        )
        bucketed = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        # Deduplicate, since different masks can produce the same refined mask.
        bucketed = bucketed.distinct() if len(masks) > 1 else bucketed
        bucketed = bucketed.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized, metrics = materialize_observing(
            bucketed.groupBy("bucket", "mask")
            .count()
            .filter(col("count") > bucket_rows),
            rows=count("*"),
            masks=collect_set("mask"),
        )
        if not metrics["rows"]:
            yield bucketed.select("bucket", "fingerprint")
            return
        oversized = broadcast_if_small(oversized, metrics["rows"])
        yield bucketed.join(oversized, ["bucket", "mask"], "left_anti").select(
            "bucket", "fingerprint"
        )
        pending, masks = materialize(
            bucketed.join(oversized, ["bucket", "mask"], "left_semi")
        ), sorted(metrics["masks"])


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into blocks, and return the mask extended by each block."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [
        mask
        + sum(
            unset_bits[
                n
                * len(unset_bits)
                // num_blocks : (n + 1)
                * len(unset_bits)
                // num_blocks
            ]
        )
        for n in range(num_blocks)
    ]


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to the root of its connected component within its bucket."""
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        roots = np.arange(len(fingerprints))
        unsigned = fingerprints.view(np.uint64)
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        for left, right in GrayIndex(unsigned).search(
            unsigned, roots + 1, bucket_ends, max_distance
        ):
            roots = _union_roots(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_roots],
                "root": fingerprints[roots[non_roots]],
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into 2 x N arrays of buckets and fingerprints, never splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` index pair using vectorized union-find, and return the new roots."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
