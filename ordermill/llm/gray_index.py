"""A tree index over 64-bit fingerprints in Gray code order, for Hamming distance search within a partition.

Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits that are common to all
fingerprints in its subtree and not stored by an ancestor. A search accumulates the Hamming distance as it descends,
and prunes a subtree as soon as the distance exceeds the threshold. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned

FAN_OUT = 4
# Number of queries that traverse the tree together, which bounds the memory used by the search frontier.
SEARCH_BATCH_SIZE = 2048


def gray_rank(code: Column) -> Column:
    """Return the rank of a bit pattern in the reflected Gray code, offset so that it sorts as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(1 << 63))


class GrayIndex:
    """Tree index over a non-empty array of fingerprints. Any order is correct, but Gray code order is faster."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels = []
        and_bits = or_bits = fingerprints
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_varying_bits = np.repeat(parent_and ^ parent_or, FAN_OUT)[
                : len(and_bits)
            ]
            self._levels.append((~(and_bits ^ or_bits) & parent_varying_bits, and_bits))
            and_bits, or_bits = parent_and, parent_or
        self._levels.append((~(and_bits ^ or_bits), and_bits))

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, position) for matches within ``max_distance`` in each query's range."""
        active_queries = np.flatnonzero(starts < ends)
        for batch_start in range(0, len(active_queries), SEARCH_BATCH_SIZE):
            query_ids = active_queries[batch_start : batch_start + SEARCH_BATCH_SIZE]
            nodes = np.zeros(len(query_ids), np.int64)
            distances = np.zeros(len(query_ids), np.uint8)
            for height, (masks, patterns) in reversed(list(enumerate(self._levels))):
                width = FAN_OUT**height
                children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
                overlapping = (children * width < ends[query_ids, None]) & (
                    (children + 1) * width > starts[query_ids, None]
                )
                parents = np.nonzero(overlapping)[0]
                nodes = children[overlapping]
                query_ids = query_ids[parents]
                distances = distances[parents] + np.bitwise_count(
                    (queries[query_ids] ^ patterns[nodes]) & masks[nodes]
                )
                within_threshold = distances <= max_distance
                query_ids = query_ids[within_threshold]
                nodes = nodes[within_threshold]
                distances = distances[within_threshold]
            yield query_ids, nodes
