"""Vectorized tokenization and hashing with NumPy, for the operators that count or weight n-grams."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ASCII = bytes(range(0x80, 0x100))

# Bytes of text processed per batch. This bounds task memory and keeps the arrays in the CPU cache.
BATCH_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenSpans(NamedTuple):
    """The start and end offsets of each token in a batch, and the index of the text that contains it."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBatch:
    """Concatenated UTF-8 texts, with a newline before and after each so that no token spans two texts."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def __len__(self) -> int:
        return len(self.texts)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.joined.translate(class_table), np.uint8)

    def tokens(self, class_table: bytes) -> TokenSpans:
        """Return the spans of consecutive bytes with the same non-zero class. Whitespace must map to class 0."""
        byte_classes = self.classify(class_table)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        starts = boundaries[start_indices]
        text_indices = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds))
        )
        return TokenSpans(starts, boundaries[start_indices + 1], text_indices)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
        words = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))

        def read_words(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            return words[offsets] << (
                8 * np.maximum(offsets + 8 - span_ends, 0)
            ).astype(np.uint64)

        hashes = combine_hashes(
            read_words(starts, ends), (ends - starts).astype(np.uint64)
        )
        long_spans = np.flatnonzero(ends - starts > 8)
        tail_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        tail_offsets = np.cumsum(tail_counts) - tail_counts
        word_indices = (
            np.arange(len(span_indices)) - np.repeat(tail_offsets, tail_counts) + 1
        )
        tail_hashes = combine_hashes(
            read_words(starts[span_indices] + 8 * word_indices, ends[span_indices]),
            ~word_indices.astype(np.uint64),
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, tail_offsets)
        return hashes


def build_byte_class_table(*groups: bytes) -> bytes:
    """Build a lookup table mapping bytes in the n-th group to class n (1-based) and all other bytes to class 0."""
    return bytes(
        next((n for n, group in enumerate(groups, 1) if byte in group), 0)
        for byte in range(256)
    )


def all_bytes_except(excluded: bytes) -> bytes:
    """Return every byte value that is not in ``excluded``."""
    return bytes(byte for byte in range(256) if byte not in excluded)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values element-wise."""
    mixed = (left ^ (left >> np.uint64(32))) * _HASH_MULTIPLIER
    mixed = ((mixed ^ (mixed >> np.uint64(29))) + right) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_token_pairs(
    hashes: np.ndarray, text_indices: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and text indices of token pairs that are ``distance`` apart in the same text."""
    same_text = text_indices[:-distance] == text_indices[distance:]
    return (
        combine_hashes(hashes[:-distance], hashes[distance:])[same_text],
        text_indices[distance:][same_text],
    )


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes for the NumPy kernels, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_batches(
    column: pa.Array,
    preprocess: Callable[[bytes], bytes] = bytes,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[TextBatch]:
    """Yield batches of about ``batch_bytes`` from a :func:`to_utf8_bytes` column. Texts are never split."""
    texts, size = [], 0
    for value in column:
        texts.append(preprocess(value.as_py()))
        size += len(texts[-1])
        if size >= batch_bytes:
            yield TextBatch(texts)
            texts, size = [], 0
    if texts:
        yield TextBatch(texts)


def apply_text_udf(
    text: Column | str,
    batch_fn: Callable[[TextBatch], pa.Array],
    result_type: str,
    preprocess: Callable[[bytes], bytes] = bytes,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that returns one value per text. Only the text column leaves the JVM."""

    @arrow_udf(result_type)
    def process_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(column, preprocess)]
        )

    return process_batches(to_utf8_bytes(text))


def compute_histogram(
    df: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``bucket_fn`` yields each index below ``num_buckets``, across all rows.

    Each task pre-aggregates locally, so at most ``num_buckets`` rows are shuffled per task or collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for buckets in bucket_fn(batch):
                np.add.at(counts, buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonempty_buckets, "n": counts[nonempty_buckets]})

    totals = (
        df.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts
