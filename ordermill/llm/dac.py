"""Directly addressable codes (DACs): a variable-length integer encoding that supports random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of those that need one, and so on. A continuation bitmap flags the values with more chunks. A value's
rank (the number of set bits before it), which a rank directory gives in constant time, is its position in the next
level. See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013).

The layout, in little-endian 64-bit words: the number of levels; each level's chunk width and count; and for each
level its chunks, followed (except in the last level) by its bitmap padded to 512-bit blocks and its rank directory,
which holds the number of set bits before each block.
"""

from typing import NamedTuple, Protocol

import numpy as np

WORD_DTYPE = np.dtype("<u8")
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


class WordArray(Protocol):
    """A sequence of 64-bit words indexable by an array of positions, such as an array, a memory map or a file."""

    def __getitem__(self, positions: np.ndarray) -> np.ndarray: ...


class _Level(NamedTuple):
    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


def encode(values: np.ndarray) -> np.ndarray:
    """Encode an array of unsigned 32-bit integers as 64-bit words."""
    widths = optimal_chunk_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            high_bits = values >> np.uint32(width)
            has_next = high_bits != 0
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(values) % BLOCK_BITS)), bitorder="little"
            ).view(WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, BLOCK_WORDS)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            parts += [bitmap, np.cumsum(popcounts) - popcounts]
            values = high_bits.compress(has_next)
    return np.concatenate([np.array(header, WORD_DTYPE), *parts])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmaps, rank directories and word padding."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (1 + 1 / BLOCK_WORDS) * (
                high < max_bits
            )
            candidates.append(
                (
                    counts_by_bit[low] * bits_per_value + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


class DacReader:
    """Reader for the output of :func:`encode`, starting at word ``start_offset`` of ``words``."""

    def __init__(self, words: WordArray, start_offset: int = 0):
        self._words, self._levels = words, []
        num_levels = words[np.array([start_offset])].item()
        level_headers = (
            words[start_offset + 1 + np.arange(2 * num_levels)]
            .reshape(num_levels, 2)
            .tolist()
        )
        offset = start_offset + 1 + 2 * num_levels
        for width, count in level_headers:
            bitmap_offset = offset + _ceil_div(count, 64 // width)
            num_blocks = _ceil_div(count, BLOCK_BITS)
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * BLOCK_WORDS,
                )
            )
            offset = bitmap_offset + num_blocks * (BLOCK_WORDS + 1)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each reads one chunk, bitmap block and directory entry per level."""
        if ((positions < 0) | (positions >= self._levels[0].count)).any():
            raise IndexError("A position is outside the sequence")
        values = np.zeros(len(positions), WORD_DTYPE)
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            word_index, slot = np.divmod(positions, 64 // level.width)
            chunks = self._words[level.chunks + word_index] >> (
                slot * level.width
            ).astype(WORD_DTYPE)
            values[pending] |= (chunks & ((1 << level.width) - 1)) << shift
            if level is not self._levels[-1]:
                has_next, ranks = self._marks(level, positions)
                pending = pending[has_next]
                positions = ranks[has_next]
                shift = shift + level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values. This is faster than calling :meth:`take` on every position."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack(
                self._words[np.arange(level.chunks, level.bitmap)], level.width
            )[: level.count]
            if high_bits is not None:
                bitmap = self._words[np.arange(level.bitmap, level.directory)]
                has_next = np.unpackbits(
                    bitmap.view(np.uint8), count=level.count, bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_next)] |= high_bits << np.uint32(level.width)
            high_bits = values
        return high_bits

    def _marks(
        self, level: _Level, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's continuation bit and its rank (the number of set bits before it)."""
        block, bit = np.divmod(positions, BLOCK_BITS)
        words = self._words[
            level.bitmap + block[:, None] * BLOCK_WORDS + np.arange(BLOCK_WORDS)
        ]
        word = words[np.arange(len(positions)), bit // 64]
        bit_offset = (bit % 64).astype(WORD_DTYPE)
        prefix_popcount = (
            np.bitwise_count(words) * (np.arange(BLOCK_WORDS) < bit[:, None] // 64)
        ).sum(axis=1, dtype=WORD_DTYPE)
        ranks = (
            self._words[level.directory + block]
            + prefix_popcount
            + np.bitwise_count(word & ((np.uint64(1) << bit_offset) - 1))
        )
        return (word >> bit_offset & 1).astype(bool), ranks.astype(np.int64)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks without crossing word boundaries, so each chunk can be read from a single word."""
    rows = np.pad(chunks, (0, -len(chunks) % (64 // width))).reshape(-1, 64 // width)
    return rows @ (np.uint64(1) << _shifts(width))


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    return (words[:, None] >> _shifts(width)).astype(np.uint32).ravel() & np.uint32(
        (1 << width) - 1
    )


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD_DTYPE) * np.uint64(width)


def _ceil_div(count: int, size: int) -> int:
    return -(-count // size)
