"""Vectorised processing of text batches as flat NumPy arrays of bytes, words and hashes."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Byte translation tables that lower-case ASCII letters and map word separators to spaces.
FOLD_CASE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * 6).encode(),
)
FOLD_PUNCTUATION = bytes(
    32 if chr(byte) in string.punctuation else byte for byte in FOLD_CASE
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_KEY_BATCH_SIZE = 32_768


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def generate_salts(count: int) -> np.ndarray:
    """Generate pseudorandom salts that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def group_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of contiguous groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def chunk_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` elements that cover ``count`` elements."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class KeyIndex:
    """Exact-match hash index over distinct uint64 keys. Unlike Arrow's ``index_in``, it hashes them only once.

    The hash is bijective. Its high bits select a slot that stores the remaining bits and the key's row index, so one
    memory access both locates and verifies a key. On a collision, the key with the highest ``priority`` keeps the slot
    and the others move to a smaller overflow index.
    """

    def __init__(self, keys: np.ndarray, priority: np.ndarray | None = None) -> None:
        self._count = len(keys)
        self._bits = max(len(keys).bit_length(), 17)
        self._table = np.full(1 << self._bits, len(keys), np.uint64)
        order = (
            np.arange(len(keys))
            if priority is None
            else np.argsort(priority, kind="stable")
        )
        for chunk in chunk_slices(len(keys), _KEY_BATCH_SIZE):
            hashes = keys.take(order[chunk]) * GOLDEN_RATIO_64
            self._table[self._places(hashes)] = hashes << self._bits | order[
                chunk
            ].astype(np.uint64)
        is_displaced = np.ones(len(keys) + 1, bool)
        for chunk in chunk_slices(len(self._table), _KEY_BATCH_SIZE):
            is_displaced[self._table[chunk].view(np.int64) & len(self._table) - 1] = (
                False
            )
        order = order[is_displaced[order]].astype(np.int32)
        self._displaced = np.append(order, np.int32(-1))
        self._next = KeyIndex(keys[order] * GOLDEN_RATIO_64) if len(order) else None

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is not found."""
        hashes = keys * GOLDEN_RATIO_64
        rows = self._table.take(self._places(hashes), mode="wrap")
        rows ^= hashes << self._bits
        (misses,), rows = (rows >= self._count).nonzero(), rows.view(np.int64)
        if len(misses):
            rows[misses] = (
                self._displaced.take(self._next.find(hashes.take(misses)))
                if self._next
                else -1
            )
        return rows

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits).view(np.int64)


@dataclass(frozen=True)
class WordBuffer:
    """Words from a batch of texts, stored as byte ranges in one buffer with spaces around every word.

    Attributes:
        counts: the number of words in each text.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = FOLD_CASE) -> WordBuffer:
        encoded = utf8_bytes(texts)
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != ord(" "))) + 1
        starts = boundaries[::2].copy()
        first_word_indices = np.searchsorted(
            starts, group_offsets([len(text) + 1 for text in encoded])
        )
        return cls(data, starts, boundaries[1::2] - starts, np.diff(first_word_indices))

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each range into a uint64."""
        return (
            sliding_uint64_view(self.data)[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(self.packed(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        offsets = 8 * (positions_in_group(extra_block_counts) + 1)
        block_hashes = mix64(
            self.packed(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(block_hashes + offsets.astype(np.uint64)),
            group_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle ending at each word; shingles are shorter at the start of a text."""
        hashes = self.hashes()
        positions = positions_in_group(self.counts)
        shingles = hashes.copy()
        for lag, multiplier in enumerate(generate_salts(width - 1) | 1, start=1):
            shingles[lag:] += hashes[:-lag] * multiplier * (positions[lag:] >= lag)
        return mix64(shingles)
