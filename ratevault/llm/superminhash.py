"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash draws an independent value per element and slot. SuperMinHash permutes the slots for
each element and gives the j-th slot a candidate value between j and j + 1. An element that is the
minimum in one slot is thus less likely to be the minimum in another, which reduces the variance of the
estimate by up to half. It also allows early termination: once all of a set's slots are filled, no
higher rank can lower them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratevault.llm.arrays import (
    WordBuffer,
    group_offsets,
    mix64,
    group_indices,
    generate_salts,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
# Each element stores its own slot permutation, so process elements in batches to bound memory.
_ELEMENTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. They become
    a candidate pair if they agree in any of the ``bands`` bands of ``rows`` slots. With the defaults, the
    false negative rate for a pair exactly at the threshold is below three in a million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words = WordBuffer.of(texts)
        shingles = words.shingles(self.shingle_words)
        sets = []
        for start, stop in pairwise(group_offsets(words.counts).tolist()):
            hashes = np.sort(
                shingles[max(min(start + self.shingle_words, stop) - 1, start) : stop]
            )
            is_duplicate = hashes[1:] == hashes[:-1]
            sets.append(
                hashes[np.append(True, ~is_duplicate)] if is_duplicate.any() else hashes
            )
        return sets

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket for each set and band: a hash of the band's index and slot values."""
        num_slots = self.bands * self.rows
        salted = mix64(compute_signatures(sets, num_slots) + generate_salts(num_slots))
        return (
            salted.reshape(len(sets), self.bands, self.rows).sum(axis=2).view(np.int64)
        )


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature row per set. Values hold the minimum's rank in the high 32 bits, its fraction in the low 32."""
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = group_indices([len(hashes) for hashes in sets])
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        _update_signatures(
            signatures,
            elements[start : start + _ELEMENTS_PER_BATCH],
            set_ids[start : start + _ELEMENTS_PER_BATCH],
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place, advancing all Fisher-Yates shuffles in lockstep until each set terminates."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    is_active = np.bincount(set_ids, minlength=len(signatures)) > 0
    for rank, salt in enumerate(generate_salts(num_slots)):
        hashes = mix64(elements + salt)
        current_idx = offsets + rank
        swap_idx = current_idx + ((hashes >> 32) * (num_slots - rank) >> 32).view(
            np.int64
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + permutations[swap_idx],
            (hashes & 0xFFFFFFFF) | (rank << 32),
        )
        permutations[swap_idx] = permutations[current_idx]

        active_sets = np.flatnonzero(is_active)
        finished_sets = active_sets[signatures[active_sets].max(axis=1) >> 32 <= rank]
        if len(finished_sets) == len(active_sets):
            return
        if len(finished_sets):
            is_active[finished_sets] = False
            element_mask = is_active[set_ids]
            elements = elements[element_mask]
            set_ids = set_ids[element_mask]
            offsets = offsets[element_mask]
