"""Build a bin-packing plan from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so the planner works on counts and fills many sequences
at once. Plan size and planning cost depend on the capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern of (chunk length, chunk count) ``runs`` and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(counts: np.ndarray) -> list[Layout]:
    """Return layouts that pack ``counts[length]`` chunks of each length. The capacity is ``len(counts) - 1``."""
    fixed_layouts, remaining_counts = fix_dominant_sets(counts)
    return fixed_layouts + best_fit_decreasing(remaining_counts)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Apply the Martello-Toth (1990) reduction, returning part of an optimal packing and the remaining counts.

    A set of chunks A dominates a set B if B can be partitioned into groups that each fit in the space
    of a distinct chunk of A. A set that dominates all other feasible sets containing a given chunk can
    be fixed permanently. Removing chunks only eliminates alternatives, so the set is reused until its
    chunks run out.
    """
    counts, fixed_layouts, changed = counts.copy(), [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_lengths := _find_dominant_set(counts, length)) is not None
            ):
                runs = tuple(Counter([length, *map(int, other_lengths)]).items())
                num_sequences = min(
                    int(counts[chunk_length]) // num_chunks
                    for chunk_length, num_chunks in runs
                )
                for chunk_length, num_chunks in runs:
                    counts[chunk_length] -= num_chunks * num_sequences
                fixed_layouts.append(Layout(runs, num_sequences))
                changed = True
    return fixed_layouts, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence with enough free space."""
    capacity = len(counts) - 1
    by_free_space: list[tuple[int, Layout]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, Layout((), remaining))
            )
            # The chosen sequence remains the best fit for this length until no more chunks fit.
            num_chunks = min(free_space // length, remaining)
            num_sequences = min(layout.sequences, remaining // num_chunks)
            insort(
                by_free_space,
                (
                    free_space - num_chunks * length,
                    Layout((*layout.runs, (length, num_chunks)), num_sequences),
                ),
            )
            if layout.runs and num_sequences < layout.sequences:
                insort(
                    by_free_space,
                    (free_space, Layout(layout.runs, layout.sequences - num_sequences)),
                )
            remaining -= num_chunks * num_sequences
    return [layout for _, layout in by_free_space]


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two chunk lengths that form a dominant set with ``length``, or None if dominance is unproven."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return ()
    longest = candidates[-1]
    if longest == free_space:
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more chunks fit. Pair each candidate with the longest preceding one that still fits.
    pair_index = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    has_pair = pair_index >= 0
    if np.all((candidates + candidates[pair_index])[has_pair] <= longest):
        return (longest,)
    if has_pair[-1] and candidates[pair_index[-1]] == candidates[pair_index.max()]:
        return longest, candidates[pair_index[-1]]
    return None
