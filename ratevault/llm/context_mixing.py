"""Predict a text bit by bit with logistic context mixing (Mahoney, 2005).

- *Predictors.* Each maps a context (the last few bytes or the current word prefix) to slots that hold
  the corpus counts of 0 and 1 for every bit of the next nibble.
- *Mixer.* Predictions are combined as a weighted sum of logits. A gate selects the weights by bit position and
  by which predictors have seen their context often enough to be confident.
- *Online learning.* Each text has its own copy of the weights and the refinement table, updated by gradient descent
  after every block. A bit is always scored before it is trained on, and this state is reset for every text.
- *Refinement.* An adaptive table corrects the mixed logit based on its value and the byte's preceding bits.

Texts are processed in batches, so that each numpy call is vectorised over thousands of bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratevault.llm.arrays import (
    KeyIndex,
    group_offsets,
    chunk_slices,
    sliding_uint64_view,
    mix64,
    utf8_bytes,
)

# Lengths in bytes of the fixed-order contexts. One additional predictor uses the current word prefix.
CONTEXT_ORDERS = (1, 3, 6)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
BLOCK_BYTES = 256
# Flag bit that marks a high-nibble cell.
HIGH_NIBBLE_MARKER = 256

# This byte never occurs in UTF-8. It terminates every text and pads the context before its start.
_END_OF_TEXT = b"\xff"
_HISTORY_BYTES = 8
_LONGEST = len(CONTEXT_ORDERS) - 1
_WORD = len(CONTEXT_ORDERS)
_LANES = 32
_CELLS_AT_ONCE = 16_384
_BYTES_AT_ONCE = 32_768
_EVENT_BATCH_SIZE = 4_096
_CONFIDENT_COUNT_THRESHOLD = 12
_LOGIT_UNIT = 1 / 12
_REFINEMENT_BINS = 15
_ONLINE_RATE = 5e-4
# Clip updates, or a text in an unseen script would make the weights overshoot their optimum.
_MAX_ONLINE_STEP = 0.05
_FIT_LEARNING_RATE = 0.04

# Branch IDs in the binary tree of bytes, by byte and bit position: a leading 1, then the prefix through that bit.
_BRANCHES = np.arange(256, 512)[:, None] >> np.arange(7, -1, -1)
_REFINEMENT_MIDPOINTS = ((_BRANCHES + 0.5) * _REFINEMENT_BINS).astype(np.float32)
_GATE_VALUES = 2 ** np.arange(NUM_PREDICTORS, dtype=np.int8)[:, None, None]
_GATE_ONE_HOT = np.eye(2**NUM_PREDICTORS, dtype=np.float32)
_BITS = (_BRANCHES % 2).astype(np.int32)
_SIGNS = 2 * _BITS - 1
# Number of byte values that share a prefix of 0 to 8 bits.
_WIDTHS = 256 >> np.arange(9, dtype=np.uint16)

# Looks up the paths of missing events in externally stored counts. Returns 0 for an unknown context.
FallbackPathLookup = Callable[[np.ndarray], np.ndarray]


class Mixer(NamedTuple):
    """Weights indexed by predictor, gate and bit position, and corrections indexed by branch and logit bin.

    The corrections of a node's two branches mirror each other, so that their probabilities sum to one.
    """

    weights: np.ndarray
    corrections: np.ndarray


class Counts(NamedTuple):
    """Distinct ``cells`` in ascending order, with their occurrence counts in ``times``.

    A cell is ``16 * slot + observed nibble``. From the most significant bit, a slot packs the predictor (2 bits),
    the context (53 bits) and the high nibble (5 bits, or 16 while the high nibble itself is being predicted).
    Word contexts are hashed; other contexts are stored exactly.
    """

    cells: np.ndarray
    times: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Counts:
        return Counts(self.cells[rows], self.times[rows])


def sum_counts(parts: Sequence[Counts]) -> Counts:
    combined = Counts(
        *map(
            np.concatenate, zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *parts)
        )
    )
    combined = combined.take(np.argsort(combined.cells, kind="stable"))
    starts = run_bounds(combined.cells)[:-1]
    return Counts(combined.cells[starts], np.add.reduceat(combined.times, starts))


def add_high_nibble_counts(events: Counts) -> Counts:
    """Return the low-nibble counts together with the high-nibble counts derived from them."""
    return sum_counts([events, Counts(_high_nibble_cells(events.cells), events.times)])


def _high_nibble_cells(cells: np.ndarray) -> np.ndarray:
    """Map each low-nibble cell to the high-nibble cell of the same byte."""
    return cells >> 9 << 9 | HIGH_NIBBLE_MARKER | cells >> 4 & 15


def _count_events(events: np.ndarray) -> Counts:
    """Sort the events in place and count them."""
    events.sort()
    bounds = run_bounds(events)
    return Counts(events[bounds[:-1]], np.diff(bounds))


def _add_lower_order_counts(highest_order: Counts, words: Counts) -> Counts:
    """Return event counts for all predictors, deriving the lower orders from ``highest_order``."""
    predictor_counts = [highest_order, words]
    for predictor in reversed(range(_LONGEST)):
        predictor_counts.insert(0, _marginalise_counts(predictor_counts[0], predictor))
    return Counts(*map(np.concatenate, zip(*predictor_counts)))


def _marginalise_counts(higher_order: Counts, predictor: int) -> Counts:
    """Aggregate the next higher order's counts into those of a predictor with at most three bytes of context."""
    order = CONTEXT_ORDERS[predictor]
    contexts = (
        higher_order.cells >> 9 + 8 * (CONTEXT_ORDERS[predictor + 1] - order)
        & 256**order - 1
    )
    # Pack each event and its count into one integer, which is much faster to sort than pairs.
    packed = (contexts << 8 | higher_order.cells & 255) << 32 | higher_order.times.view(
        np.uint64
    )
    packed.sort()
    starts = run_bounds(packed >> 32)[:-1]
    events = packed[starts] >> 32
    times = np.add.reduceat(packed.view(np.int64) & 2**32 - 1, starts)
    return Counts(events >> 8 << 9 | events & 255 | predictor << 62, times)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def _context_aligned_slices(events: np.ndarray) -> Iterator[slice]:
    """Slice sorted events into batches of about ``_EVENT_BATCH_SIZE`` without splitting a context."""
    starts = np.unique(np.searchsorted(events, events[::_EVENT_BATCH_SIZE] >> 9 << 9))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(events)])
    )


class ByteStream:
    """The concatenated ``bytes`` of texts, with A to Z lower-cased and an end-of-text marker after each text.

    An event is a byte in a predictor's context, encoded as the byte's low-nibble cell.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = utf8_bytes(texts)
        padded = np.frombuffer(
            (_END_OF_TEXT * _HISTORY_BYTES).join([b"", *encoded, _END_OF_TEXT]).lower(),
            np.uint8,
        )
        self.sizes = np.array(
            [len(text) + len(_END_OF_TEXT) for text in encoded], np.int64
        )
        self.starts = group_offsets(self.sizes)[:-1]

        is_real = padded[_HISTORY_BYTES:] != _END_OF_TEXT[0]
        is_real[
            group_offsets(self.sizes + _HISTORY_BYTES - len(_END_OF_TEXT))[:-1]
            + self.sizes
            - 1
        ] = True
        self.bytes = padded[_HISTORY_BYTES:][is_real]
        self._padded, self._is_real = padded, is_real

    @property
    def counts(self) -> Counts:
        """The counts of both high and low nibbles."""
        return add_high_nibble_counts(self.count_events())

    def count_events(self) -> Counts:
        return _add_lower_order_counts(self._count(_LONGEST), self._count(_WORD))

    def _count(self, predictor: int) -> Counts:
        events = np.empty(len(self.bytes), np.uint64)
        for part in chunk_slices(len(events), _BYTES_AT_ONCE):
            events[part] = self.events(predictor, part)
        return _count_events(events)

    def events(self, predictor: int, part: slice) -> np.ndarray:
        """Return a predictor's events for ``part``. Histories take 8x the memory, so they are built on demand."""
        bounds = np.array(part.indices(len(self.bytes))[:2])
        start, stop = bounds + (_HISTORY_BYTES - len(_END_OF_TEXT)) * np.searchsorted(
            self.starts[1:], bounds, "right"
        )
        padded = self._padded[start : stop + _HISTORY_BYTES]
        is_real = self._is_real[start:stop]
        events = sliding_uint64_view(padded)[:-1][is_real]
        if predictor < len(CONTEXT_ORDERS):
            events >>= 64 - 8 * CONTEXT_ORDERS[predictor]
        else:
            events = mix64(events >> _bits_before_word(padded)[is_real]) >> 11
        events <<= 9
        events |= self.bytes[part]
        events |= predictor << 62
        return events

    def groups(self) -> Iterator[np.ndarray]:
        """Batch the indices of texts with similar lengths, longest first."""
        order = np.argsort(-self.sizes, kind="stable")
        return (order[part] for part in chunk_slices(len(order), _LANES))

    def blocks(self, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the remaining byte counts and next block offsets of a group's unfinished texts."""
        for offset in range(0, self.sizes[group[0]], BLOCK_BYTES):
            texts = group[self.sizes[group] > offset]
            yield self.sizes[texts] - offset, self.starts[texts] + offset


def _bits_before_word(padded: np.ndarray) -> np.ndarray:
    """For each byte, count the history bits that precede the current word prefix and its leading delimiter."""
    in_word = (padded > ord(" ")) & (padded != _END_OF_TEXT[0])
    size = len(padded) - _HISTORY_BYTES
    in_same_word = np.ones(size, bool)
    before_word = np.full(size, _HISTORY_BYTES - 1, np.uint8)
    for lag in range(1, _HISTORY_BYTES):
        in_same_word &= in_word[_HISTORY_BYTES - lag : -lag]
        before_word -= in_same_word.view(np.uint8)
    return before_word * 8


class Predictions:
    """Counts of complete contexts, indexed for event lookup. Unpacks like :class:`Counts`.

    An event's path packs the logits of its eight bits into one integer, so they take a single memory access.
    Its totals count the bytes seen in the same context that share its first 0 to 8 bits.
    """

    def __init__(self, counts: Counts) -> None:
        is_event = counts.cells & HIGH_NIBBLE_MARKER == 0
        self._running = group_offsets(counts.times[is_event])
        self.events = counts.cells[is_event]

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(add_high_nibble_counts(self.event_counts()))

    @property
    def cells(self) -> np.ndarray:
        return Counts(*self).cells

    def event_counts(self) -> Counts:
        return Counts(self.events, np.diff(self._running))

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(
            self.events, np.diff(self._running).clip(max=2**16 - 1).astype(np.uint16)
        )

    @cached_property
    def _known_paths(self) -> np.ndarray:
        # Evict the cached neighbours, which are only needed for fitting.
        vars(self).pop("_neighbours", None)
        paths = np.empty(len(self.events), np.int64)
        for part in _context_aligned_slices(self.events):
            counts = Counts(
                self.events[part], self._running[1:][part] - self._running[part]
            )
            paths[part] = _to_paths(
                counts.cells, _within_group_totals(counts), counts.times
            )
        return paths

    @cached_property
    def _neighbours(self) -> np.ndarray:
        """The number of events before and after each event that share its context and first 0 to 7 bits."""
        neighbours = np.empty((2, len(self.events), 8), np.uint8)
        for part in _context_aligned_slices(self.events):
            # An event has fewer than 256 neighbours, so the low byte of each index is enough to count them.
            indices, (before, after) = (
                np.arange(part.stop - part.start).astype(np.uint8),
                neighbours[:, part],
            )
            for bits, (bounds, runs) in enumerate(
                _runs_by_bit_prefix(self.events[part])
            ):
                bounds = bounds.astype(np.uint8)
                before[:, bits], after[:, bits] = (
                    indices - bounds.take(runs),
                    bounds[1:].take(runs) - indices - 1,
                )
        return neighbours

    @cached_property
    def _lacks_shorter(self) -> np.ndarray:
        """A mask of highest-order events with a lower-order event missing from this table. False for row -1."""
        mask = np.zeros(len(self.events) + 1, bool)
        for part in chunk_slices(len(self.events), _EVENT_BATCH_SIZE):
            rows = part.start + np.flatnonzero(self.events[part] >> 62 == _LONGEST)
            events = self.events[rows]
            for predictor, order in enumerate(CONTEXT_ORDERS[:_LONGEST]):
                contexts = (
                    events >> 9 + 8 * (CONTEXT_ORDERS[_LONGEST] - order)
                    & 256**order - 1
                )
                mask[rows] |= (
                    self._index.find(contexts << 9 | events & 255 | predictor << 62) < 0
                )
        return mask

    def paths(self, events: np.ndarray) -> np.ndarray:
        """Return the path of each event, or 0 (even odds) if its context is unknown."""
        rows = self._index.find(events)
        paths = np.zeros(len(events), np.int64)
        paths[rows >= 0] = self._known_paths[rows[rows >= 0]]
        unseen = np.flatnonzero(rows < 0)
        unseen = unseen[self._search_totals(events[unseen], _WIDTHS[:1])[0] > 0]
        for part in chunk_slices(len(unseen), _EVENT_BATCH_SIZE):
            batch = events[unseen[part]]
            totals = self._search_totals(batch, _WIDTHS)
            paths[unseen[part]] = _to_paths(batch, totals[:-1].T, totals[-1])
        return paths

    def withheld_paths(
        self, held_out: Counts, group_starts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the paths of counted events, each excluding its group's ``held_out`` counts.

        A group begins at each of ``group_starts``, and wherever the events stop ascending.
        """
        rows = self._index.find(held_out.cells)
        withheld = _within_group_totals(held_out, group_starts)
        paths = np.empty_like(held_out.times)
        for part in chunk_slices(len(rows), _EVENT_BATCH_SIZE):
            totals, times = self._totals_at(rows[part], self._running)
            paths[part] = _to_paths(
                held_out.cells[part],
                totals - withheld[part],
                times - held_out.times[part],
            )
        return paths

    def missing(self, stream: ByteStream, withhold: bool) -> Counts:
        """Return the events that :meth:`read` will request from ``others``, with their counts in the stream."""
        rows = np.empty(len(stream.bytes), np.int32)
        is_seen = np.zeros(len(self.events) + 1, bool)
        unmatched = []
        for predictor in (_LONGEST, _WORD):
            unmatched.append(_count_events(self._locate(stream, predictor, rows)))
            if predictor == _LONGEST:
                partial_matches = _count_events(
                    self.events[rows[self._lacks_shorter[rows]]]
                )
            if withhold:
                is_seen[rows] = True
        candidates = _add_lower_order_counts(
            sum_counts([unmatched[0], partial_matches]), unmatched[1]
        )
        missing_counts = candidates.take(self._index.find(candidates.cells) < 0)
        if not withhold:
            return missing_counts
        events = _merge_sorted(
            self.events.compress(is_seen[:-1]), *(counts.cells for counts in unmatched)
        )
        by_predictor = np.split(
            events, np.searchsorted(events, np.uint64([_WORD << 62]))
        )
        events = _add_lower_order_counts(
            *(Counts(cells, np.ones(len(cells), np.int64)) for cells in by_predictor)
        ).cells
        split_entries = _find_split_slots(events)[0]
        split_entries = np.searchsorted(
            missing_counts.cells, split_entries[self._index.find(split_entries) < 0]
        )
        return Counts(
            *map(np.append, missing_counts, missing_counts.take(split_entries))
        )

    def read(
        self, stream: ByteStream, withhold: bool, others: FallbackPathLookup | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a path table and, per predictor, each byte's row in that table, with one block of padding."""
        others = others or (lambda events: np.zeros(len(events), np.int64))
        rows, missing = self._number(stream)
        if withhold:
            return self._paths_without(rows[:, :-BLOCK_BYTES], missing, others), rows
        fallback_paths = others(missing)
        for part in chunk_slices(len(fallback_paths), _BYTES_AT_ONCE):
            unknown = part.start + np.flatnonzero(fallback_paths[part] == 0)
            fallback_paths[unknown] = self.paths(missing[unknown])
        return np.concatenate([self._known_paths, fallback_paths]), rows

    def _paths_without(
        self, rows: np.ndarray, missing: np.ndarray, others: FallbackPathLookup
    ) -> np.ndarray:
        """Return the paths indexed by ``rows``, excluding the rows' own counts. Local events precede ``missing``."""
        buffer = np.zeros(1 + len(self.events) + len(missing), np.int64)
        paths = times = buffer[1:]
        for predictor_rows in rows:
            np.add.at(times, predictor_rows, 1)
        seen = np.flatnonzero(times[: len(self.events)] > 0)
        events = self.events.take(seen)

        split_events, nibbles = _find_split_slots(_merge_sorted(events, missing))
        targets = self._index.find(split_events)
        split_paths = np.empty(len(split_events), np.int64)
        is_local = targets >= 0
        split_paths[is_local] = self.withheld_paths(
            Counts(split_events[is_local], times[targets[is_local]])
        )
        external_events = split_events[~is_local]
        targets[~is_local] = len(self.events) + np.searchsorted(
            missing, external_events
        )

        # Subtracting the held-out counts from the cumulative sums removes them from every total at once.
        cumulative = buffer[: len(self._running)]
        seen_paths = events.view(np.int64)
        np.subtract(
            self._running, np.cumsum(cumulative, out=cumulative), out=cumulative
        )
        for part in chunk_slices(len(seen), _EVENT_BATCH_SIZE):
            seen_paths[part] = _to_paths(
                events[part], *self._totals_at(seen[part], cumulative)
            )
        paths[seen] = seen_paths
        paths[len(self.events) :], split_paths[~is_local] = np.split(
            others(np.append(missing, external_events)), [len(missing)]
        )
        paths.view(np.int32)[2 * targets + nibbles] = split_paths.view(np.int32)[
            2 * np.arange(len(split_events)) + nibbles
        ]
        return paths

    def _number(self, stream: ByteStream) -> tuple[np.ndarray, np.ndarray]:
        """Return each stream event's row index and the distinct missing events, whose rows follow the local ones."""
        rows = np.zeros((NUM_PREDICTORS, len(stream.bytes) + BLOCK_BYTES), np.int32)
        missing = []
        for predictor, predictor_rows in enumerate(rows):
            distinct, ranks = np.unique(
                self._locate(stream, predictor, predictor_rows), return_inverse=True
            )
            ranks += len(self.events) + sum(map(len, missing))
            predictor_rows[np.flatnonzero(predictor_rows < 0)] = ranks
            missing.append(distinct)
        return rows, np.concatenate(missing)

    def _locate(
        self, stream: ByteStream, predictor: int, rows: np.ndarray
    ) -> np.ndarray:
        """Write the row index of each of a predictor's events, or -1, to ``rows``, and return the unmatched events."""
        missing = [self.events[:0]]
        for part in chunk_slices(len(stream.bytes), _BYTES_AT_ONCE):
            events = stream.events(predictor, part)
            rows[part] = self._index.find(events)
            missing.append(events.compress(rows[part] < 0))
        return np.concatenate(missing)

    def _totals_at(
        self, rows: np.ndarray, cumulative: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's totals for prefixes of 0 to 7 bits, and its own count, from the ``cumulative`` sums."""
        before, after = self._neighbours.take(rows, axis=1, mode="wrap")
        indices = rows.repeat(8).reshape(-1, 8)
        inclusive_sums = cumulative[1:]
        totals = inclusive_sums.take(indices + after, mode="clip")
        indices -= before
        totals -= cumulative.take(indices, mode="clip")
        return totals, inclusive_sums.take(rows) - cumulative.take(rows)

    def _search_totals(self, events: np.ndarray, widths: np.ndarray) -> np.ndarray:
        suffix_masks = widths[:, None].astype(np.uint64) - 1
        ends = np.searchsorted(self.events, events | suffix_masks, "right")
        return (
            self._running[ends]
            - self._running[np.searchsorted(self.events, events & ~suffix_masks)]
        )


def _merge_sorted(*sorted_arrays: np.ndarray) -> np.ndarray:
    values = np.concatenate(sorted_arrays)
    values.sort(kind="stable")
    return values


def _find_split_slots(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the slots that span a batch boundary.

    Counts are withheld in batches of ``_CELLS_AT_ONCE`` cells, so these slots are withheld in two segments.
    Returns their events, each upper segment before its lower, and the affected nibble (0 for high, 1 for low).
    """
    high_cells = _high_nibble_cells(events[run_bounds(events >> 4)[:-1]])
    rows, nibbles = [], []
    for cell in _merge_sorted(events, high_cells)[
        _CELLS_AT_ONCE::_CELLS_AT_ONCE
    ].tolist():
        nibble, width, boundary = (
            (0, 256, cell >> 9 << 9 | (cell & 15) << 4)
            if cell & HIGH_NIBBLE_MARKER
            else (1, 16, cell)
        )
        lower, upper, end = np.searchsorted(
            events,
            np.uint64([boundary & -width, boundary, (boundary & -width) + width]),
        )
        rows += [*range(upper, end), *range(lower, upper)]
        nibbles += [nibble] * (end - lower)
    return events[rows], np.array(nibbles, np.intp)


def _runs_by_bit_prefix(
    events: np.ndarray, group_starts: np.ndarray | int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For prefixes of 0 to 7 bits, yield the bounds of runs sharing a context and prefix, and each event's run ID."""
    change = np.full(len(events) + 1, _WIDTHS[0])
    change[1:-1] = np.minimum(events[1:] ^ events[:-1], _WIDTHS[0])
    change[group_starts] = change[1:-1][events[1:] <= events[:-1]] = _WIDTHS[0]
    for width in _WIDTHS[:-1]:
        is_bound = change >= width
        bounds = np.flatnonzero(is_bound)
        is_bound[0] = False
        yield bounds, np.cumsum(is_bound[:-1])


def _within_group_totals(
    counts: Counts, group_starts: np.ndarray | int = 0
) -> np.ndarray:
    """Return each event's totals for prefixes of 0 to 7 bits, within its group."""
    cumulative = group_offsets(counts.times)
    cumulative = cumulative.astype(np.min_scalar_type(-cumulative[-1] - 1))
    totals = np.empty((8, len(counts.times)), cumulative.dtype)
    for bits, (bounds, runs) in enumerate(
        _runs_by_bit_prefix(counts.cells, group_starts)
    ):
        np.diff(cumulative.take(bounds)).take(runs, out=totals[bits], mode="wrap")
    return totals.T


def _to_paths(events: np.ndarray, totals: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Compute event paths from their counts (``times``) and their ``totals`` for prefixes of 0 to 7 bits.

    The first of a nibble's four quantised logits is odd if its slot meets the confidence threshold.
    """
    data = events.view(np.int64) & 255
    totals = totals.astype(
        np.int32 if totals[:, 0].max() < 2**31 else np.int64, order="C"
    ).reshape(-1)
    observed_counts = np.empty_like(totals)
    observed_counts[:-1], observed_counts[7::8] = totals[1:], times
    opposite_counts = totals - observed_counts
    ones = opposite_counts + (observed_counts - opposite_counts) * _BITS.take(
        data, axis=0, mode="wrap"
    ).reshape(-1)
    odds = (ones.astype(np.float32) + 0.25) / (
        (totals - ones).astype(np.float32) + 0.25
    )
    logits = np.rint(np.log(odds) / _LOGIT_UNIT).clip(-127, 127).astype(np.int8)
    logits[::4] = np.maximum(logits[::4], -126) & ~1 | (
        totals[::4] >= _CONFIDENT_COUNT_THRESHOLD
    )
    logits *= _SIGNS.astype(np.int8).take(data, axis=0, mode="wrap").reshape(-1)
    return logits.view(np.int64)


class TextScorer:
    """Scores texts using predictions or count tables, and a mixer that defaults to uniform weights."""

    def __init__(
        self, tables: Predictions | Sequence[Counts], mixer: Mixer | None = None
    ) -> None:
        uniform_weights = np.full(
            (NUM_PREDICTORS, 2**NUM_PREDICTORS, 8), 1 / NUM_PREDICTORS, np.float32
        )
        self.mixer = mixer or Mixer(
            uniform_weights, np.zeros(512 * _REFINEMENT_BINS, np.float32)
        )
        self._predictions = (
            tables
            if isinstance(tables, Predictions)
            else Predictions(sum_counts(tables))
        )
        self._squares = Mixer(*map(np.ones_like, self.mixer))

    def bits(
        self, texts: pa.Array, others: FallbackPathLookup | None = None
    ) -> np.ndarray:
        """Return the code length of each text in bits, including its end-of-text marker."""
        return self._read(ByteStream(texts), others, fit=False)

    def fit(self, texts: pa.Array, others: FallbackPathLookup | None = None) -> None:
        """Train the shared mixer on previously counted texts, withholding their own counts."""
        self._read(ByteStream(texts), others, fit=True)

    def _read(
        self, stream: ByteStream, others: FallbackPathLookup | None, fit: bool
    ) -> np.ndarray:
        """Train on or score each text, using the shared mixer plus that text's online updates."""
        paths, rows = self._predictions.read(stream, fit, others)
        rows = np.lib.stride_tricks.sliding_window_view(rows, BLOCK_BYTES, axis=1)
        data = np.lib.stride_tricks.sliding_window_view(
            np.pad(stream.bytes, (0, BLOCK_BYTES)), BLOCK_BYTES
        )
        used, mirrored, base_offsets = _used_corrections(stream.bytes)
        mixer, squared_grad_sums = (
            Mixer(full.weights, full.corrections[used])
            for full in (self.mixer, self._squares)
        )
        total_bits = np.zeros(len(stream.sizes))
        for group in stream.groups():
            adapted = Mixer(
                *(np.zeros((len(group), *values.shape), np.float32) for values in mixer)
            )
            for remaining, offsets in stream.blocks(group):
                inputs, gates = _predict(paths, rows[:, offsets])
                logits = _mix_logits(
                    inputs, gates, mixer.weights + adapted.weights[: len(offsets)]
                )
                entries = _correction_indices(
                    logits, data[offsets], base_offsets, len(used)
                )
                logits += _lookup_corrections(
                    entries, mixer.corrections, adapted.corrections[: len(offsets)]
                )

                inverse_probs = np.exp(np.negative(logits, out=logits), out=logits)
                inverse_probs += 1
                for lane in (remaining < BLOCK_BYTES).nonzero()[0]:
                    inverse_probs[lane, remaining[lane] :] = 1
                if not fit:
                    total_bits[group[: len(offsets)]] += np.einsum(
                        "ltb->l", np.log2(inverse_probs)
                    )

                # Gradients from a text's last block are only needed to train the shared mixer.
                if lanes := (
                    len(offsets) if fit else np.count_nonzero(remaining > BLOCK_BYTES)
                ):
                    errors = inverse_probs[:lanes]
                    np.subtract(1, np.divide(1, errors, out=errors), out=errors)
                    gradients = _gradients(
                        inputs[:, :lanes],
                        gates[:lanes],
                        entries[:lanes],
                        errors,
                        len(used),
                    )
                    if fit:
                        _adagrad_step(mixer, squared_grad_sums, gradients)
                    _adapt(adapted, gradients)
        if fit:
            self.mixer.corrections[used], self.mixer.corrections[mirrored] = (
                mixer.corrections,
                0 - mixer.corrections,
            )
            self._squares.corrections[used] = self._squares.corrections[mirrored] = (
                squared_grad_sums.corrections
            )
        return total_bits


def _used_corrections(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the correction indices of 1 bits, their mirrored indices, and base offsets into a compact table.

    Covers the nodes reached by ``data`` and by zero padding. Only the corrections of 1 bits are trained; the compact
    table holds these followed by their mirrors. A correction's compact index is the base offset of its byte and bit
    plus its index in the full mixer table, or minus that index for a 0 bit.
    """
    byte_counts = sum(
        np.bincount(data[part], minlength=256)
        for part in chunk_slices(len(data), _BYTES_AT_ONCE)
    )
    nodes = np.unique(_BRANCHES[[0, *np.flatnonzero(byte_counts)]] >> 1)
    bins = np.arange(_REFINEMENT_BINS)
    midpoints = (2 * nodes[:, None] + 1) * _REFINEMENT_BINS
    used = (midpoints + bins).reshape(-1)
    mirrored = (midpoints - 1 - bins).reshape(-1)
    compact_indices = np.zeros(512 * _REFINEMENT_BINS, np.int32)
    starts = _BRANCHES * _REFINEMENT_BINS
    compact_indices[np.append(used, mirrored)] = np.arange(2 * len(used))
    return used, mirrored, (compact_indices[starts] - _SIGNS * starts).astype(np.int32)


def _predict(paths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed bits' logits, shaped (predictor, text, byte, bit) in ``_LOGIT_UNIT``, and the gates."""
    logits = paths.take(rows, mode="wrap").view(np.int8).reshape(*rows.shape, 8)
    confidence_flags = logits[..., 0].copy() & 1
    confidence_flags *= _GATE_VALUES
    return logits.astype(np.float32), np.bitwise_or.reduce(confidence_flags).astype(
        np.intp
    )


def _mix_logits(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mixed logits, shaped (text, byte, bit), using per-text ``weights``."""
    weight_sets = (weights.swapaxes(0, 1) * _LOGIT_UNIT).reshape(NUM_PREDICTORS, -1, 8)
    set_indices = gates + np.arange(len(gates))[:, None] * 2**NUM_PREDICTORS
    # Unpickled weights have a separate dtype instance, which would make ``np.add.at`` many times slower.
    weighted = weight_sets.take(
        set_indices, axis=1, out=np.empty_like(inputs), mode="wrap"
    )
    weighted *= inputs
    logits = weighted[0]
    for predictor in range(1, NUM_PREDICTORS):
        logits += weighted[predictor]
    return logits


def _correction_indices(
    logits: np.ndarray, data: np.ndarray, base_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return each bit's correction index, given ``size`` corrections and ``size`` mirrored ones per text."""
    data = data.astype(np.intp)
    entries = logits.clip(-(_REFINEMENT_BINS // 2), _REFINEMENT_BINS // 2)
    entries += _REFINEMENT_MIDPOINTS.take(data, axis=0, mode="wrap")
    entries = entries.astype(np.int32)
    entries *= _SIGNS.take(data, axis=0, mode="wrap")
    entries += base_offsets.take(data, axis=0, mode="wrap")
    entries += np.arange(0, 2 * size * len(data), 2 * size, np.int32)[:, None, None]
    return entries.astype(np.intp)


def _lookup_corrections(
    entries: np.ndarray, shared: np.ndarray, per_text: np.ndarray
) -> np.ndarray:
    corrections = shared + per_text
    return np.concatenate([corrections, -corrections], axis=1).take(
        entries, mode="clip"
    )


def _gradients(
    inputs: np.ndarray,
    gates: np.ndarray,
    entries: np.ndarray,
    errors: np.ndarray,
    size: int,
) -> Mixer:
    """Return per-text gradients of the block log-likelihood w.r.t. weights and corrections. Overwrites ``inputs``."""
    one_hot_gates = _GATE_ONE_HOT.take(gates, axis=0, mode="wrap").swapaxes(1, 2)
    inputs *= errors
    grad_weights = (one_hot_gates @ inputs).swapaxes(0, 1) * _LOGIT_UNIT
    grad_branches = np.zeros((len(errors), 2, size), np.float32)
    np.add.at(grad_branches.reshape(-1), entries.reshape(-1), errors.reshape(-1))
    return Mixer(grad_weights, grad_branches[:, 0] - grad_branches[:, 1])


def _adagrad_step(mixer: Mixer, squared_grad_sums: Mixer, gradients: Mixer) -> None:
    """Apply one AdaGrad step in place, accumulating squared gradients in ``squared_grad_sums``."""
    for values, squared_sum, per_text in zip(mixer, squared_grad_sums, gradients):
        gradient = per_text.sum(axis=0)
        squared_sum += gradient**2
        values += _FIT_LEARNING_RATE * gradient / np.sqrt(squared_sum)


def _adapt(adapted: Mixer, gradients: Mixer) -> None:
    """Update the weights and corrections each text used, and apply a common step to all of a predictor's weights."""

    def clipped_step(gradient: np.ndarray) -> np.ndarray:
        delta = _ONLINE_RATE * gradient
        return delta.clip(-_MAX_ONLINE_STEP, _MAX_ONLINE_STEP, out=delta)

    num_texts = len(gradients.weights)
    grad_predictors = gradients.weights.sum(axis=(2, 3), keepdims=True)
    adapted.weights[:num_texts] += clipped_step(grad_predictors) + clipped_step(
        gradients.weights
    )
    adapted.corrections[:num_texts] += clipped_step(gradients.corrections)
