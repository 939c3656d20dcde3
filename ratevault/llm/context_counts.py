"""Counts for every context in a corpus, stored in a sharded table that scales with the corpus.

Contexts with the highest frequency per cell are broadcast, up to a size limit. Each batch of texts looks up the other
predictions by joining with the table's shards. Keys, counts and predictions are shuffled as arrays, not as single rows.
The join shuffles several times the input size, so batches run in sequential passes that each free their shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from ratevault.llm.arrays import group_offsets, mix64
from ratevault.llm.context_mixing import (
    ByteStream,
    Counts,
    FallbackPathLookup,
    Predictions,
    run_bounds,
    sum_counts,
    add_high_nibble_counts,
)
from ratevault.llm.tasks import MEGABYTE, prepare_workers, release_memory, iter_slices
from ratevault.operators.skew import get_shuffle_partitions
from ratevault.sources.scratch import materialize_and_free

# Each cell takes about 40 bytes per worker.
MAX_BROADCAST_CELLS = 4_000_000
BATCH_BYTES = MEGABYTE

_TEXT_BYTES_PER_SHARD = 4 * MEGABYTE
_COUNT_BATCH_BYTES = 8 * MEGABYTE
_MAX_BUFFERED_CELLS = 1_500_000
# Approximate shuffle size of one event's lookup request and response.
_JOINED_EVENT_BYTES = 12
# Smaller passes would leave cores idle while saving little disk space.
_LEAST_TURN_BYTES = 256 * MEGABYTE
_TIER_SCHEMA = "shard long, tier long, cells long, events long, packed binary"
_REQUEST_SCHEMA = "batch long, part long, shard long, events binary, times binary"

# Texts that are processed together, with the fallback lookup for paths that are not broadcast.
Part = tuple[pa.Array, FallbackPathLookup | None]


class ContextCounts(NamedTuple):
    """Broadcast ``frequent`` contexts, any ``rare`` contexts packed by shard, and the corpus size in bytes.

    ``turns`` is the number of passes needed for each pass's join to use about as much disk space as the corpus.
    """

    frequent: Broadcast[Predictions]
    rare: DataFrame | None
    shards: int
    text_bytes: int
    turns: int


class _CompressedBroadcastCounts(Predictions):
    """Predictions serialized as compressed counts only, because every executor stores broadcasts on disk."""

    def __getstate__(self) -> bytes:
        return _pack_counts(*self.event_counts())

    def __setstate__(self, packed: bytes) -> None:
        # Workers are reused, so memory freed by earlier stages would otherwise stay resident alongside the model.
        release_memory()
        super().__init__(_unpack_counts(packed))


def count_contexts(
    docs: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
) -> ContextCounts:
    """Count each byte and end-of-text event in ``text`` by context. ``max_broadcast_cells`` does not affect counts."""
    spark = docs.sparkSession
    prepare_workers(spark)
    text_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    shards = max(get_shuffle_partitions(spark), text_bytes // _TEXT_BYTES_PER_SHARD)
    partial_counts_df = docs.select("text").mapInArrow(
        partial(_count_partition, shards=shards), "shard long, packed binary"
    )
    counts_df = materialize_and_free(
        partial_counts_df.groupBy("shard").applyInArrow(_sum_shard, _TIER_SCHEMA)
    )

    total_cells, max_rare_tier = 0, -1
    tier_stats = sorted(
        counts_df.groupBy("tier").agg(F.sum("cells"), F.sum("events")).collect(),
        reverse=True,
    )
    for tier, tier_cells, _ in tier_stats:
        if (total_cells := total_cells + tier_cells) > max_broadcast_cells:
            max_rare_tier = tier
            break
    is_rare = col("tier") <= max_rare_tier
    frequent = _CompressedBroadcastCounts(
        _unpack_and_sum_counts(counts_df.filter(~is_rare).select("packed").toArrow())
    )
    rare_df = (
        counts_df.filter(is_rare).select("shard", "packed")
        if max_rare_tier >= 0
        else None
    )
    shuffle_bytes = _JOINED_EVENT_BYTES * sum(
        events for tier, _, events in tier_stats if tier <= max_rare_tier
    )
    num_passes = (
        math.ceil((text_bytes + shuffle_bytes) / max(text_bytes, _LEAST_TURN_BYTES))
        if shuffle_bytes
        else 1
    )
    return ContextCounts(
        spark.sparkContext.broadcast(frequent), rare_df, shards, text_bytes, num_passes
    )


def process_in_passes(
    df: DataFrame, counts: ContextCounts, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to every ``batch``, materializing each pass so only its shuffle files exist at one time."""
    pass_id = pmod(xxhash64("batch"), lit(counts.turns))
    results = [
        materialize_and_free(transform(df.filter(pass_id == i)))
        for i in range(counts.turns)
    ]
    return reduce(lambda acc, result: acc.union(result), results)


def apply_with_counts(
    df: DataFrame,
    counts: ContextCounts,
    split_batch: Callable[[pa.Table], list[pa.Array]],
    process_batch: Callable[[pa.Table, Predictions, list[Part]], pa.Table],
    schema: StructType | str,
    withhold: bool = False,
) -> DataFrame:
    """Call ``process_batch`` with each ``batch``'s rows, the broadcast predictions and the parts from ``split_batch``.

    The input is read twice, so batch IDs must be materialized or derived from row content, and part membership
    must not depend on row order. With ``withhold``, each part's paths are computed without its own counts.
    """
    frequent, shards = counts.frequent, counts.shards
    if counts.rare is None:
        return df.groupBy("batch").applyInArrow(
            lambda batch: process_batch(
                batch, frequent.value, [(texts, None) for texts in split_batch(batch)]
            ),
            schema,
        )

    def build_requests(batch: pa.Table) -> pa.Table:
        requests = []
        for part, texts in enumerate(split_batch(batch)):
            missing = frequent.value.missing(ByteStream(texts), withhold)
            shard_ids, order, offsets = _sort_by_label(
                _assign_shards(missing.cells, shards)
            )
            columns = {
                "batch": np.full(len(shard_ids), batch["batch"][0].as_py()),
                "part": np.full(len(shard_ids), part),
                "shard": shard_ids.astype(np.int64),
                "events": _to_binary_array(missing.cells[order], offsets),
                "times": (
                    _to_binary_array(missing.times[order], offsets)
                    if withhold
                    else pa.nulls(len(shard_ids), pa.binary())
                ),
            }
            requests.append(pa.table(columns))
        return pa.concat_tables(requests)

    def process_with_responses(batch: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        parts = [
            (texts, partial(_gather_response_paths, answers, part, shards))
            for part, texts in enumerate(split_batch(batch))
        ]
        return process_batch(batch, frequent.value, parts)

    requests = (
        df.groupBy("batch")
        .applyInArrow(build_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
    )
    responses_df = requests.cogroup(counts.rare.groupBy("shard")).applyInArrow(
        lambda shard_requests, shard: _lookup_requests(shard_requests, shard, withhold),
        "batch long, part long, shard long, paths binary",
    )
    return (
        df.groupBy("batch")
        .cogroup(responses_df.groupBy("batch"))
        .applyInArrow(process_with_responses, schema)
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by shard for low nibbles only, since high-nibble counts can be derived from them."""
    text_slices = (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _COUNT_BATCH_BYTES)
    )
    while True:
        buffered = sum_counts([])
        for texts in text_slices:
            buffered = _accumulate_counts(buffered, ByteStream(texts).count_events())
            if len(buffered.cells) >= _MAX_BUFFERED_CELLS:
                break
        if not len(buffered.cells):
            return
        packed = {
            shard: _pack_counts(*buffered.take(indices))
            for shard, indices in _iter_label_groups(
                _assign_shards(buffered.cells, shards)
            )
        }
        yield pa.record_batch({"shard": [*packed], "packed": [*packed.values()]})


def _accumulate_counts(acc: Counts, counts: Counts) -> Counts:
    return sum_counts([acc, counts]) if len(acc.cells) else counts


def _sum_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's counts and bucket its contexts into tiers by occurrences per cell.

    This ratio is the number of lookup requests saved per broadcast cell.
    """
    total = sum_counts([])
    for batch in batches:
        total = _accumulate_counts(total, _unpack_and_sum_counts(batch))
    total = add_high_nibble_counts(total)
    offsets = run_bounds(total.cells >> 9)
    tiers = (
        4 * np.log2(np.add.reduceat(total.times, offsets[:-1]) / np.diff(offsets))
    ).astype(np.uint8)
    for tier, indices in _iter_label_groups(tiers.repeat(np.diff(offsets))):
        cells, times = total.take(indices)
        row = {
            "shard": key[0].as_py(),
            "tier": tier,
            "cells": len(cells),
            "events": int(times.sum()) // 2,
        }
        yield pa.RecordBatch.from_pylist([row | {"packed": _pack_counts(cells, times)}])


def _lookup_requests(requests: pa.Table, shard: pa.Table, withhold: bool) -> pa.Table:
    """Look up the path of each requested event, preserving request order. Lookups are batched."""
    predictions = Predictions(_unpack_and_sum_counts(shard))
    responses = []
    for row_slice in iter_slices(requests["events"], MEGABYTE):
        events, offsets = _from_binary_array(requests["events"][row_slice], np.uint64)
        if withhold:
            paths = predictions.withheld_paths(
                Counts(
                    events,
                    _from_binary_array(requests["times"][row_slice], np.int64)[0],
                ),
                offsets,
            )
        else:
            paths = predictions.paths(events)
        responses.append(_to_binary_array(paths, offsets))
    return requests.select(["batch", "part", "shard"]).append_column(
        "paths", pa.concat_arrays(responses)
    )


def _gather_response_paths(
    answers: pa.Table, part: int, shards: int, events: np.ndarray
) -> np.ndarray:
    """Return the paths from a part's lookup responses, in the order of its requested ``events``."""
    part_responses = answers.filter(pc.equal(answers["part"], part)).sort_by("shard")
    paths = np.empty(len(events), np.int64)
    paths[_sort_by_label(_assign_shards(events, shards))[1]] = _from_binary_array(
        part_responses["paths"], np.int64
    )[0]
    return paths


def _assign_shards(cells: np.ndarray, shards: int) -> np.ndarray:
    """Hash cells to shards, co-locating contexts that differ only in their oldest byte to keep key deltas small."""
    return mix64(cells >> 17) % shards


def _sort_by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels, the stable sort indices and each label's offsets in the sorted order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    offsets = run_bounds(labels[order])
    return labels[order[offsets[:-1]]], order, offsets


def _iter_label_groups(labels: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Pair each distinct label with its indices in ascending order."""
    distinct_labels, order, offsets = _sort_by_label(labels)
    return zip(distinct_labels.tolist(), np.split(order, offsets[1:-1]))


def _to_binary_array(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the numbers between each pair of consecutive offsets into one binary value."""
    buffers = [None, pa.py_buffer(offsets * numbers.itemsize), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary_array(
    values: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(b"".join(values.to_numpy()), kind)
    return (
        numbers,
        group_offsets(pc.binary_length(values).to_numpy()) // numbers.itemsize,
    )


def _pack_counts(cells: np.ndarray, times: np.ndarray) -> bytes:
    """Delta-encode sorted cells and compress them with their counts, byte-shuffling first since most bytes are zero."""
    numbers = np.concatenate(
        [np.diff(cells, prepend=np.uint64(0)).view(np.int64), times]
    )
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.flatten(), 1)


def _unpack_counts(packed: bytes) -> Counts:
    raw_bytes = np.stack(
        np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1), axis=1
    )
    deltas, times = raw_bytes.view(np.uint64).reshape(2, -1)
    return Counts(np.cumsum(deltas, out=deltas), times.view(np.int64))


def _unpack_and_sum_counts(table: pa.Table | pa.RecordBatch) -> Counts:
    return sum_counts([_unpack_counts(packed.as_py()) for packed in table["packed"]])
