"""Test chunking against the tokenizer, and packing against sequential best-fit decreasing and the exact optimum."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratevault.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from ratevault.llm.packing_plan import (
    Layout,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_packing,
)
from ratevault.llm.token_cache import get_tokenizer_path
from tests.llm.support import make_edge_case_rows, make_documents_df, prose
from tests.support.compare import assert_rows_equal

CAPACITY = 40
LENGTHS = st.integers(1, CAPACITY) | st.integers(8, 22)


def histogram(lengths: list[int]) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def sequences(layouts: list[Layout]) -> list[list[int]]:
    return [
        [length for length, num_chunks in runs for _ in range(num_chunks)]
        for runs, count in layouts
        for _ in range(count)
    ]


@cache
def fewest_sequences(lengths: tuple[int, ...], room: int = 0) -> int:
    def solve_starting_with(index: int) -> int:
        length = lengths[index]
        rest = lengths[:index] + lengths[index + 1 :]
        if length <= room:
            return fewest_sequences(rest, room - length)
        return 1 + fewest_sequences(rest, CAPACITY - length)

    return min(map(solve_starting_with, range(len(lengths))), default=0)


@settings(max_examples=300, deadline=None)
@given(st.lists(LENGTHS, max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = fix_dominant_sets(histogram(lengths))
    remaining_lengths = tuple(np.repeat(np.arange(CAPACITY + 1), remaining).tolist())
    assert len(sequences(fixed)) + fewest_sequences(
        remaining_lengths
    ) == fewest_sequences(tuple(sorted(lengths)))


def test_dominance_reduction_fixes_singles_pairs_and_triples_in_bulk():
    fixed, remaining = fix_dominant_sets(histogram([35, 28, 12, 14, 13, 11]) * 10**9)
    assert (
        Layout(((35, 1),), 10**9) in fixed
        and Layout(((28, 1), (12, 1)), 10**9) in fixed
    )
    assert Layout(((13, 2), (14, 1)), 10**9 // 2) in fixed and not remaining.any()
    assert sequences(fix_dominant_sets(histogram([15, 14, 10]))[0]) == [[15, 14, 10]]


@settings(max_examples=200, deadline=None)
@given(st.lists(LENGTHS, max_size=120))
def test_plan_places_every_chunk_and_best_fit_matches_sequential_reference(lengths):
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        map(sum, sequences(best_fit_decreasing(histogram(lengths))))
    ) == sorted(bin_loads)
    planned = sequences(plan_packing(histogram(lengths)))
    assert Counter(sum(planned, [])) == Counter(lengths) and all(
        sum(sequence) <= CAPACITY for sequence in planned
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_tokenizer_ids_with_partial_chunk_first(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    rows = make_edge_case_rows(" a" * 2047, " a" * 2048, " a" * 4095)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    assert_rows_equal(
        tokenize_and_chunk(
            make_documents_df(spark, rows, "piece", "ids"), get_tokenizer_path(name)
        ),
        expected,
    )


def test_chunks_fill_sequences_without_gaps(strained):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([CAPACITY, 1, rng.randint(1, CAPACITY)]), "old", "own")
        for doc_id in range(3000)
    ]
    rows += [(None, 7, "old", "own")] * 500 + [
        (-1, length, "old", "own") for length in (None, 0, CAPACITY + 1)
    ]
    chunks_df = strained.createDataFrame(
        rows, "doc_id long, length int, offset string, rank string"
    )
    packed = pack_chunks(chunks_df, CAPACITY).collect()
    assert Counter(row[:3] for row in packed) == Counter(
        (doc_id, length, "own") for doc_id, length, *_ in rows
    )

    seq_lengths = defaultdict(int)
    for row in sorted(
        (row for row in packed if row.doc_id != -1), key=lambda row: row.offset
    ):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= CAPACITY
    )
    assert len(seq_lengths) <= sum(seq_lengths.values()) / CAPACITY + 2
    assert {(row.sequence_id, row.offset) for row in packed if row.doc_id == -1} == {
        (None, None)
    }


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = make_documents_df(
        spark, ((seed, prose(seed, seed)) for seed in range(30))
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, get_tokenizer_path("byte_bpe_50k.json"), CAPACITY),
        CAPACITY,
    )
    ids = dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
    assert all(
        ids[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
            )
        ).collect()
        == []
    )
