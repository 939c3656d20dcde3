"""Tests for context-mixing scores on held-out texts and for the unigram baseline against reference counts."""

from __future__ import annotations

import math
import pickle
import random
import re
import time
import tracemalloc
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ratevault.llm import context_counts, context_mixing
from ratevault.llm.arrays import KeyIndex
from ratevault.llm.context_counts import _unpack_and_sum_counts
from ratevault.llm.context_mixing import (
    BLOCK_BYTES,
    CONTEXT_ORDERS,
    NUM_PREDICTORS,
    ByteStream,
    TextScorer,
    Counts,
    sum_counts,
)
from ratevault.llm.lm_scoring import LanguageModel, score_texts, train_model
from ratevault.llm.unigrams import (
    _lookup_frequent_words,
    count_unigrams,
    score_unigrams,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    prose,
    split_words,
)
from tests.support.compare import assert_rows_equal

# Small enough that most contexts are looked up through the join instead of the broadcast.
BROADCAST_CELLS = 20_000
TRAINING_ROWS = make_edge_case_rows(*map(prose, range(1500)))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_model(
        make_documents_df(spark, TRAINING_ROWS, "shard"), BROADCAST_CELLS
    )


def collect_counts(model: LanguageModel) -> Counts:
    return sum_counts(
        [
            model.counts.frequent.value,
            _unpack_and_sum_counts(model.counts.rare.toArrow()),
        ]
    )


@pytest.fixture(scope="module")
def coder(model) -> TextScorer:
    return TextScorer([collect_counts(model)], model.mixer)


def test_distributed_counts_include_every_byte_once(model):
    counts = ByteStream(pa.array([text for _, text in TRAINING_ROWS])).counts
    num_nibbles = 2 * sum(len((text or "").encode()) + 1 for _, text in TRAINING_ROWS)
    assert (
        np.bincount((counts.cells >> 62).astype(int), counts.times).tolist()
        == [num_nibbles] * NUM_PREDICTORS
    )
    assert all(map(np.array_equal, collect_counts(model), counts))
    assert 0 < len(model.counts.frequent.value.cells) <= BROADCAST_CELLS


def test_contexts_do_not_collide_at_high_cardinality(spark):
    # Synthetic random text.
    texts = [random.Random(seed).randbytes(1000).hex() for seed in range(100)]
    counts = collect_counts(
        train_model(make_documents_df(spark, enumerate(texts)), BROADCAST_CELLS)
    )
    for predictor, order in enumerate(CONTEXT_ORDERS):
        expected = Counter()
        for text in texts:
            data = b"\xff" * order + text.encode() + b"\xff"
            for pos in range(order, len(data)):
                context, (high, low) = data[pos - order : pos], divmod(data[pos], 16)
                expected.update([(context, None, high), (context, high, low)])
        actual = counts.take(counts.cells >> 62 == predictor)
        num_slots = len(np.unique(actual.cells >> 4))
        assert num_slots == len({cell[:2] for cell in expected}) and sorted(
            actual.times.tolist()
        ) == sorted(expected.values())
    assert num_slots > 2**18


def test_broadcast_covers_more_lookups_than_selecting_contexts_by_frequency(model):
    counts = collect_counts(model)
    broadcast = Counts(*model.counts.frequent.value)
    contexts = np.unique(counts.cells >> 9, return_inverse=True)[1]
    frequencies = np.bincount(contexts, counts.times)
    sizes = np.bincount(contexts)
    most_frequent = np.argsort(-frequencies)
    within_budget = most_frequent[
        np.cumsum(sizes[most_frequent]) <= len(broadcast.cells)
    ]
    assert broadcast.times.sum() > frequencies[within_budget].sum()


def test_mixer_learns_from_long_texts(spark):
    mixer = train_model(
        make_documents_df(spark, [(seed, prose(seed, 8000)) for seed in range(3)])
    ).mixer
    assert np.ptp(mixer.weights) > 0 and mixer.corrections.any()


def test_duplicates_do_not_displace_other_texts_from_mixer_sample(spark):
    hashed_df = make_documents_df(
        spark, [(seed, prose(seed)) for seed in range(600)]
    ).selectExpr("text", "xxhash64(text) AS lot")
    duplicated, *others = (row.text for row in hashed_df.orderBy("lot").collect())
    mixer = train_model(
        make_documents_df(spark, enumerate([*[duplicated] * 500, *others, "ж" * 40]))
    ).mixer
    # Only the last text contains this byte, so no other text could have updated the corrections for its last bit.
    assert mixer.corrections.reshape(512, -1)[256 + "ж".encode()[0]].any()


def test_mixer_is_independent_of_partitioning_and_broadcast_size(spark, model):
    other_model = train_model(
        make_documents_df(spark, TRAINING_ROWS[::-1]).repartition(5)
    )
    assert other_model.counts.rare is None and all(
        map(np.allclose, other_model.mixer, model.mixer)
    )


def test_mixer_input_is_deduplicated_in_one_shuffle(spark, monkeypatch):
    materialize_spy = Mock(wraps=context_counts.materialize_and_free)
    monkeypatch.setattr(context_counts, "materialize_and_free", materialize_spy)
    train_model(
        make_documents_df(
            spark, [(None, None), (1, ""), (1, "ab"), (2, "AB"), *[(3, "ab")] * 50]
        )
    )
    (fitted_df,) = materialize_spy.call_args.args
    assert sum(row.bytes for row in fitted_df.collect()) == sum(
        len(text) + 1 for text in ("", "ab", "AB")
    )
    plan = fitted_df._jdf.queryExecution().executedPlan().initialPlan().toString()
    (before_shuffle,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "Aggregate" in before_shuffle


def test_short_text_probabilities_sum_to_nearly_one():
    counts = ByteStream(pa.array(["", "a", "b", "b", "ab", "ca"] * 5000)).counts
    texts = ["", *"abc", *(first + second for first in "abc" for second in "abc")]
    probabilities = dict(zip(texts, 2 ** -TextScorer([counts]).bits(pa.array(texts))))
    assert 0.9 < sum(probabilities.values()) <= 1 and probabilities[
        "b"
    ] == pytest.approx(1 / 3, abs=0.02)


def test_code_length_is_near_entropy_for_held_out_prose_and_much_higher_for_noise(
    model, coder
):
    text = prose(10**6, 4000)
    entropy = 4000 * (math.log2(3) + 2 * math.log2(36))
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    prose_bits, upper_bits, noise_bits = coder.bits(
        pa.array([text, text.upper(), shuffled])
    )
    assert (
        0.98 * entropy < prose_bits == upper_bits < 1.06 * entropy
        and noise_bits > 2 * prose_bits
    )
    assert prose_bits < TextScorer([collect_counts(model)]).bits(pa.array([text]))[0]


def test_mixer_adapts_to_unusual_text_only_after_scoring_a_block(coder, monkeypatch):
    noise = "".join(random.Random(0).choices("bdklmnrstaeio ", k=20_000))
    texts = pa.array([noise[: BLOCK_BYTES - 1], noise])
    adaptive_bits = coder.bits(texts)
    monkeypatch.setattr("ratevault.llm.context_mixing._ONLINE_RATE", 0)
    static_bits = coder.bits(texts)
    assert (
        adaptive_bits[0] == static_bits[0]
        and len(noise) * math.log2(14) < adaptive_bits[1] < 0.95 * static_bits[1]
    )


def test_online_corrections_do_not_leak_between_texts():
    # Without counts every predictor outputs p = 0.5, so weight updates cannot reduce the code length.
    untrained, text = TextScorer([]), "a" * 20_000
    first, second, short = untrained.bits(pa.array([text, text, "aaa"]))
    assert (
        first == second < 4 * len(text)
        and short == 32
        and not untrained.mixer.corrections.any()
    )


def test_online_weights_adapt_per_gate_and_bit_position(coder, monkeypatch):
    adapt_spy = Mock(wraps=context_mixing._adapt)
    monkeypatch.setattr(context_mixing, "_adapt", adapt_spy)
    coder.bits(pa.array([prose(10**6, 400)]))
    (weight_deltas,) = adapt_spy.call_args.args[0].weights
    assert np.ptp(weight_deltas, axis=1).all() and np.ptp(weight_deltas, axis=2).any()


def test_known_context_predictions_are_cached_across_batches(coder, monkeypatch):
    texts = pa.array([prose(1), prose(2)])
    first = coder.bits(texts)
    monkeypatch.setattr(np, "log", log_spy := Mock(wraps=np.log))
    assert np.array_equal(coder.bits(texts), first) and not log_spy.called


@pytest.mark.parametrize("withhold", [False, True])
def test_paths_match_reference_log_odds(withhold, monkeypatch):
    monkeypatch.setattr(context_mixing, "_CELLS_AT_ONCE", 50)
    training_texts = [prose(seed) for seed in range(30)]
    counts = ByteStream(pa.array(training_texts)).counts
    stream = ByteStream(
        pa.array(
            training_texts[:2] if withhold else [training_texts[0], prose(99), "ж"]
        )
    )
    cell_counts = Counter(dict(zip(counts.cells.tolist(), counts.times.tolist())))
    batch_counts = list(zip(stream.counts.cells.tolist(), stream.counts.times.tolist()))
    withheld = {
        cell: Counter(dict(batch_counts[row - row % 50 :][: 50 * withhold]))
        for row, (cell, _) in enumerate(batch_counts)
    }

    def expected_log_odds(cell: int):
        frequencies = [
            cell_counts[cell & ~15 | value] - withheld[cell][cell & ~15 | value]
            for value in range(16)
        ]
        for width in (8, 4, 2, 1):
            quantized = round(
                12
                * math.log(
                    (sum(frequencies[width:]) + 0.25)
                    / (sum(frequencies[:width]) + 0.25)
                )
            )
            quantized = (
                quantized & ~1 | (sum(frequencies) >= 12) if width == 8 else quantized
            )
            yield quantized if cell & width else -quantized
            frequencies = frequencies[width:] if cell & width else frequencies[:width]

    paths, rows = context_mixing.Predictions(counts).read(stream, withhold, None)
    for predictor in range(NUM_PREDICTORS):
        for event, row in zip(
            stream.events(predictor, slice(None)).tolist(), rows[predictor]
        ):
            high_nibble_cell = event >> 9 << 9 | 256 | event >> 4 & 15
            assert paths[[row]].view(np.int8).tolist() == [
                *expected_log_odds(high_nibble_cell),
                *expected_log_odds(event),
            ]


def measure_memory(func: Callable[[], object]) -> tuple[int, int]:
    """Return the retained and peak memory of calling ``func``, in bytes. Retained memory includes its result."""
    tracemalloc.start()
    try:
        _result = func()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("withhold", [False, True])
def test_prediction_peak_memory_is_close_to_retained_memory(withhold):
    # Synthetic random text.
    texts = pa.array([random.Random(seed).randbytes(500).hex() for seed in range(300)])
    predictions = context_mixing.Predictions(ByteStream(texts).counts)
    retained, peak = measure_memory(
        lambda: predictions.read(ByteStream(texts[:1]), withhold, None)
    )
    assert peak < 1.3 * retained


def test_finding_missing_events_uses_bounded_memory_per_input_byte():
    texts = pa.array([prose(1, 200)] * 2000)
    predictions = context_mixing.Predictions(ByteStream(texts[:1]).counts)
    _, peak = measure_memory(
        lambda: predictions.missing(ByteStream(texts), withhold=False)
    )
    assert peak < 10 * texts.nbytes


@pytest.mark.parametrize("size", [1, 3, 8, 50])
def test_event_counts_are_independent_of_chunk_size(size, monkeypatch):
    texts = pa.array([*EDGE_CASE_TEXTS, prose(1), "", None])
    expected = ByteStream(texts).counts
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", size)
    assert all(map(np.array_equal, ByteStream(texts).counts, expected))


def test_batch_lookup_does_not_hash_entire_vocabulary(monkeypatch):
    frequent = pa.table({"word": [f"w{i}" for i in range(1000)], "count": range(1000)})
    monkeypatch.setattr(pc, "index_in", index_in_spy := Mock(wraps=pc.index_in))
    result = _lookup_frequent_words(pa.array(["W9 w99 new w9"]), frequent, smoothing=1)
    assert result.to_pylist() == [{"words": 4, "log_counts": 4, "others": ["new"]}]
    assert len(index_in_spy.call_args.kwargs["value_set"]) == 3


@pytest.mark.parametrize("count", [0, 1, 200_000])
def test_key_index_finds_only_indexed_keys(count):
    keys = np.unique(
        np.random.default_rng(0).integers(0, 2**64, count + 1000, np.uint64)
    )
    assert KeyIndex(keys[:count]).find(keys).tolist() == [*range(count), *[-1] * 1000]


def test_key_index_finds_priority_keys_on_first_probe(monkeypatch):
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64))
    index = KeyIndex(keys, priority=np.arange(len(keys)) < 50)
    assert index.find(keys).tolist() == [*range(len(keys))]
    monkeypatch.setattr(index, "_next", None)
    assert index.find(keys[:50]).tolist() == [*range(50)]


@pytest.mark.parametrize("withhold", [False, True])
def test_low_order_contexts_are_counted_and_requested_without_rescanning_text(
    withhold, monkeypatch
):
    predictions = context_mixing.Predictions(ByteStream(pa.array([prose(1)])).counts)
    stream = ByteStream(pa.array([prose(1), prose(2), "ж"]))
    monkeypatch.setattr(stream, "events", events_spy := Mock(wraps=stream.events))
    for counts in (stream.count_events(), predictions.missing(stream, withhold)):
        assert np.unique(counts.cells >> 62).tolist() == [*range(NUM_PREDICTORS)]
    assert {call.args[0] for call in events_spy.call_args_list} == {
        len(CONTEXT_ORDERS) - 1,
        len(CONTEXT_ORDERS),
    }


@pytest.mark.parametrize("withhold", [False, True])
@pytest.mark.parametrize("least_seen", [1, 3, 40, 10**9])
def test_batch_requests_exactly_the_events_it_reads(least_seen, withhold, monkeypatch):
    monkeypatch.setattr(context_mixing, "_CELLS_AT_ONCE", 50)
    texts = pa.array(["", None, "Ünïcödé 漢字\0", *map(prose, range(30))])
    counts = ByteStream(texts if withhold else texts[4:]).count_events()
    contexts = np.unique(counts.cells >> 9, return_inverse=True)[1]
    frequent = context_mixing.Predictions(
        counts.take(np.bincount(contexts, counts.times)[contexts] >= least_seen)
    )
    stream = ByteStream(texts[:6])
    lookup_mock = Mock(side_effect=lambda events: np.zeros(len(events), np.int64))
    event_counts = Counter(
        event
        for predictor in range(NUM_PREDICTORS)
        for event in stream.events(predictor, slice(None))
    )

    missing = frequent.missing(stream, withhold)
    frequent.read(stream, withhold, lookup_mock)
    assert np.array_equal(missing.cells, lookup_mock.call_args.args[0])
    assert dict(zip(*missing)) == {
        event: event_counts[event]
        for event in event_counts.keys() - set(frequent.events)
    }


@pytest.mark.parametrize("withhold", [False, True])
def test_paths_are_independent_of_which_contexts_are_broadcast(withhold, monkeypatch):
    monkeypatch.setattr(context_mixing, "_CELLS_AT_ONCE", 50)
    texts = pa.array([*EDGE_CASE_TEXTS, prose(1), *map(prose, range(30))])
    counts = ByteStream(texts if withhold else texts[7:]).count_events()
    stream = ByteStream(texts[:12])
    is_broadcast = np.unique(counts.cells >> 9, return_inverse=True)[1] % 2 == 0
    full, frequent, rare = (
        context_mixing.Predictions(counts.take(mask))
        for mask in (..., is_broadcast, ~is_broadcast)
    )

    missing = frequent.missing(stream, withhold)
    rare_paths = rare.withheld_paths(missing) if withhold else rare.paths(missing.cells)
    results = frequent.read(stream, withhold, lambda events: rare_paths), full.read(
        stream, withhold, None
    )
    assert np.array_equal(*(paths[rows[:, :-BLOCK_BYTES]] for paths, rows in results))


def test_corrections_are_shared_by_both_branches_of_a_node(monkeypatch):
    monkeypatch.setattr(
        context_mixing, "_adapt", adapt_spy := Mock(wraps=context_mixing._adapt)
    )
    texts = pa.array([*map(prose, range(20))])
    scorer = TextScorer([ByteStream(texts).counts])
    scorer.fit(texts[:5])
    by_node = scorer.mixer.corrections.reshape(256, -1)
    assert by_node.any() and np.array_equal(by_node, -by_node[:, ::-1])
    nodes = {
        256 + byte >> bits
        for byte in [0, *ByteStream(texts[:5]).bytes.tolist()]
        for bits in range(1, 9)
    }
    assert (
        adapt_spy.call_args.args[0].corrections.shape[1]
        == len(nodes) * by_node.shape[1] // 2
    )


def test_errors_keep_numpy_fast_path_dtype_after_pickling_mixer(monkeypatch):
    monkeypatch.setattr(
        context_mixing,
        "_gradients",
        gradients_spy := Mock(wraps=context_mixing._gradients),
    )
    TextScorer([], pickle.loads(pickle.dumps(TextScorer([]).mixer))).bits(
        pa.array([prose(1)])
    )
    assert gradients_spy.call_args.args[3].dtype is np.dtype(np.float32)


def test_row_scores_are_finite_and_match_local_scorer(spark, model, coder):
    rows = make_edge_case_rows("ж" * 50_000)
    scored = score_texts(
        make_documents_df(spark, rows, "bits", "score"), model
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        expected_bits = coder.bits(pa.array([row.text], pa.string()))[0]
        assert -math.inf < row.score < 0 and row.score == pytest.approx(
            -expected_bits * math.log10(2), rel=1e-5
        )
        assert row.bits_per_byte == pytest.approx(
            row.bits / (len((row.text or "").encode()) + 1)
        )


def test_results_are_independent_of_number_of_rounds(spark, model, coder, monkeypatch):
    monkeypatch.setattr("ratevault.llm.context_counts._LEAST_TURN_BYTES", 1)
    other_model = train_model(make_documents_df(spark, TRAINING_ROWS), BROADCAST_CELLS)
    assert other_model.counts.turns > model.counts.turns and all(
        map(np.allclose, other_model.mixer, model.mixer)
    )
    texts = [prose(seed) for seed in range(1480, 1520)]
    scored = (
        score_texts(
            make_documents_df(spark, enumerate(texts)).repartition(8), other_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.bits for row in scored] == pytest.approx(
        coder.bits(pa.array(texts)).tolist()
    )


def test_scoring_leaves_no_shuffle_files(spark, model):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    before = list_shuffle_files()
    scored_df = score_texts(make_documents_df(spark, TRAINING_ROWS[:50]), model)
    assert len(scored_df.collect()) == 50
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= before


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = train_model(make_documents_df(spark, []), BROADCAST_CELLS)
    assert (
        score_texts(make_documents_df(spark, [(1, "abc")]), untrained)
        .first()
        .bits_per_byte
        == 8
    )
    assert score_texts(make_documents_df(spark, []), untrained).collect() == []


@pytest.mark.parametrize(
    ("trained_on", "broadcast_words"),
    [(slice(3, None), 50), (slice(3, None), 0), (slice(0), 50)],
)
def test_unigram_scores_match_reference_counts(spark, trained_on, broadcast_words):
    rows = make_edge_case_rows(
        "unseen ba BA", prose(1), "x" * 100, *["x" * 100 + " "] * 3
    )
    counts = Counter(
        token
        for _, text in rows[trained_on]
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                "number",
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )

    model = count_unigrams(make_documents_df(spark, rows[trained_on]), broadcast_words)
    scored_df = score_unigrams(
        make_documents_df(spark, rows, "number", "n_known"), model
    )
    assert len(model.frequent) <= broadcast_words
    assert_rows_equal(
        scored_df.select(
            "doc_id", "number", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )


def test_rare_words_are_not_reshuffled_with_their_documents(spark):
    docs_df = make_documents_df(spark, [(1, "one two"), (1, None), (None, "")])
    plan = (
        score_unigrams(docs_df, count_unigrams(docs_df, 0))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    after_join, _ = plan.split("Join LeftOuter")
    assert "others#" not in after_join
