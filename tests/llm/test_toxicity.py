"""Tests for toxicity model gradients, window coverage and held-out accuracy. Toxic terms are synthetic nonsense words."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ratevault.llm.gru import ForwardPass, Weights
from ratevault.llm.tasks import release_memory
from ratevault.llm.toxicity import (
    THRESHOLD,
    filter_non_toxic,
    score_toxicity,
    train_model,
)
from ratevault.llm.toxicity_model import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    ToxicityModel,
    build_sliding_windows,
)
from tests.llm.support import make_edge_case_rows, make_documents_df, prose, split_words
from tests.support.compare import assert_rows_equal

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> str:
    """Generate a sample text. Every fifth seed includes toxic words, each a known stem with a random suffix."""
    rng = random.Random(seed)
    words = prose(seed, rng.randint(20, 200)).split()
    for _ in range(2 if seed % 5 == 0 else 0):
        words.insert(
            rng.randrange(len(words)), rng.choice(["grux", "vupf"]) + rng.choice(words)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(seed, example(seed)) for seed in range(400)] + [
        (0, example(0)),
        (None, "x"),
        (-1, None),
        (-2, "y"),
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
        (0, 0),
        (None, 1),
        (-1, 1),
        (-2, None),
    ]
    return train_model(
        make_documents_df(spark, rows, "toxic", "lot"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.5, array.shape) for array in Weights.random(3, 4, rng))
    )
    inputs = rng.normal(size=(5, 3, 2))
    grad_logits = rng.normal(size=2)
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, for_training=True
    ).backward(grad_logits)
    baseline = ForwardPass(weights, inputs).logits @ grad_logits
    for array, gradient in zip([*weights, inputs], [*grad_weights, grad_inputs]):
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            assert (
                ForwardPass(weights, inputs).logits @ grad_logits - baseline
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-5)
            array[index] -= 1e-6


def test_windows_overlap_and_cover_every_word_of_their_own_text():
    sizes = np.arange(4 * WINDOW_WORDS)
    texts = np.split(np.arange(1, sizes.sum() + 1), np.cumsum(sizes)[:-1])
    windows, counts = build_sliding_windows(np.concatenate(texts), sizes)
    for tokens, text_windows in zip(texts, np.split(windows, np.cumsum(counts)[:-1])):
        assert set(text_windows.flat) - {0} == set(tokens)
        assert all(
            0 < step <= WINDOW_STRIDE < WINDOW_WORDS
            for step in np.diff(text_windows[:, 0])
        )


def test_model_is_accurate_on_held_out_texts(model):
    seeds = np.arange(1000, 1300)
    flagged = (
        model.score(pa.array(map(example, seeds.tolist()))).to_numpy() >= THRESHOLD
    )
    assert (flagged == (seeds % 5 == 0)).mean() >= 0.98


def test_detects_single_unseen_toxic_variant_anywhere_in_long_text(model):
    clean_text = prose(1, 30_000)
    scores = model.score(
        pa.array(
            [
                f"GRUXish! {clean_text}",
                f"{clean_text} gruxish {clean_text}",
                f"{clean_text} (gruxish)",
                clean_text,
            ]
        )
    )
    assert (scores.to_numpy() >= THRESHOLD).tolist() == [True, True, True, False]


def test_score_depends_only_on_text(spark, model):
    rows = make_edge_case_rows(example(1000))
    docs_df = make_documents_df(spark, rows, "score", "row")
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        local_score = model.score(pa.array([row.text], pa.string()))[0].as_py()
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            local_score if split_words(row.text) else 0, abs=1e-5
        )
    assert_rows_equal(
        filter_non_toxic(docs_df, model), [(*row, "score", "row") for row in rows[1:]]
    )


def test_training_releases_memory(spark, model):
    def get_anon_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    docs_df = make_documents_df(
        spark, [(seed, f"{example(seed)} {prose(-seed, 600)}") for seed in range(2000)]
    )
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 5 == 0)) for seed in range(2000)], LABELS_SCHEMA
    )
    release_memory()
    baseline_mb = get_anon_rss_mb()
    trained_model = train_model(docs_df, labels_df)
    assert get_anon_rss_mb() - baseline_mb < 30 and trained_model.gram_embeddings.any()


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_is_zero_when_training_labels_lack_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(0, example(0))])
    assert (
        score_toxicity(
            docs_df, train_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        )
        .first()
        .score
        == 0
    )


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, train_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
        ).collect()
        == []
    )
