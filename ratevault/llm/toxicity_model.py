"""Feature extraction and training for a recurrent toxicity classifier with document-level labels.

The input at each time step is a word embedding concatenated with the sum of that word's character
n-gram embeddings. The n-grams let the model recognise inflected and misspelt forms.

A document's score is the maximum over its overlapping windows. Labels do not identify the toxic
window, so training alternates between fitting the network to sampled windows and resampling,
weighted towards the windows that currently score highest.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratevault.llm.arrays import (
    FOLD_PUNCTUATION,
    WordBuffer,
    group_offsets,
    group_indices,
    positions_in_group,
)
from ratevault.llm.gru import ForwardPass, Weights, sigmoid
from ratevault.llm.tasks import MEGABYTE, release_memory, iter_slices

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_INNER_GRAM_BYTES = 4
_LEADING_GRAM_BYTES = range(5, 9)
_WINDOWS_PER_BATCH = 384
_NEWTON_STEPS = 50
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Attributes:
        frequent_inputs: number of most frequent words, and of most frequent n-grams, that get an embedding.
        telling_inputs: maximum number of additional features of each kind selected for association with toxicity.
        least_evidence: minimum likelihood-ratio statistic for those features, as a multiple of the
            logarithm of the text count, since larger corpora produce more spurious associations.
    """

    word_size: int = 8
    gram_size: int = 8
    hidden_size: int = 16
    frequent_inputs: int = 64
    telling_inputs: int = 4096
    least_evidence: float = 1.8
    drawings: int = 4
    steps_per_drawing: int = 90
    batch_windows: int = 96
    learning_rate: float = 0.01
    shrinkage: float = 0.2
    seed: int = 0


class TokenizedTexts(NamedTuple):
    """Tokenized texts: ``tokens`` index the distinct ``words``, and ``gram_counts`` splits ``grams`` by word."""

    tokens: np.ndarray
    token_counts: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts and extract all short n-grams, plus longer prefixes, from each space-padded word."""
        words = WordBuffer.of(texts, FOLD_PUNCTUATION)
        encoded = pa.array(words.hashes()).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        occurrence_idx = np.empty(len(encoded.dictionary), np.intp)
        occurrence_idx[tokens] = np.arange(len(tokens))
        starts = words.starts[occurrence_idx] - 1
        lengths = words.lengths[occurrence_idx] + 2

        inner_counts = np.maximum(lengths - _INNER_GRAM_BYTES + 1, 1)
        counts = inner_counts + np.clip(
            lengths - _LEADING_GRAM_BYTES.start + 1, 0, len(_LEADING_GRAM_BYTES)
        )
        word_idx = group_indices(counts)
        positions = positions_in_group(counts)
        prefix_idx = positions - inner_counts[word_idx]
        sizes = np.where(
            prefix_idx < 0,
            np.minimum(lengths[word_idx], _INNER_GRAM_BYTES),
            _LEADING_GRAM_BYTES.start + prefix_idx,
        )
        grams = words.packed(starts[word_idx] + positions * (prefix_idx < 0), sizes)
        return cls(tokens, words.counts, encoded.dictionary.to_numpy(), grams, counts)


class EncodedTexts(NamedTuple):
    """Texts encoded against a model's vocabulary.

    Attributes:
        windows: the tokens of every window. Token 0 is the padding token for short texts.
        window_counts: the number of windows per text.
        word_rows: the word embedding row of each token.
        gram_rows: the embedding rows of all in-vocabulary n-grams, split by token at the ``gram_bounds`` offsets.
    """

    windows: np.ndarray
    window_counts: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def grams_of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token position and embedding row of each in-vocabulary n-gram in ``tokens``."""
        counts = self.gram_bounds[tokens + 1] - self.gram_bounds[tokens]
        return (
            group_indices(counts),
            self.gram_rows[
                np.repeat(self.gram_bounds[tokens], counts) + positions_in_group(counts)
            ],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its ``words`` and ``grams`` vocabularies. Unknown words share the last word embedding."""

    words: np.ndarray
    grams: np.ndarray
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        encoded = self.read(texts)
        max_probs = np.zeros(len(texts))
        np.maximum.at(
            max_probs,
            group_indices(encoded.window_counts),
            sigmoid(self.logits(encoded).astype(float)),
        )
        return pa.array(max_probs)

    def read(self, texts: pa.Array) -> EncodedTexts:
        tokens, token_counts, gram_rows = [], [], []
        word_rows = [[len(self.words)]]
        gram_counts = [[0]]
        for chunk in iter_slices(texts, 2 * MEGABYTE):
            tokenized = TokenizedTexts.of(texts[chunk])
            tokens.append(tokenized.tokens + sum(map(len, word_rows)))
            token_counts.append(tokenized.token_counts)
            word_rows.append(_lookup_indices(tokenized.words, self.words))
            rows = _lookup_indices(tokenized.grams, self.grams)
            is_known = rows < len(self.grams)
            gram_rows.append(rows[is_known])
            gram_counts.append(
                np.diff(group_offsets(is_known)[group_offsets(tokenized.gram_counts)])
            )
        return EncodedTexts(
            *build_sliding_windows(
                np.concatenate(tokens), np.concatenate(token_counts)
            ),
            np.concatenate(word_rows),
            np.concatenate(gram_rows),
            group_offsets(np.concatenate(gram_counts)),
        )

    def embed(self, encoded: EncodedTexts, tokens: np.ndarray) -> np.ndarray:
        token_idx, rows = encoded.grams_of(tokens)
        gram_sums = _scatter_add_rows(
            self.gram_embeddings[rows], token_idx, len(tokens)
        )
        return np.hstack([self.word_embeddings[encoded.word_rows[tokens]], gram_sums])

    def logits(self, encoded: EncodedTexts) -> np.ndarray:
        """Compute the logit of every window."""
        embeddings = self.embed(encoded, np.arange(len(encoded.word_rows)))
        logits = np.empty(len(encoded.windows), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = ForwardPass(
                self.weights,
                embeddings.take(encoded.windows[batch].T, axis=0).swapaxes(1, 2),
            ).logits
        return logits


def build_sliding_windows(
    tokens: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows covering all tokens, and the count per text. Each last window ends with its text."""
    last_start = np.maximum(token_counts - WINDOW_WORDS, 0)
    counts = -(-last_start // WINDOW_STRIDE) + (token_counts > 0)
    text_idx = group_indices(counts)
    starts = group_offsets(token_counts)[text_idx] + np.minimum(
        positions_in_group(counts) * WINDOW_STRIDE, last_start[text_idx]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(tokens, (0, WINDOW_WORDS)), WINDOW_WORDS
    )[starts]
    windows[np.arange(WINDOW_WORDS) >= token_counts[text_idx, None]] = 0
    return windows, counts


def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    prevalence: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on document-level labels and calibrate for a corpus whose toxic fraction is ``prevalence``.

    If either class has no words, the model scores every text as non-toxic.
    """
    rng = np.random.default_rng(config.seed)
    texts, is_toxic = _drop_near_duplicates(texts, is_toxic)
    words, grams = _select_features(texts, is_toxic, config)
    release_memory()
    model = ToxicityModel(
        words,
        grams,
        np.zeros((len(words) + 1, config.word_size), np.float32),
        np.zeros((len(grams), config.gram_size), np.float32),
        Weights.random(config.word_size + config.gram_size, config.hidden_size, rng),
    )
    encoded = model.read(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (encoded.window_counts > 0))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        model.weights.output_bias[:] = -np.inf
        return model

    optimizer = _Adam([model.word_embeddings, model.gram_embeddings, *model.weights])
    labels = np.arange(config.batch_windows) % 3 == 0
    offsets = group_offsets(encoded.window_counts)
    total_steps = config.drawings * config.steps_per_drawing
    for step in range(total_steps):
        if step % config.steps_per_drawing == 0:
            logits = model.logits(encoded) if step else np.zeros(len(encoded.windows))
            cum_odds = np.append(
                0, np.cumsum(np.exp(np.clip(logits, -8, 2), dtype=float))
            )
        text_idx = np.where(
            labels,
            *(rng.choice(indices, len(labels)) for indices in reversed(class_indices)),
        )
        window_idx = (
            np.searchsorted(
                cum_odds,
                rng.uniform(
                    cum_odds[offsets[text_idx]], cum_odds[offsets[text_idx + 1]]
                ),
                "right",
            )
            - 1
        )
        # Word dropout on non-toxic windows teaches the network that unknown words do not indicate toxicity.
        is_dropped = (
            rng.random((WINDOW_WORDS, len(labels)))
            < rng.uniform(-1, 1.2, len(labels)) * ~labels
        )
        lr = config.learning_rate * min(1, 3 * (1 - step / total_steps))
        optimizer.step(
            _gradients(
                model, encoded, encoded.windows[window_idx].T * ~is_dropped, labels
            ),
            lr,
        )
        for embeddings in (model.word_embeddings, model.gram_embeddings):
            embeddings -= np.clip(
                embeddings, -lr * config.shrinkage, lr * config.shrinkage
            )

    has_words = encoded.window_counts > 0
    max_logits = np.maximum.reduceat(model.logits(encoded), offsets[:-1][has_words])
    _calibrate(model.weights, max_logits, is_toxic[has_words], prevalence)
    return model


def _calibrate(
    weights: Weights, max_logits: np.ndarray, is_toxic: np.ndarray, prevalence: float
) -> None:
    """Calibrate the output layer in place by Platt scaling on each text's maximum logit (Platt, 1999)."""
    features = np.column_stack([max_logits, np.ones(len(max_logits))])
    identity_coefs = np.array([1.0, 0.0])
    sample_weights = np.where(
        is_toxic, prevalence / is_toxic.mean(), (1 - prevalence) / (1 - is_toxic.mean())
    )
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + np.eye(2)
        coefs -= (
            np.linalg.solve(
                hessian,
                features.T @ (sample_weights * (probs - is_toxic))
                + coefs
                - identity_coefs,
            )
            / 2
        )
    weights.output[:] *= coefs[0]
    weights.output_bias[:] = coefs[0] * weights.output_bias + coefs[1]


def _gradients(
    model: ToxicityModel, encoded: EncodedTexts, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the mean cross-entropy with respect to both embedding tables and all weights."""
    tokens = windows.reshape(-1)
    forward = ForwardPass(
        model.weights,
        model.embed(encoded, tokens).reshape(*windows.shape, -1).swapaxes(1, 2),
        True,
    )
    weight_grads, input_grads = forward.backward(
        (sigmoid(forward.logits) - labels) / len(labels)
    )
    token_grads = input_grads.swapaxes(1, 2).reshape(len(tokens), -1)
    word_grads, gram_grads = np.hsplit(token_grads, [model.word_embeddings.shape[1]])
    token_idx, rows = encoded.grams_of(tokens)
    return [
        _scatter_add_rows(
            word_grads, encoded.word_rows[tokens], len(model.word_embeddings)
        ),
        _scatter_add_rows(gram_grads[token_idx], rows, len(model.gram_embeddings)),
        *weight_grads,
    ]


class _Adam:
    """Adam with one second moment per array, so that updates to rare features are not scaled up."""

    def __init__(self, params: list[np.ndarray]) -> None:
        self._arrays, self._steps = params, 0
        self._means = [np.zeros_like(param) for param in params]
        self._squares = [0.0] * len(params)

    def step(self, gradients: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for i, (param, mean, gradient) in enumerate(
            zip(self._arrays, self._means, gradients)
        ):
            mean_square = float(np.square(gradient).sum()) / max(
                np.count_nonzero(gradient), 1
            )
            self._squares[i] += 0.01 * (mean_square - self._squares[i])
            mean += 0.1 * (gradient - mean)
            param -= lr / (self._squares[i] ** 0.5 + 1e-9) * mean


def _drop_near_duplicates(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Deduplicate by label and MinHash. Copies of one toxic text would make all its words look predictive."""
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max)
    for chunk in iter_slices(texts, MEGABYTE):
        words = WordBuffer.of(texts[chunk])
        is_complete = positions_in_group(words.counts) >= np.repeat(
            np.minimum(words.counts, _SHINGLE_WORDS) - 1, words.counts
        )
        np.minimum.at(
            min_hashes[chunk],
            group_indices(words.counts)[is_complete],
            words.shingles(_SHINGLE_WORDS)[is_complete],
        )
    unique_idx = np.unique(min_hashes ^ is_toxic, return_index=True)[1]
    return texts.take(unique_idx), is_toxic[unique_idx]


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Select the frequent or predictive words and n-grams to embed. Other features would only cause overfitting."""
    partial_counts: tuple[list[pa.Table], list[pa.Table]] = ([], [])
    for chunk in iter_slices(texts, MEGABYTE):
        tokenized = TokenizedTexts.of(texts[chunk])
        text_idx, tokens = _distinct_pairs(
            group_indices(tokenized.token_counts), tokenized.tokens
        )
        counts = tokenized.gram_counts[tokens]
        grams = pa.array(tokenized.grams).dictionary_encode()
        gram_idx = grams.indices.to_numpy()[
            np.repeat(group_offsets(tokenized.gram_counts)[tokens], counts)
            + positions_in_group(counts)
        ]
        occurrences = (tokenized.words, text_idx, tokens), (
            grams.dictionary,
            *_distinct_pairs(np.repeat(text_idx, counts), gram_idx),
        )
        for tables, (keys, doc_idx, key_idx) in zip(partial_counts, occurrences):
            toxic_counts = np.bincount(
                key_idx[is_toxic[chunk][doc_idx]], minlength=len(keys)
            )
            tables.append(
                pa.table(
                    {"key": keys, "texts": np.bincount(key_idx), "toxic": toxic_counts}
                )
            )

    selected = []
    min_llr = config.least_evidence * np.log(len(texts) + 1)
    for tables in partial_counts:
        # Arrow cannot reuse memory freed by NumPy, so their peak usage would otherwise add up.
        release_memory()
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        totals = by_key.aggregate([("texts", "sum"), ("toxic", "sum")])
        keys, doc_counts, toxic_counts = (
            totals[name].to_numpy() for name in ("key", "texts_sum", "toxic_sum")
        )
        llr = _log_likelihood_ratio(doc_counts, toxic_counts)
        predictive_idx = np.argsort(-llr, kind="stable")[: config.telling_inputs]
        frequent_idx = np.argsort(-doc_counts, kind="stable")[: config.frequent_inputs]
        selected.append(
            keys[
                np.union1d(frequent_idx, predictive_idx[llr[predictive_idx] >= min_llr])
            ]
        )
    return selected


def _log_likelihood_ratio(
    doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return Dunning's statistic for features whose toxic rate exceeds the rate across all features, else 0."""
    base_rate = (toxic_counts.sum() + 1) / (doc_counts.sum() + 2)
    rate = np.clip(toxic_counts / doc_counts, 1e-9, 1 - 1e-9)
    kl_divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return np.where(rate > base_rate, 2 * doc_counts * kl_divergence, 0)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _lookup_indices(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each key's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return (
        pc.index_in(keys, value_set=pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, output_size: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, output_size) for column in rows.T], axis=1
    ).astype(np.float32)
