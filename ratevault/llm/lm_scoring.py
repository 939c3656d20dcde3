"""Score documents by how well a context-mixing model of the whole corpus compresses them.

Counts can be summed in any order, so each task computes partial counts and Spark aggregates them by shard.
The model grows with the corpus, so texts are scored in batches that each fetch only the predictions they need.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log10,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratevault.llm.columns import pack_other_columns
from ratevault.llm.context_counts import (
    BATCH_BYTES,
    MAX_BROADCAST_CELLS,
    ContextCounts,
    Part,
    apply_with_counts,
    count_contexts,
    process_in_passes,
)
from ratevault.llm.context_mixing import TextScorer, Mixer, Predictions
from ratevault.llm.tasks import ArrowTransform, make_sliced_udf_with_setup, iter_slices
from ratevault.llm.unigrams import (
    LOOKUP_RESULT_TYPE,
    UnigramModel,
    finalize_scores,
    make_frequent_word_lookup,
)
from ratevault.sources.scratch import materialize

# Approximate upper bound on the fraction of the corpus held out at a time.
_HOLDOUT_FRACTION = 1 / 16
_SCORING_BATCH_BYTES = 2 * BATCH_BYTES
_FITTED_MIXER_SCHEMA = "bytes long, values array<float>"


class LanguageModel(NamedTuple):
    counts: ContextCounts
    mixer: Mixer


def train_model(
    docs: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
) -> LanguageModel:
    """Count contexts in each full ``text`` independently, then fit the mixer.

    The mixer is a bit-level logistic classifier. Its initial weights and refinement table are fitted on
    all distinct texts, without truncation. Each text's own counts are held out during fitting, so the
    mixer learns how to weight each predictor on unseen text. Duplicate rows all contribute to the counts.
    Empty input yields a model that assigns probability 0.5 to every bit.
    """
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    counts = count_contexts(texts, max_broadcast_cells)
    return LanguageModel(counts, _fit_mixer(texts, counts))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``bits`` (code length), ``bits_per_byte`` and ``score`` (log10 probability) for each ``text``.

    ASCII letters are lowercased, and end-of-text counts as one extra byte, so null and empty texts also
    get finite scores. Texts are never truncated. The score depends only on the text and the model, so
    duplicate rows score the same. Existing columns with the output names are overwritten and other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    return process_in_passes(
        _assign_batches(docs),
        model.counts,
        lambda df: _add_score_columns(_score_batches(df, model)),
    )


def score_with_baseline(
    docs: DataFrame, model: LanguageModel, baseline: UnigramModel
) -> DataFrame:
    """Combine :func:`score_texts` and ``score_unigrams``, using one Python worker per task instead of two."""
    lookup_words = make_frequent_word_lookup(docs.sparkSession, baseline)

    def score(df: DataFrame) -> DataFrame:
        return _add_score_columns(
            _score_batches(df, model, base_score=(LOOKUP_RESULT_TYPE, lookup_words))
        ).drop("text")

    return finalize_scores(
        process_in_passes(_assign_batches(docs), model.counts, score), baseline
    )


def _fit_mixer(texts: DataFrame, counts: ContextCounts) -> Mixer:
    """Fit one mixer per batch of distinct texts and return their average, weighted by batch size in bytes."""
    holdout_bytes = math.ceil(counts.text_bytes * _HOLDOUT_FRACTION)

    def split_into_folds(batch: pa.Table) -> list[pa.Array]:
        sorted_texts = batch.sort_by([("lot", "ascending"), ("text", "ascending")])[
            "text"
        ].combine_chunks()
        return [sorted_texts[fold] for fold in iter_slices(sorted_texts, holdout_bytes)]

    def fit_batch(
        batch: pa.Table, frequent_predictions: Predictions, parts: list[Part]
    ) -> pa.Table:
        scorer = TextScorer(frequent_predictions)
        for holdout_texts, predictions in parts:
            scorer.fit(holdout_texts, predictions)
        num_bytes = pc.sum(pc.binary_length(batch["text"])).as_py() + len(batch)
        return pa.table(
            {"bytes": [num_bytes], "values": [np.concatenate(scorer.mixer, axis=None)]}
        )

    # Assign batches by text hash so the mixer does not depend on input partitioning.
    text_hash = xxhash64("text")
    batches = texts.withColumn(
        "batch", pmod(text_hash, lit(counts.text_bytes // BATCH_BYTES + 1))
    ).groupBy("batch")
    # Batch and deduplicate in a single shuffle; map-side aggregation removes each task's duplicates first.
    distinct_texts = batches.agg(explode(collect_set("text")).alias("text")).withColumn(
        "lot", text_hash
    )
    batch_mixers = process_in_passes(
        distinct_texts,
        counts,
        lambda df: apply_with_counts(
            df, counts, split_into_folds, fit_batch, _FITTED_MIXER_SCHEMA, withhold=True
        ),
    )
    weighted_mean = (
        F.sum(col("col").cast("double") * col("bytes")) / F.sum("bytes")
    ).alias("mean")
    means = (
        batch_mixers.select("bytes", posexplode("values"))
        .groupBy("pos")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("pos")
    )
    default_mixer = TextScorer([]).mixer
    if not len(means):
        return default_mixer
    weights, corrections = np.split(
        means["mean"].to_numpy().astype(np.float32), [default_mixer.weights.size]
    )
    return Mixer(weights.reshape(default_mixer.weights.shape), corrections)


def _assign_batches(docs: DataFrame) -> DataFrame:
    """Assign each ``text`` a ``batch`` id and pack the remaining columns into a ``row`` struct."""
    batch_id_udf = make_sliced_udf_with_setup(
        docs.sparkSession, "long", _make_batch_id_step, _SCORING_BATCH_BYTES
    )
    row = pack_other_columns(docs).withField("text", lit(""))
    # Materialize the batch ids with the rows so task retries cannot change them.
    return materialize(
        docs.select(batch_id_udf("text").alias("batch"), "text", row.alias("row"))
    )


def _score_batches(
    batched_docs: DataFrame,
    model: LanguageModel,
    **extra_columns: tuple[str, ArrowTransform],
) -> DataFrame:
    """Add ``bits`` and any ``extra_columns``, each specified as a (DDL type, text transform) pair."""
    mixer = model.mixer

    def score_batch(
        batch: pa.Table, frequent_predictions: Predictions, parts: list[Part]
    ) -> pa.Table:
        ((texts, predictions),) = parts
        bits = TextScorer(frequent_predictions, mixer).bits(texts, predictions)
        extra_arrays = {
            name: transform(texts) for name, (_, transform) in extra_columns.items()
        }
        return pa.table(
            {"row": batch["row"], "text": texts, "bits": bits, **extra_arrays}
        )

    column_types = {"text": "string", "bits": "double"} | {
        name: dtype for name, (dtype, _) in extra_columns.items()
    }
    added_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    scored_docs = apply_with_counts(
        batched_docs,
        model.counts,
        _as_single_part,
        score_batch,
        StructType([batched_docs.schema["row"], *added_fields]),
    )
    row = col("row")
    for name in column_types:
        row = row.withField(name, col(name))
    return scored_docs.select(row.alias("row")).select("row.*")


def _as_single_part(batch: pa.Table) -> list[pa.Array]:
    return [batch["text"].combine_chunks()]


def _make_batch_id_step() -> ArrowTransform:
    batch_ids = itertools.count(TaskContext.get().partitionId() << 32)
    return lambda texts: pa.array(np.full(len(texts), next(batch_ids), np.int64))


def _add_score_columns(scored_docs: DataFrame) -> DataFrame:
    num_bytes = coalesce(octet_length("text"), lit(0)) + 1
    return scored_docs.withColumns(
        {
            "bits_per_byte": col("bits") / num_bytes,
            "score": -col("bits") * log10(lit(2)),
        }
    )
