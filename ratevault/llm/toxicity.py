"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    octet_length,
    struct,
    xxhash64,
)

from ratevault.llm.tasks import MEGABYTE, release_memory, make_sliced_udf
from ratevault.llm.toxicity_model import ToxicityModel, TrainingConfig, fit_model
from ratevault.sources.scratch import materialize_with_metrics, scratch_scope

THRESHOLD = 0.3
MAX_TRAINING_TEXTS = 6_000
MAX_TRAINING_BYTES = 12 * MEGABYTE
_TOXIC_SAMPLE_FRACTION = 1 / 3


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on untruncated texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The stratified sample is capped at ``max_texts`` distinct texts and ``max_bytes`` in total, with a third
    of each budget reserved for toxic texts. Sampling depends only on text content, not on ids or partitioning.
    Null texts and labels are ignored, and a text with conflicting labels is treated as toxic. If either
    class has no examples, the model scores everything 0.
    """
    texts = docs.select("doc_id", "text", xxhash64("text").alias("lot")).filter(
        "text != ''"
    )
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    labelled = texts.select("doc_id", "lot", octet_length("text").alias("bytes")).join(
        doc_labels, "doc_id"
    )
    class_samples = []
    with scratch_scope():
        deduplicated = labelled.groupBy("lot", "bytes").agg(
            bool_or("toxic").alias("toxic")
        )
        deduplicated, metrics = materialize_with_metrics(
            deduplicated, prevalence=avg(col("toxic").cast("int"))
        )
        for is_toxic, fraction in (
            (True, _TOXIC_SAMPLE_FRACTION),
            (False, 1 - _TOXIC_SAMPLE_FRACTION),
        ):
            candidates = deduplicated.filter(
                (col("toxic") == is_toxic) & (col("bytes") <= fraction * max_bytes)
            )
            class_sample = (
                candidates.orderBy("lot").limit(int(fraction * max_texts)).toArrow()
            )
            class_samples.append(
                class_sample.filter(
                    np.cumsum(class_sample["bytes"].to_numpy()) <= fraction * max_bytes
                )
            )

    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    sample = (
        texts.join(sample_keys, "lot")
        .select("lot", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    sample = sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    model = fit_model(*sample, metrics["prevalence"], config)
    # Training allocates many times the sample size, which the driver would otherwise retain for all later jobs.
    del sample
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1: the maximum over all windows of ``text``. Requires no shuffle.

    The score depends only on the text, regardless of length, so duplicates score the same. Null texts and texts
    with no words score 0. An existing ``score`` column is overwritten and other columns are preserved.
    Empty input returns no rows.
    """
    return docs.withColumn(
        "score",
        make_sliced_udf(docs.sparkSession, "double", model.score, 2 * MEGABYTE)("text"),
    )


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")
