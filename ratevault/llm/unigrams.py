"""A smoothed word unigram model with exact counts, used as the baseline for other language models.

The vocabulary grows with the corpus. A bounded number of its most frequent words is broadcast, which
resolves most tokens map-side. The remaining words are rare by definition, so their join has no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from ratevault.llm.tasks import (
    MEGABYTE,
    ArrowTransform,
    prepare_workers,
    make_sliced_udf,
    iter_slices,
)
from ratevault.operators.joins import lookup_join
from ratevault.sources.scratch import materialize

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 500_000
SLICE_BYTES = 8 * MEGABYTE
LOOKUP_RESULT_TYPE = "struct<words:long,log_counts:double,others:array<string>>"

_BROADCAST_WORD_BYTES = 64
_FLUSH_THRESHOLD_WORDS = 1_000_000
_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


class UnigramModel(NamedTuple):
    """The ``counts`` per ``word``, with the corpus totals of texts, tokens and distinct tokens."""

    counts: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct: int


def count_unigrams(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> UnigramModel:
    """Count the tokens of each full ``text``: its ASCII-lowercased words plus one end-of-text token."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_partition, "word string, count long"
    )
    # Counts are already pre-aggregated per task, so skip Spark's partial aggregation before the shuffle.
    counts = materialize(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )

    buckets = counts.groupBy(floor(4 * log2("count"))).agg(
        F.min("count"), count("*"), F.sum("count")
    )
    n_words = 0
    n_tokens = 0
    min_broadcast_count = None
    for _, min_count, bucket_words, bucket_tokens in sorted(
        buckets.collect(), reverse=True
    ):
        n_words = n_words + bucket_words
        n_tokens = n_tokens + bucket_tokens
        if n_words <= max_broadcast_words:
            min_broadcast_count = min_count
    frequent = counts.filter(
        (col("count") >= min_broadcast_count)
        & (octet_length("word") <= _BROADCAST_WORD_BYTES)
    )
    n_texts = docs.count()
    return UnigramModel(
        counts,
        frequent.toArrow().combine_chunks(),
        n_texts,
        n_tokens + n_texts,
        n_words + min(n_texts, 1),
    )


def score_unigrams(
    docs: DataFrame, model: UnigramModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score``.

    A null or empty text has only the end-of-text token. Duplicate rows are each scored, and no id is needed.
    """
    spark = docs.sparkSession
    lookup_udf = make_sliced_udf(
        spark,
        LOOKUP_RESULT_TYPE,
        make_frequent_word_lookup(spark, model, smoothing),
        SLICE_BYTES,
    )
    return finalize_scores(
        docs.withColumn("base_score", lookup_udf("text")).drop("text"), model, smoothing
    )


def make_frequent_word_lookup(
    spark: SparkSession, model: UnigramModel, smoothing: float = SMOOTHING
) -> ArrowTransform:
    """Build the transform that looks up words in the broadcast counts and returns ``LOOKUP_RESULT_TYPE``."""
    broadcast_counts = spark.sparkContext.broadcast(model.frequent)
    return lambda texts: _lookup_frequent_words(
        texts, broadcast_counts.value, smoothing
    )


def finalize_scores(
    docs: DataFrame, model: UnigramModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Finish :func:`score_unigrams` for rows whose ``base_score`` comes from :func:`make_frequent_word_lookup`."""
    # Materialize the generated ids with the rows, so a task retry cannot change them.
    row_id = monotonically_increasing_id()
    row = struct("*").withField("base_score", lit(0.0))
    indexed = materialize(
        docs.select(row_id.alias("number"), row.alias("row"), "base_score.*")
    )

    matched_words = lookup_join(
        indexed.select("number", explode("others").alias("word")), model.counts, "word"
    )
    adjustments = matched_words.groupBy("number").agg(
        count("*").alias("found"),
        F.sum(log10(col("count") / smoothing + 1)).alias("gain"),
    )
    n_tokens = col("words") + 1
    n_rare = col("other_words")
    log_counts = (
        col("log_counts")
        + n_rare * np.log10(smoothing)
        + col("gain")
        + np.log10(model.texts + smoothing)
    )
    values = (
        n_tokens,
        col("words") - n_rare + col("found") + min(model.texts, 1),
        lit(model.tokens).cast("long"),
        log_counts
        - n_tokens * np.log10(model.tokens + smoothing * (model.distinct + 1)),
    )
    row = col("row")
    for name, value in zip(_SCORE_COLUMNS, values):
        row = row.withField(name, value)
    # Count the rare words before the join to keep the word arrays out of the shuffle.
    scored = (
        indexed.withColumn("other_words", size("others"))
        .join(adjustments, "number", "left")
        .fillna(0, ["found", "gain"])
    )
    return scored.select(row.alias("row")).select("row.*")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ASCII-lowercased words and the index of each word's source text."""
    splits = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(splits.values), 0)
    return (
        splits.values.filter(is_word),
        splits.value_parent_indices().filter(is_word).to_numpy(),
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return totals.rename_columns(
            {"values": "word", "counts_sum": "count"}
        ).to_batches()

    buffer: list[pa.Table] = []
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_slices(batch["text"], SLICE_BYTES)
    ):
        buffer.append(pa.Table.from_struct_array(_split_words(texts)[0].value_counts()))
        if sum(map(len, buffer)) >= _FLUSH_THRESHOLD_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _lookup_vocabulary_indices(
    vocabulary: pa.ChunkedArray, words: pa.Array
) -> np.ndarray:
    """Return each word's vocabulary index, or -1. The hash table is built on ``words``, the much smaller side."""
    encoded = words.dictionary_encode()
    codes = (
        pc.index_in(vocabulary, value_set=encoded.dictionary).fill_null(-1).to_numpy()
    )
    vocab_idx = np.full(len(encoded.dictionary), -1, np.int32)
    matched_idx = np.flatnonzero(codes >= 0)
    vocab_idx[codes[matched_idx]] = matched_idx
    return vocab_idx[encoded.indices.to_numpy()]


def _lookup_frequent_words(
    texts: pa.Array, frequent: pa.Table, smoothing: float
) -> pa.StructArray:
    words, text_idx = _split_words(texts)
    vocab_idx = _lookup_vocabulary_indices(frequent["word"], words)
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + smoothing), 0)[
        vocab_idx
    ]
    offsets = np.searchsorted(text_idx[vocab_idx < 0], np.arange(len(texts) + 1))
    fields = {
        "words": np.bincount(text_idx, minlength=len(texts)),
        "log_counts": np.bincount(text_idx, log_counts, len(texts)).astype(float),
        "others": pa.ListArray.from_arrays(offsets, words.filter(vocab_idx < 0)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
