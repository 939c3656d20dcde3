"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py <data_dir> <output_dir>

Cheap filters run first to reduce the input to the expensive stages. Each stage is materialized as
Parquet before the next reads it, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty input.
Extra columns, regardless of name or nulls, pass unchanged through all stages but the last, which ignores them.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ratevault.llm import queries
from ratevault.llm.near_duplicates import drop_near_duplicates
from ratevault.llm.packing import pack_chunks
from ratevault.llm.pii import replace_personal_data
from ratevault.llm.quality_rules import filter_by_policy
from ratevault.llm.toxicity import filter_non_toxic, train_model
from ratevault.session import build_session
from ratevault.sources.scratch import materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null and empty texts are dropped."""
    return filter_by_policy(docs)


def filter_by_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep all if no label is toxic."""
    model = train_model(
        queries.read_table(spark, sf_dir), queries.read_training_labels(spark, sf_dir)
    )
    return filter_non_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts."""
    pseudonymized = replace_personal_data(
        docs.select("text", struct("*").alias("doc")),
        queries.get_pseudonymization_key(spark),
    )
    n_chars = when(col("replacements") > 0, length("text")).otherwise(
        col("doc.n_chars")
    )
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return pseudonymized.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning the token ids, sequence and offset of each chunk."""
    return pack_chunks(queries.tokenize_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("toxicity", filter_by_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("pii", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(
            partial(stage, spark, queries.repartition_small_input(docs), sf_dir)
        )
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
