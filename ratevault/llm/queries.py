"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``pages`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from ratevault.llm import bpe, lm_scoring, packing, quality_rules, toxicity
from ratevault.llm.main_text import extract_main_text
from ratevault.llm.near_duplicates import cluster_near_duplicates
from ratevault.llm.pii import replace_personal_data
from ratevault.llm.tasks import MEGABYTE
from ratevault.llm.token_cache import get_tokenizer_path
from ratevault.llm.unigrams import count_unigrams
from ratevault.operators.sizes import repartition_if_small

# Holdout splits excluded from training, as (number of folds, held-out fold).
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (10, 0)

SURROGATE_KEY_SETTING = "spark.ratevault.surrogateSecret"
# This key is public, so use it for trial runs only.
TRIAL_SURROGATE_KEY = "trial"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is so small that Spark would read it in one or two tasks."""
    return repartition_if_small(df, 4 * MEGABYTE)


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, table))


def is_in_holdout_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. The split is deterministic, and null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(
        ~is_in_holdout_fold(*TOXICITY_HOLDOUT)
    )


def get_pseudonymization_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and their checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum instead of its token ids."""
    return packing.pack_chunks(tokenize_with_checksums(docs, tokenizer_dir).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    model = toxicity.train_model(
        read_table(spark, data_dir), read_training_labels(spark, data_dir)
    )
    scored = toxicity.score_toxicity(read_texts(spark, data_dir), model)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_in_holdout_fold(*TOXICITY_HOLDOUT), "score", predicted
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and current policies."""
    ledger = quality_rules.compute_quality_metrics(
        read_texts(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    return quality_rules.apply_policy(ledger.withColumn("base_failed", base_failed))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    return replace_personal_data(
        read_texts(spark, data_dir).select("doc_id", "text"),
        get_pseudonymization_key(spark),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return build_packing_layout(read_texts(spark, data_dir), tokenizer_dir)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.round_trip(read_texts(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and word unigram models, both trained without the holdout set."""
    docs = read_texts(spark, data_dir).select(
        "doc_id", is_in_holdout_fold(*LANGUAGE_HOLDOUT), "text"
    )
    train_docs = docs.filter("NOT held_out")
    return lm_scoring.score_with_baseline(
        docs, lm_scoring.train_model(train_docs), count_unigrams(train_docs)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    )
