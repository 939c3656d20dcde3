"""Tests for the pipeline stages and predefined queries on sample tables and edge cases."""

from __future__ import annotations

import html
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

import corpus_pipeline
from ratevault.llm import queries
from ratevault.llm.packing import EOS_TOKEN_ID, assemble_sequences
from ratevault.llm.plain_sql import load_sql
from ratevault.llm.token_cache import get_tokenizer_path
from ratevault.sources.scratch import materialize
from tests.llm.support import make_documents_df, prose
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql

# Synthetic email address.
EMAIL = "nobody.07@mail.example.com"


def test_packed_sequences_contain_tokens_of_every_document(spark, sample_dir):
    rows = list(enumerate([prose(1), prose(2, 5000), "Ünïcödé 漢字", ""]))
    packed_df = materialize(
        corpus_pipeline.pack_sequences(
            spark, make_documents_df(spark, rows), sample_dir
        )
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    tokens = {doc_id: [] for doc_id, _ in rows}
    for chunk in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
        tokens[chunk.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json", None))
    assert tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for doc_id, text in rows
    }


def test_empty_tables_produce_empty_result(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("run", [queries.quality_ledger, queries.duplicate_classes])
def test_query_matches_reference_sql(spark, sample_dir, run):
    assert_tables_equal(
        run(spark, sample_dir).toArrow(), run_sql(load_sql(run.__name__), sample_dir)
    )


def test_current_policy_agrees_with_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = queries.quality_ledger(spark, sample_dir).join(labels_df, "doc_id")
    assert (
        labelled_df.filter("NOT base_failed")
        .agg(avg(expr("int(int(kept) = quality)")))
        .first()[0]
        > 0.98
    )


def test_sample_page_main_text_matches_article(spark, sample_dir):
    def extract_article(page: str) -> str:
        parts = re.split(r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    actual_df = queries.page_main_texts(spark, sample_dir).select("page_id", "text")
    assert_rows_equal(
        actual_df, [(page.page_id, extract_article(page.html)) for page in pages]
    )
