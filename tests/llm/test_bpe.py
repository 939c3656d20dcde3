"""Test that the recursive BPE query matches tiktoken and that round trips are lossless."""

from __future__ import annotations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratevault.llm import bpe
from ratevault.llm.token_cache import SPLIT_PATTERN, CachingEncoder, get_tokenizer_path
from tests.llm.support import make_edge_case_rows, make_documents_df, prose

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r\x1c\x85\xa0 　'stalé漢1.!…", max_size=30)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.BpeCodec:
    return bpe.BpeCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=40, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), max_size=30))
def test_round_trip_matches_tiktoken_and_restores_text(codec, expected_ids, texts):
    result = codec.round_trip(pa.array(texts, pa.string())).to_pylist()
    assert result == [
        {"ids": expected_ids(text), "decoded": text.encode()} for text in texts
    ]


def test_equal_ranks_merge_left_to_right_for_any_word_length(codec, expected_ids):
    limit = bpe.MAX_SQL_WORD_LENGTH
    texts = [
        char * length for char in "a=0 " for length in (3, 7, limit, limit + 1, 20_001)
    ]
    texts += [prose(1, 5000).replace(" ", ""), "漢字" * 400]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_full_cache_does_not_change_token_ids(expected_ids):
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(map(expected_ids, words.to_pylist()), pa.list_(pa.int32()))

    encode = CachingEncoder(encode_words, cache_bytes=4000)
    for seed in range(6):
        assert encode(pa.array([prose(seed)])).to_pylist() == [
            expected_ids(prose(seed))
        ]


def test_unknown_ids_decode_to_null(codec, ranks):
    ids = pa.array(
        [[ranks[b"a"], 10**6], None, [], [None], [ranks[b"\xff"], ranks[b"a"]]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(ids).to_pylist() == [None, b"", b"", None, b"\xffa"]


def test_every_row_is_encoded_and_decoded(spark, ranks, expected_ids):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows, "ids", "decoded")
    for result in (
        bpe.round_trip(docs_df, ranks).collect(),
        bpe.decode(bpe.encode(docs_df, ranks), ranks).collect(),
    ):
        assert len(result) == len(rows)
        assert all(row.ids == expected_ids(row.text or "") for row in result)
        assert all(row.decoded.decode() == (row.text or "") for row in result)
    assert bpe.round_trip(make_documents_df(spark, []), ranks).collect() == []
