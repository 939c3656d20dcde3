"""Test MinHash fingerprints against exact Jaccard similarities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ratevault.llm.arrays import WordBuffer
from ratevault.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    prose,
    split_words,
)


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[max(end - 4, 0) : end + 1]) for end in range(len(words))}


def jaccard(*texts: str) -> float:
    shingles_a, shingles_b = (shingles(text.split()) for text in texts)
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def test_word_hashes_match_iff_lowercased_words_match():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 3000),
        " ".join(
            "a" * length + suffix for length in range(40) for suffix in ("b", "B", "\0")
        ),
    ]
    words = WordBuffer.of(pa.array(texts))
    expected = [word for text in texts for word in split_words(text, lower=True)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_bins_hold_min_shingle_hash_and_empty_bins_are_densified():
    for word_count in (1, 3, 100, 5000):
        text = pa.array([prose(word_count, word_count)])
        min_hash_by_bin = {
            shingle_hash >> 56: shingle_hash
            for shingle_hash in sorted(
                WordBuffer.of(text).shingles(5).tolist(), reverse=True
            )
        }
        bins = Fingerprinter().minima(text)[0].tolist()
        assert all(
            bins[bin_index] == shingle_hash
            for bin_index, shingle_hash in min_hash_by_bin.items()
        )
        assert set(bins) == set(min_hash_by_bin.values())


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits):
    word_counts = [(10, 5), (40, 40), (300, 60), (2000, 900)] * 40
    pairs = [
        tuple(
            f"{prose(seed, shared_count)} {prose(seed + seed_offset, unshared_count)}"
            for seed_offset in (1000, 2000)
        )
        for seed, (shared_count, unshared_count) in enumerate(word_counts)
    ]
    fingerprinter = Fingerprinter(bits=bits)
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    pairs_df = fingerprinter.add_fingerprint(
        fingerprinter.add_fingerprint(pairs_df, "a", "of_a"), "b", "of_b"
    )
    estimates = pairs_df.select(
        "a", "b", fingerprinter.likeness("of_a", "of_b")
    ).collect()
    errors = np.array([estimate - jaccard(a, b) for a, b, estimate in estimates])
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.065 if bits == 1 else 0.04)


def test_equal_texts_have_equal_fingerprints_regardless_of_other_rows(spark):
    rows = make_edge_case_rows("one two three FOUR", prose(1))
    fingerprinted_df = Fingerprinter().add_fingerprint(
        make_documents_df(spark, rows, "fingerprint")
    )
    result = fingerprinted_df.select("text", as_hex("fingerprint")).collect()
    fingerprint_by_text = dict(result)
    assert len(result) == len(rows) and all(
        len(fingerprint) == 256 and fingerprint == fingerprint_by_text[text]
        for text, fingerprint in result
    )
    assert len(set(fingerprint_by_text.values())) == len(
        {tuple(split_words(text, lower=True)) for text in fingerprint_by_text}
    )
    assert Fingerprinter().add_fingerprint(make_documents_df(spark, [])).collect() == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=1)
