"""Test SuperMinHash against the sequential algorithm, and clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ratevault.llm import near_duplicates
from ratevault.llm.arrays import mix64, generate_salts
from ratevault.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from ratevault.llm.superminhash import compute_signatures
from ratevault.llm.union_find import find_component_roots
from tests.llm.support import make_edge_case_rows, make_documents_df, prose, split_words
from tests.support.compare import assert_rows_equal


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        intersection_size = len(shingles[a] & shingles[b])
        if 100 * intersection_size >= 75 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, _ in rows
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build edited copies, an overlap chain, texts sharing a passage, and pairs at and just below the Jaccard threshold."""
    rng = random.Random(0)
    chain_words = prose(2, 600).split()

    def make_edited_copy(seed: int, num_edits: int) -> str:
        words = prose(seed, 150).split()
        for pos in rng.sample(range(0, 150, 15), num_edits):
            words[pos] = "changed"
        return " ".join(words)

    texts = [
        make_edited_copy(seed, rng.randint(0, 10))
        for seed in [1] * 40 + list(range(10, 25)) * 5
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 480, 12)]
    texts += [
        f"{prose(3, 100)} {prose(seed, rng.randint(10, 40))}"
        for seed in range(100, 170)
    ]
    texts += [
        prose(4, 44),
        prose(4, 34),
        prose(5, 44),
        prose(5, 33),
        "ONE",
        "one two three four",
        *[prose(6)] * 30,
    ]
    rng.shuffle(texts)
    return make_edge_case_rows(*texts)


def test_early_stopping_matches_full_permutation_signatures():
    num_slots, rng = 24, np.random.default_rng(0)
    sets = [
        rng.integers(0, 2**63, size).astype(np.uint64) for size in (1, 2, 0, 7, 30, 400)
    ]
    for elements, signature in zip(sets, compute_signatures(sets, num_slots).tolist()):
        expected = [2**64 - 1] * num_slots
        for element in elements:
            permutation = list(range(num_slots))
            for rank, hash_value in enumerate(
                mix64(element + generate_salts(num_slots)).tolist()
            ):
                swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | hash_value % 2**32
                )
        assert signature == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (600, 40)).astype(np.uint64)
    estimates = (
        compute_signatures(list(elements[:, :30]), 240)
        == compute_signatures(list(elements[:, 10:]), 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 240


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, rows, "node", "kept")),
        brute_force_clusters(rows),
    )


def test_clusters_match_brute_force_with_small_tiles(strained):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(strained, rows), tile_shingles=4096),
        brute_force_clusters(rows),
    )


def test_pages_sharing_a_template_avoid_pairwise_comparison(spark, monkeypatch):
    pages = [f"{prose(3, 100)} {prose(seed, 20)}" for seed in range(100, 400)]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[:40])]))
    original_verify = near_duplicates._SimilaritySearch._verify
    candidate_counts = []

    def verify_spy(search, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(search, candidates_df)

    monkeypatch.setattr(near_duplicates._SimilaritySearch, "_verify", verify_spy)
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, rows), tile_shingles=2048),
        brute_force_clusters(rows),
    )
    assert sum(candidate_counts[1:]) < len(rows)


def test_distributed_union_find_labels_path_and_star_graphs(spark):
    path, star = range(-50, 150), range(1000, 1101)
    edges = (
        [(node, node - 1) for node in path[1:]]
        + [(1100, node) for node in star]
        + [(7777, 7777)]
    )
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=40
    )
    assert_rows_equal(
        roots_df, [(node, -50) for node in path] + [(node, 1000) for node in star]
    )


@pytest.mark.parametrize("edges_per_task", [60, 1000])
def test_union_find_is_independent_of_edge_partitioning(
    spark, monkeypatch, edges_per_task
):
    edges_df = spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    monkeypatch.setattr(
        type(edges_df),
        "repartitionByRange",
        lambda df, _, *keys: df.repartition(7, *keys),
    )
    assert_rows_equal(
        find_component_roots(edges_df, edges_per_task),
        [(node, 0) for node in range(101)],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [(1, prose(1)), (4, None), (5, None), (None, prose(1))]
    rows += [(1, prose(1)), (2, prose(1) + " more"), (3, prose(1))]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows, "kept")),
        [(*row, "kept") for row in rows[:4]],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
