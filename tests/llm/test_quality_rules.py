"""Test quality metrics against reference counts, and policies and rule ablations on the failure bitmask."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

from ratevault.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    filter_by_policy,
    rule_mask,
)
from tests.llm.support import make_edge_case_rows, make_documents_df, prose, split_words
from tests.support.compare import assert_rows_equal

# Synthetic low-quality texts that each fail exactly one rule.
FAILING_TEXTS = {
    "too_few_words": "just five words in here",
    "repeated_passages": f"{prose(1, 20)} {prose(2, 30)} {prose(1, 20)}",
    "many_symbols": prose(3).replace(" ", "# "),
    "mostly_capitals": prose(4).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "repeated_lines": "\n".join(f"{prose(seed, 30)}\nagain" for seed in range(5)),
    "short_words": " ".join(word[:2] for word in prose(5).split()),
    "long_words": " ".join(word * 5 for word in prose(6).split()),
    "bullet_lines": "\n".join(f"- {prose(seed, 12)}" for seed in range(5)),
    "cut_off_lines": "\n".join(f"{prose(seed, 12)}..." for seed in range(5)),
    "broken_encoding": prose(7).replace("ba", "b�").replace("da", "d�"),
}


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "A\n", "<\r\n"], k=size))
        for size in range(0, 240, 3)
    ]
    rows = make_edge_case_rows(
        *FAILING_TEXTS.values(), *repetitive, "x " * 5, "x " * 6, "x " * 50_000
    )
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, rows, "N_WORDS", "failure_bits", "a.b")
    )
    actual_df = metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "`a.b`",
    )
    assert_rows_equal(
        actual_df, [(doc_id, *expected_counts(text), "a.b") for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, enumerate([*FAILING_TEXTS.values(), prose(8), None]))
    )
    expected = [*(rule_mask([name]) for name in RULES), 0, rule_mask(["too_few_words"])]
    assert_rows_equal(metrics_df.select("doc_id", "failure_bits"), enumerate(expected))


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (2, None),
        (3, FAILING_TEXTS["many_symbols"]),
    ]
    docs_df = make_documents_df(spark, rows, "kept", "row")
    assert_rows_equal(
        filter_by_policy(docs_df), [(*row, "kept", "row") for row in rows[:3]]
    )
    assert filter_by_policy(docs_df, BASE_POLICY).count() == 4


def test_ablation_matches_policy_with_rule_removed(spark):
    bitmasks = [0, 0, 1, 2, 3, 4, 32, 32, 64, 96, 224, 1024 + 32]
    metrics_df = spark.createDataFrame(
        [(bits,) for bits in bitmasks], "failure_bits long"
    )
    baseline_count = apply_policy(metrics_df).filter("kept").count()
    ablations = {row.rule: row for row in ablate_rules(metrics_df).collect()}
    for name in ("too_few_words", "repeated_lines", "broken_encoding"):
        fatal, suspect = (
            tuple(set(names) - {name})
            for names in (CURRENT_POLICY.fatal, CURRENT_POLICY.suspect)
        )
        ablated_policy = replace(CURRENT_POLICY, fatal=fatal, suspect=suspect)
        assert (
            ablations[name].rescued
            == apply_policy(metrics_df, ablated_policy).filter("kept").count()
            - baseline_count
            == 1
        )
    assert (
        ablations["repeated_lines"].failed,
        ablations["repeated_lines"].lost_if_fatal,
    ) == (5, 2)
    assert ablations["broken_encoding"].always_with == 1024 + 32


def test_filter_runs_in_one_pass_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = (
        filter_by_policy(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Generate") == 1
    assert "Exchange" not in plan.toString() and "Python" not in plan.toString()


def test_empty_input_returns_no_ablation_rows(spark):
    assert ablate_rules(compute_quality_metrics(make_documents_df(spark, []))).isEmpty()
