"""Rule-based quality filtering: compute metrics once per text, then evaluate policies on a failure bitmask.

Scanning the texts is the expensive part of filtering. The quality ledger stores every metric and one
bit per failed rule, so new policies and rule ablations do not need the text. Only built-in Spark
functions are used, and only the ablation requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratevault.llm.columns import SPACES, add_struct_fields, let

WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position is its bit in stored ledgers, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule, or more than ``tolerated`` of the ``suspect`` rules."""

    version: int
    fatal: tuple[str, ...]
    suspect: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        suspect_count = bit_count(failure_bits.bitwiseAND(rule_mask(self.suspect)))
        return (failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            suspect_count <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "broken_encoding",
    ),
    suspect=(
        "repeated_lines",
        "short_words",
        "long_words",
        "bullet_lines",
        "cut_off_lines",
    ),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics and a ``failure_bits`` bitmask, computed over the full ``text``.

    Rows are evaluated independently, including duplicates. Null or empty text has all-zero metrics and
    fails only ``too_few_words``. A metric exactly at a rule's threshold passes, and there is no maximum length.
    Existing columns with the same names are overwritten and others are preserved. Empty input returns no rows.
    """
    with_metrics = add_struct_fields(
        docs, _compute_text_metrics(coalesce("text", lit("")))
    )
    failure_bits = sum(
        when(expr(condition), rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    return with_metrics.withColumn("failure_bits", failure_bits.cast("long"))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    ledger = compute_quality_metrics(docs.select("text", struct("*").alias("row")))
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report the impact of each ``rule`` under a policy. An empty ledger returns no rows.

    Counts the documents that ``failed`` the rule, would pass if it were disabled (``rescued``), or would be newly
    rejected if it were fatal (``lost_if_fatal``). ``always_with`` is the AND of the failing documents' bitmasks.
    """
    mask_counts = ledger.groupBy("failure_bits").agg(count("*").alias("documents"))
    by_rule = mask_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
    failure_bits = col("failure_bits")
    rule_bit = expr("shiftleft(1L, bit)")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    passes_policy = policy.keeps(failure_bits)

    def count_docs(condition: Column) -> Column:
        return F.sum(when(condition, col("documents")).otherwise(0))

    return by_rule.groupBy("bit", "rule").agg(
        count_docs(fails_rule).alias("failed"),
        count_docs(
            ~passes_policy
            & policy.keeps(failure_bits.bitwiseAND(bitwise_not(rule_bit)))
        ).alias("rescued"),
        count_docs(passes_policy & fails_rule).alias("lost_if_fatal"),
        bit_and(when(fails_rule, failure_bits)).alias("always_with"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(text) - count_chars(r"^\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣▪]"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+$"),
            "n_broken_chars": count_chars(r"\x00-\x08\x0E-\x1F�"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = array_remove(split(text, f"[{SPACES}]"), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Hashes are only used to skip texts with no duplicates."""
    ngram_count = size(words) - (WINDOW_WORDS - 1)
    positions = sequence(lit(0), ngram_count - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    hashes = transform(positions, lambda start: xxhash64(*ngram_at(start)))
    ngrams = transform(
        positions,
        lambda start: struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
