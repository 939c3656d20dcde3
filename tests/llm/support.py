"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE four",
    "no\xa0break here \xa0 　x \x1c\x85 y\x00z  ",
    "Ünïcödé ЖУК 漢字 🙂 é it's we'll  two  spaces\n\n\nlines \n",
    "<|endoftext|> 12345 67.8",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic text from pseudo-words. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeio"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows in at most three partitions.

    Each of ``extra_columns`` is added as a string column filled with its own name.
    """
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra_columns},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_edge_case_rows(*texts: str) -> list[tuple[int | None, str | None]]:
    """Return ``texts`` with IDs from 0, followed by edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, prose(-1000, 60_000), prose(-1001)])
    )
    return [*rows, rows[-1], (None, prose(-1002))]
