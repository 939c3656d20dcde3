"""Compact document fingerprints using one-permutation MinHash.

Every shingle is hashed once. The hash selects a bin, and each bin keeps its minimum value (Li, Owen and
Zhang, 2012). Optimal densification fills each empty bin from the first non-empty bin in its fixed random
probe sequence (Shrivastava, 2017). Only the lowest bits of each bin are stored, and
comparisons correct for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from ratevault.llm.arrays import WordBuffer, mix64, group_indices, generate_salts
from ratevault.llm.tasks import make_sliced_udf

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values with ``bits`` bits each, packed into longs.

    A text has one shingle per word: up to ``shingle_words`` words ending at that word,
    with A to Z lower-cased. Texts without words, including nulls, share one fingerprint, whose
    similarity to any other fingerprint is that of unrelated texts.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins <= 0
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole longs"
            )

    def add_fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint column computed from the full, untruncated text. Requires no shuffle.

        Rows are processed independently, so identical texts and duplicate rows get identical fingerprints. An
        existing ``output_col`` is replaced and other columns are preserved. Empty input produces empty output.
        """
        return df.withColumn(
            output_col,
            make_sliced_udf(df.sparkSession, "array<long>", self._packed)(text_col),
        )

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, from 0 to 1, using their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(left: Column, right: Column) -> Column:
            difference = left.bitwiseXOR(right)
            for power in range(self.bits.bit_length() - 1):
                difference = difference.bitwiseOR(
                    shiftrightunsigned(difference, 2**power)
                )
            return bit_count(
                difference if self.bits == 1 else difference.bitwiseAND(low_bit_mask)
            )

        mismatches = aggregate(
            zip_with(first, second, count_mismatches),
            lit(0),
            lambda acc, count: acc + count,
        )
        baseline_mismatches = self.bins * (1 - 2.0**-self.bits)
        return when(mismatches > baseline_mismatches, 0.0).otherwise(
            1 - mismatches / baseline_mismatches
        )

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Return each text's densified MinHash signature, before its bins are truncated to their lowest bits."""
        words = WordBuffer.of(texts)
        shingles = words.shingles(self.shingle_words)
        shingle_bins = ((shingles >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes, group_indices(words.counts) * self.bins + shingle_bins, shingles
        )

        dense = min_hashes.copy()
        empty_indices = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(words.counts > 0, self.bins)
        )
        empty_bins = empty_indices % self.bins
        for probe_offsets in self._probe_jumps:
            if not len(empty_indices):
                break
            dense[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[empty_bins]
            ]
            misses = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[misses]
            empty_bins = empty_bins[misses]
        return dense.reshape(len(texts), self.bins)

    @cached_property
    def _probe_jumps(self) -> np.ndarray:
        """Probe offsets indexed by attempt and bin. Every sequence visits all bins, so densification terminates."""
        return np.argsort(
            generate_salts(self.bins**2).reshape(self.bins, self.bins), axis=0
        ) - np.arange(self.bins)

    def _packed(self, texts: pa.Array) -> pa.Array:
        # Salt each bin so that random collisions are independent between bins densified from the same value.
        values = mix64(self.minima(texts) + generate_salts(self.bins)) & np.uint64(
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        longs = (values.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(0, len(longs) + 1, self.bins // len(shifts)), longs
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length, lower-case hexadecimal string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )
