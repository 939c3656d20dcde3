"""Joins between a large, skewed table and a table of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from ratevault.operators.sizes import fits_broadcast
from ratevault.operators.skew import (
    group_hash,
    find_hot_group_hashes,
    row_hash,
    get_salt_count,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a table with one or a few rows per key; ``how`` is an inner or any left join.

    ``lookup`` is broadcast only if its source files are small, so materialize an aggregate of a
    large table first. Otherwise both sides are shuffled and the hot keys are salted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    hot_hashes = find_hot_group_hashes(facts, join_keys)
    if not hot_hashes:
        return facts.join(lookup, join_keys, how)

    salt_count = when(
        group_hash(join_keys).isin(hot_hashes), get_salt_count(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(row_hash(facts), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` at scan time, if ``keys_df`` is small enough to broadcast."""
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def prefilter_history(
    history: DataFrame, time_col: str, time_ranges: DataFrame
) -> DataFrame:
    """Filter a large ``history`` at scan time, before it is shuffled with a small batch.

    ``time_ranges`` has key columns of the history and inclusive ``since`` and ``until`` bounds for
    each key; a null ``until`` is unbounded. All rows in range are kept. The others are dropped only
    if ``time_ranges`` is small enough to broadcast, so callers must not rely on their absence.
    """
    if not fits_broadcast(time_ranges):
        return history
    join_keys = [name for name in time_ranges.columns if name not in ("since", "until")]
    bounds = time_ranges.toDF(*(f"_{name}" for name in time_ranges.columns))
    in_range = col(time_col).between(col("_since"), coalesce("_until", time_col))
    return history.join(
        broadcast(bounds),
        [in_range, *(col(key) == col(f"_{key}") for key in join_keys)],
        "left_semi",
    )
