"""Exact medians and ranks for groups of any size.

Spark's ``median`` holds a group's values in one task's memory. These functions instead count each
distinct value and take a cumulative sum of the counts in value order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ratevault.operators.joins import lookup_join
from ratevault.operators.ordered import OrderedGroups
from ratevault.sources.scratch import materialize


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``value_count``, ``lower_median`` and ``median`` of a non-null column per group.

    ``lower_median`` is the value at sorted position ceil(n/2) and keeps its type. ``median`` is a
    double, the mean of the middle two values for an even count.
    """
    cumulative_counts = OrderedGroups(
        materialize(_count_values(df, keys, value_col)), keys, [value_col]
    ).with_totals("copies")
    running_total = col("running_total")
    total = col("group_total")
    median_rows = cumulative_counts.filter(
        (2 * running_total >= total) & (2 * (running_total - col("copies")) <= total)
    )
    return median_rows.groupBy(*keys).agg(
        F.max(total).alias("value_count"),
        F.min(value_col).alias("lower_median"),
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias("median"),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's ascending rank within its group, as SQL ``RANK`` does; keys and values must be non-null."""
    df = materialize(df)
    cumulative_counts = OrderedGroups(
        _count_values(df, keys, value_col), keys, [value_col]
    ).with_totals("copies")
    ranks = cumulative_counts.select(
        *keys,
        value_col,
        (col("running_total") - col("copies") + 1).cast("int").alias(rank_col),
    )
    return lookup_join(df, ranks, [*keys, value_col]).select(*df.columns, rank_col)


def _count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
