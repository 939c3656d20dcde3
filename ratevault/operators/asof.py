"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ratevault.operators.joins import union_all
from ratevault.operators.ordered import OrderedGroups
from ratevault.operators.skew import row_hash


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest ``right`` row with the same ``keys`` at or before its timestamp.

    ``right`` must have one row per join key and non-null timestamp, and share no other column name with ``left``.
    Left rows with no match or a null timestamp are kept, with nulls. Both sides are unioned and sorted, then
    the right values are forward-filled, so this costs a sort rather than a range join.
    """
    value_columns = [name for name in right.columns if name not in keys]
    # The _turn tiebreaker is null for right rows, so they sort first. It also lets a hot timestamp span slices.
    left_events = left.withColumns({"_at": col(left_time), "_turn": row_hash(left)})
    right_events = right.select(
        *keys, col(right_time).alias("_at"), struct(*value_columns).alias("_match")
    )
    timeline = OrderedGroups(
        union_all([left_events, right_events]), keys, ["_at", "_turn"]
    ).fill_forward("_match")
    return timeline.filter(col("_turn").isNotNull()).select(*left.columns, "_match.*")
