"""Find runs of consecutive equal values (gaps and islands), for runs and groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lead, lit

from ratevault.operators.ordered import SLICE_COLUMN, OrderedGroups, cumulative_frame


def find_equal_value_runs(groups: OrderedGroups, value_col: str) -> DataFrame:
    """Return one row per run of equal, non-null values in groups ordered by a single unique time column.

    ``first`` and ``last`` are the times of a run's first and last rows, ``length`` is its row count,
    and ``until`` is the start of the next run, if there is one.

    Runs are computed per slice. Only the first and last run of a slice can cross a slice boundary,
    so only those are merged across the group.
    """
    (time_col,) = groups.order
    slice_keys = [*groups.keys, SLICE_COLUMN]

    def find_runs_per_slice(df: DataFrame) -> DataFrame:
        single_row_runs = df.withColumns(
            {
                "first": col(time_col),
                "last": col(time_col),
                "length": lit(1),
                "until": lit(None),
            }
        )
        return _merge_adjacent_runs(single_row_runs, slice_keys, value_col)

    runs = find_runs_per_slice(groups.rows)
    if groups.hot_rows is not None:
        boundary_runs = find_runs_per_slice(groups.hot_rows).filter("at_edge")
        complete_runs = runs.filter(col(SLICE_COLUMN).isNull() | ~col("at_edge")).drop(
            SLICE_COLUMN
        )
        runs = complete_runs.unionByName(
            _merge_adjacent_runs(boundary_runs, groups.keys, value_col)
        )
    return runs.drop(SLICE_COLUMN, "at_edge")


def _merge_adjacent_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each open partial run (null ``until``) with the next one if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("last")
    run_ends = partial_runs.withColumns(
        {
            "start": first("first").over(cumulative_frame(window)),
            "rows_so_far": F.sum("length").over(cumulative_frame(window)),
            "next_first": lead("first").over(window),
            "next_value": lead(value_col).over(window),
        }
    ).filter(col("until").isNotNull() | ~col(value_col).eqNullSafe(col("next_value")))
    runs = run_ends.withColumns(
        {
            "first": coalesce(lag("next_first").over(window), "start"),
            "length": col("rows_so_far") - lag("rows_so_far", default=0).over(window),
            "until": coalesce("until", "next_first"),
        }
    )
    at_boundary = (col("first") == col("start")) | col("until").isNull()
    return runs.select(
        *keys,
        value_col,
        "first",
        "last",
        "length",
        "until",
        at_boundary.alias("at_edge"),
    )
