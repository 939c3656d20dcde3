"""Skew-tolerant window functions over groups of any size.

A plain window sends a whole group to one task, and a single series can hold a third of the
history. Here a hot group is range-partitioned into *slices* at sampled boundary rows, and the window
runs over each slice. Every other group is a single slice. All rows are shuffled once.

- For lag and lead, slices overlap: a boundary row ends one slice and starts the next.
- For cumulative values, the preceding slices are aggregated and prepended to each slice as one
  carry-over row. This requires a second pass over the hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    first,
    from_json,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from ratevault.operators.joins import union_all
from ratevault.operators.skew import sample_hot_rows, group_hash

SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_ON_BOUNDARY_COLUMN = "_on_cut"
_IS_OWN_COLUMN = "_is_own"

# Boundaries must round-trip through JSON exactly: timestamps as microseconds, NTZ timestamps in this format.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


class OrderedGroups:
    """A DataFrame grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    The constructor runs one small job to choose slice boundaries, so ``df`` must be deterministic.
    That job and the carry-over aggregation filter on the first key: choose one that comes
    directly from the large table rather than from a join.

    Attributes:
        rows: all rows with their ``SLICE_COLUMN``, which is null outside hot groups.
        hot_rows: only the rows of hot groups, or None if no group is hot.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self._columns = df.columns
        self._placed, is_hot = _slice(df, self.keys, self.order)
        self.rows = self._placed.drop(_ON_BOUNDARY_COLUMN)
        self.hot_rows = None if is_hot is None else self.rows.filter(is_hot)
        self._over_slices = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        self._over_groups = Window.partitionBy(*keys).orderBy(*order)
        slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
            _IS_OWN_COLUMN, *order
        )
        self._running = self._over_groups if is_hot is None else slice_window

    def with_previous(self, **column_map: str) -> DataFrame:
        """Add lag columns, as in ``previous_rate="rate"``; null for a group's first row."""
        return self._with_neighbour(lag, column_map, cut_ends_slice=True)

    def with_next(self, **column_map: str) -> DataFrame:
        """Add lead columns, as in ``next_rate="rate"``; null for a group's last row."""
        return self._with_neighbour(lead, column_map, cut_ends_slice=False)

    def fill_forward(self, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the last non-null value in the group."""
        last_value = max_by(column, when(col(column).isNotNull(), struct(*self.order)))
        carry_aggs = {
            column: last(last_value, ignorenulls=True).over(
                cumulative_frame(self._over_slices, -1)
            )
        }
        return self._with_running(
            {
                column: last(column, ignorenulls=True).over(
                    cumulative_frame(self._running)
                )
            },
            carry_aggs,
        )

    def with_totals(self, column: str) -> DataFrame:
        """Add the inclusive ``running_total`` and the ``group_total`` of an integer column."""
        total = F.sum(column)
        carry_aggs = {
            column: F.sum(total).over(cumulative_frame(self._over_slices, -1)),
            "_all_slices": F.sum(total).over(
                cumulative_frame(self._over_slices, Window.unboundedFollowing)
            ),
        }
        group_total = total.over(
            cumulative_frame(self._running, Window.unboundedFollowing)
        )
        if self.hot_rows is not None:
            group_total = coalesce(
                first("_all_slices").over(cumulative_frame(self._running)), group_total
            )
        window_exprs = {
            "running_total": total.over(cumulative_frame(self._running)),
            "group_total": group_total,
        }
        return self._with_running(window_exprs, carry_aggs)

    def _with_neighbour(
        self,
        offset_fn: Callable[[str], Column],
        column_map: Mapping[str, str],
        cut_ends_slice: bool,
    ) -> DataFrame:
        """Apply lag or lead, copying boundary rows into both slices and keeping the copy that sees the adjacent row."""

        def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: offset_fn(column).over(window)
                for name, column in column_map.items()
            }

        if self.hot_rows is None:
            return self.rows.withColumns(
                build_offset_columns(self._over_groups)
            ).select(*self._columns, *column_map)
        slice_offset = explode(
            when(col(_ON_BOUNDARY_COLUMN), lit([0, 1])).otherwise(lit([0]))
        )
        is_output_row = ~col(_ON_BOUNDARY_COLUMN) | (
            col("_back") == int(cut_ends_slice)
        )
        return (
            self._placed.withColumn("_back", slice_offset)
            .withColumns(
                {
                    SLICE_COLUMN: col(SLICE_COLUMN) - col("_back"),
                    _IS_OWN_COLUMN: is_output_row,
                }
            )
            .withColumns(
                build_offset_columns(
                    Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
                )
            )
            .filter(col(_IS_OWN_COLUMN))
            .select(*self._columns, *column_map)
        )

    def _with_running(
        self, window_exprs: Mapping[str, Column], carry_aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Evaluate ``window_exprs`` with a carry-over row of ``carry_aggs`` prepended to each slice."""
        columns = dict.fromkeys([*self._columns, *window_exprs])
        if self.hot_rows is None:
            return self.rows.withColumns(window_exprs).select(*columns)
        carry_rows = self.hot_rows.groupBy(SLICE_COLUMN, *self.keys).agg(
            lit(False).alias(_IS_OWN_COLUMN),
            *(expr.alias(name) for name, expr in carry_aggs.items()),
        )
        combined = union_all(
            [self.rows.withColumn(_IS_OWN_COLUMN, lit(True)), carry_rows]
        )
        return (
            combined.withColumns(window_exprs)
            .filter(col(_IS_OWN_COLUMN))
            .select(*columns)
        )


def cumulative_frame(
    window: WindowSpec, end_offset: int = Window.currentRow
) -> WindowSpec:
    """Return a row frame from the start of the partition through ``end_offset``, relative to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _slice(
    df: DataFrame, keys: list[str], order: list[str]
) -> tuple[DataFrame, Column | None]:
    """Return ``df`` with ``SLICE_COLUMN`` and ``_ON_BOUNDARY_COLUMN``, and the hot-group predicate, if any.

    Hot groups are split at sampled rows. The boundaries become literals, so task retries assign the same slices.
    """
    first_key_hash = group_hash(keys[:1])
    dtypes = dict(df.dtypes)
    # Hashes skip nulls, so include null flags to keep groups from sharing each other's boundaries.
    group_id = xxhash64(*keys, *map(isnull, keys))
    lossless_order = (
        unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in order
    )
    position = struct(group_id.alias("_group"), *lossless_order)
    boundaries = transform(
        sort_array(collect_set(position)),
        lambda boundary: to_json(boundary, _LOSSLESS_JSON_OPTIONS),
    )
    sample = sample_hot_rows(
        df.select(*keys, *order), keys, lot=xxhash64(keys[0], *order)
    )
    hot_first_keys, hot_groups, json_boundaries = sample.agg(
        collect_set(first_key_hash), collect_set(group_id), boundaries
    ).first()
    if not hot_groups:
        return df.withColumn(SLICE_COLUMN, lit(None).cast("int")), None

    is_hot = first_key_hash.isin(hot_first_keys) & group_id.isin(hot_groups)
    with_position = df.withColumn(_POSITION_COLUMN, when(is_hot, position))
    return (
        _add_slice_index(with_position, json_boundaries).drop(_POSITION_COLUMN),
        is_hot,
    )


def _add_slice_index(df: DataFrame, json_boundaries: list[str]) -> DataFrame:
    """Add ``SLICE_COLUMN``: the number of distinct, sorted boundaries at or before the row's position.

    Uses a binary search with one projection per step, since a lambda would fall back from codegen.
    """
    position = col(_POSITION_COLUMN)
    boundary_type = df.schema[_POSITION_COLUMN].dataType
    df = df.withColumn(SLICE_COLUMN, when(position.isNotNull(), 0))
    for power in reversed(range(len(json_boundaries).bit_length())):
        step = 2**power
        midpoint = get(
            _array_literal(json_boundaries[step - 1 :: 2 * step], boundary_type),
            shiftright(SLICE_COLUMN, power + 1),
        )
        df = df.withColumn(
            SLICE_COLUMN,
            col(SLICE_COLUMN) + when(midpoint <= position, step).otherwise(0),
        )
    lower_bound = get(
        _array_literal(json_boundaries, boundary_type), col(SLICE_COLUMN) - 1
    )
    return df.withColumn(
        _ON_BOUNDARY_COLUMN, (lower_bound == position).eqNullSafe(True)
    )


def _array_literal(json_elements: list[str], element_type: DataType) -> Column:
    """Build an array that Spark constant-folds into one literal; ``array`` would need an expression per field."""
    return from_json(
        lit(f"[{','.join(json_elements)}]"),
        ArrayType(element_type),
        _LOSSLESS_JSON_OPTIONS,
    )
