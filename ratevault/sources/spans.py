"""Time ranges for data skipping, so that incremental jobs avoid scanning the full history."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_micros,
)

from ratevault.functions.utc import MICROS_PER_DAY, to_epoch_micros


class TimeRange(NamedTuple):
    """An inclusive range in epoch microseconds; empty when ``last`` is before ``first``."""

    first: int
    last: int

    @staticmethod
    def measure(start_column: str, end_column: str | None = None) -> dict[str, Column]:
        """Build the min and max aggregates for :meth:`of`, over one column or a start and an end column."""
        return {
            "first": unix_micros(F.min(start_column)),
            "last": unix_micros(F.max(end_column or start_column)),
        }

    @classmethod
    def of(cls, metrics: dict) -> TimeRange:
        """Create a range from the results of the :meth:`measure` aggregates."""
        return (
            cls(0, -1)
            if metrics["first"] is None
            else cls(metrics["first"], metrics["last"])
        )

    @classmethod
    def scan(cls, df: DataFrame, column: str) -> TimeRange:
        """Run a Spark job to compute the time range of a column."""
        metric_exprs = (expr.alias(name) for name, expr in cls.measure(column).items())
        return cls.of(df.agg(*metric_exprs).first().asDict())

    @property
    def is_empty(self) -> bool:
        return self.last < self.first

    def widened(self, before: int = 0, after: int = 0) -> TimeRange:
        """Return this range extended by ``before`` and ``after`` microseconds; an empty range stays empty."""
        return (
            self if self.is_empty else TimeRange(self.first - before, self.last + after)
        )

    def onwards(self) -> TimeRange:
        """Return a range with the same start and no effective upper bound; an empty range stays empty."""
        return (
            self
            if self.is_empty
            else TimeRange(self.first, max(self.last, to_epoch_micros(datetime.max)))
        )

    def overlaps(self, other: TimeRange) -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)

    def holds(self, column: str) -> Column:
        """Build a range predicate with literal bounds, which Spark pushes down to the Parquet scan."""
        return col(column).between(
            timestamp_micros(lit(self.first)), timestamp_micros(lit(self.last))
        )

    def holds_date(self, column: str) -> Column:
        """Like :meth:`holds`, for the UTC dates that the range overlaps."""
        return col(column).between(
            *(date_from_unix_date(lit(bound // MICROS_PER_DAY)) for bound in self)
        )
