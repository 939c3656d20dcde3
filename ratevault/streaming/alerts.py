"""Alerts on cash rate jumps between consecutive points in event time, regardless of arrival order.

Each point is stored together with its predecessor as a *step*. A late-arriving point gets its
predecessor from the next step or, if there is none, from the table of latest points per series.
History older than the batch is never read, no matter how long a series was inactive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ratevault.analytics.series import SERIES, filter_positive_quotes
from ratevault.functions.numbers import decimal_literal
from ratevault.model import CASH_STAGE, STAGE_RATE_DECIMAL
from ratevault.operators.joins import prefilter_history, union_all
from ratevault.operators.ordered import OrderedGroups
from ratevault.sources.scratch import materialize, materialize_with_time_range
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft, Snapshot
from ratevault.sources.tables import Table
from ratevault.sources.upserts import UpsertTable
from ratevault.streaming.boards import upsert_latest
from ratevault.streaming.job import Batch, StreamJob
from ratevault.vault.feeds import CASH_FEED

_POINT_KEY = (*SERIES, "rate_timestamp")
_POINT_COLUMNS = {
    **dict.fromkeys(SERIES, "string"),
    "rate_timestamp": "timestamp",
    "rate": STAGE_RATE_DECIMAL,
}
_STEP_COLUMNS = {
    **_POINT_COLUMNS,
    "previous_timestamp": "timestamp",
    "previous_rate": STAGE_RATE_DECIMAL,
}

JUMP_ALERTS = UpsertTable(
    Table("jump_alerts", _STEP_COLUMNS, key=_POINT_KEY, time="rate_timestamp")
)
_STEPS = UpsertTable(
    Table(
        "jump_steps",
        {**_STEP_COLUMNS, "was_alert": "boolean"},
        key=_POINT_KEY,
        time="rate_timestamp",
    )
)
_LATEST_POINTS = UpsertTable(Table("jump_newest_points", _POINT_COLUMNS, key=SERIES))


def build_jump_alerts_job(threshold: float = 0.05) -> StreamJob:
    """Build a job that upserts points into ``JUMP_ALERTS`` when their relative rate change exceeds ``threshold``.

    Late-arriving rows update the alerts they affect and retract those that no longer exceed the threshold.
    """

    def exceeds_threshold(rate_column: str, previous_rate_column: str) -> Column:
        abs_change = F.abs(col(rate_column) - col(previous_rate_column))
        return (
            abs_change > col(previous_rate_column) * decimal_literal(threshold)
        ).eqNullSafe(True)

    def process_batch(draft: Draft, batch: Batch) -> None:
        incoming = filter_positive_quotes(CASH_FEED.rates(batch[CASH_STAGE]))
        latest_point = F.max(struct("rate_timestamp", "rate")).alias("newest")
        affected_series = incoming.groupBy(*SERIES).agg(
            F.min("rate_timestamp").alias("since"), latest_point
        )
        affected_series, time_range = materialize_with_time_range(
            affected_series, "since"
        )
        timeline = materialize(
            _build_timeline(incoming, affected_series, time_range, draft.before)
        )
        steps = _filter_changed_steps(timeline).withColumn(
            "was_alert", exceeds_threshold("stored.rate", "stored.previous_rate")
        )
        draft.write(_STEPS.changes(draft, steps))

        is_alert = exceeds_threshold("rate", "previous_rate")
        alerts = (
            draft.read(_STEPS.log)
            .filter(is_alert | col("was_alert"))
            .withColumn("withdrawn", ~is_alert)
        )
        draft.write(JUMP_ALERTS.changes(draft, alerts))
        upsert_latest(
            draft, _LATEST_POINTS, affected_series.select(*SERIES, "newest.*")
        )

    return StreamJob("jump_alerts", (CASH_STAGE,), process_batch)


def _step_values() -> Column:
    return struct("rate", "previous_timestamp", "previous_rate")


def _build_timeline(
    incoming: DataFrame,
    affected_series: DataFrame,
    time_range: TimeRange,
    snapshot: Snapshot,
) -> DataFrame:
    """Combine incoming points and subsequent ``stored`` steps, both flagged ``may_change``, with their predecessors.

    ``affected_series`` has one row per series in the batch, with its earliest incoming timestamp in ``since``.
    """
    steps = _STEPS.current(
        snapshot, time_range.onwards(), towards=affected_series.select(*SERIES)
    )
    steps = prefilter_history(
        steps,
        "rate_timestamp",
        affected_series.select(*SERIES, "since", lit(None).alias("until")),
    )
    latest_points = _LATEST_POINTS.current(
        snapshot, towards=affected_series.select(*SERIES)
    )

    candidate_points = union_all(
        [incoming, steps.select(*_POINT_COLUMNS, _step_values().alias("stored"))]
    )
    predecessors = (
        steps.dropna()
        .select(*SERIES, "previous_timestamp", "previous_rate")
        .toDF(*_POINT_COLUMNS)
    )
    point_dfs = [
        candidate_points.withColumn("may_change", lit(True)),
        predecessors,
        latest_points,
    ]
    agg_exprs = (F.max(name).alias(name) for name in ("rate", "may_change", "stored"))
    return union_all(point_dfs).groupBy("rate_timestamp", *SERIES).agg(*agg_exprs)


def _filter_changed_steps(timeline: DataFrame) -> DataFrame:
    """Return the steps that are new or whose rate or predecessor differs from the ``stored`` values."""
    ordered_series = OrderedGroups(timeline, SERIES, ["rate_timestamp"])
    steps = ordered_series.with_previous(
        previous_timestamp="rate_timestamp", previous_rate="rate"
    )
    return steps.filter(col("may_change") & ~_step_values().eqNullSafe(col("stored")))
