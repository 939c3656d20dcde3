"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss and has a size that can be checked
before it is broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from ratevault.sources.files import ManagedFolder, SharedPath
from ratevault.sources.spans import TimeRange
from ratevault.sources.tables import write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _local_temp_dir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch table.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    return materialize_with_metrics(rows)[0]


def materialize_and_free(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but clean up this job's shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_time_range(
    rows: DataFrame, start_column: str, end_column: str | None = None
) -> tuple[DataFrame, TimeRange]:
    """Like :func:`materialize`, but also return the time range of one column, or of a start and an end column."""
    materialized, metrics = materialize_with_metrics(
        rows, **TimeRange.measure(start_column, end_column)
    )
    return materialized, TimeRange.of(metrics)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    spark = rows.sparkSession
    scratch_dir = ManagedFolder(
        SharedPath.at(spark, f"{get_checkpoint_dir(spark)}/scratch")
    )
    scope = _scope.get()
    if scope is not None:
        scope.append(scratch_dir)
    metrics = write_parquet(rows, str(scratch_dir), metric_exprs)
    if scope is None:
        scratch_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(str(scratch_dir)), metrics


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that streaming jobs do not leak them."""
    scratch_dirs: list[ManagedFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="ratevault-")
