"""Run the package's numpy code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ratevault.sources.files import ManagedFolder, SharedPath
from ratevault.sources.scratch import get_checkpoint_dir

MEGABYTE = 1024 * 1024
# Fixed per-row cost added when sizing slices, since every row produces output regardless of its length.
_ROW_OVERHEAD = 256
# Each batch is copied several times across the JVM and Python. Spark's default is ten times this size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * MEGABYTE
_PACKAGE_ARCHIVE = "ratevault-modules.zip"
_upload_lock = threading.Lock()

ArrowTransform = Callable[[pa.Array], pa.Array]
ColumnFunction = Callable[[Column | str], Column]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    with _upload_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_package_archive(spark, package_dir))


def _write_package_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = ManagedFolder(SharedPath.at(spark, f"{get_checkpoint_dir(spark)}/modules"))
    (folder / _PACKAGE_ARCHIVE).write_bytes(buffer.getvalue())
    folder.remove_at_exit()
    return str(folder / _PACKAGE_ARCHIVE)


def make_sliced_udf(
    spark: SparkSession, return_type: str, step: ArrowTransform, size: int = MEGABYTE
) -> ColumnFunction:
    """Create an Arrow UDF that applies ``step`` to a text or array column slice by slice (see :func:`iter_slices`)."""
    prepare_workers(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return _apply_in_slices(step, batch, size)

    return arrow_udf(apply, return_type)


def make_sliced_udf_with_setup(
    spark: SparkSession,
    return_type: str,
    setup: Callable[[], ArrowTransform],
    size: int,
) -> ColumnFunction:
    """Like :func:`make_sliced_udf`, but call ``setup`` once per non-empty task to build a step with a model or cache."""
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = None
        for batch in batches:
            step = step or setup()
            yield _apply_in_slices(step, batch, size)

    return arrow_udf(apply, return_type)


def _apply_in_slices(step: ArrowTransform, batch: pa.Array, size: int) -> pa.Array:
    """Apply ``step`` in slices, then release unused Arrow memory, which reused workers would retain across tasks."""
    result = in_slices(step, batch, size)
    pa.default_memory_pool().release_unused()
    return result


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS, since their allocators retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def in_slices(step: ArrowTransform, values: pa.Array, size: int) -> pa.Array:
    return pa.concat_arrays(
        [step(values[row_slice]) for row_slice in iter_slices(values, size)]
    )


def iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole rows, each with roughly ``size`` bytes of text or ``size`` array elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD)
        // size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))
