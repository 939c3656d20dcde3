"""Broadcast and repartitioning decisions based on input size. None of them triggers a Spark job."""

from __future__ import annotations

import math

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

# Below this much Parquet per core, a table may have fewer row groups than the cluster has cores.
_WELL_SPLIT_BYTES_PER_CORE = 16 * 1024 * 1024


def get_input_sizes(df: DataFrame) -> list[float]:
    """Return the size in bytes of each source table of ``df``, or infinity where it is unknown.

    These are file sizes, not the optimizer's estimates after filters and aggregates.
    """
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return [size if size < unknown_size else math.inf for size in sizes]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the whole input of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        sum(get_input_sizes(df)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(
    df: DataFrame,
    bytes_per_core: int = _WELL_SPLIT_BYTES_PER_CORE,
    *,
    by_files: bool = False,
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; leave a large one unchanged.

    Pages from one site compress by 50x or more, so a file that Spark reads in one task can take
    minutes to parse. With ``by_files``, repartitioning is also skipped if the input files are
    already balanced across the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = sum(get_input_sizes(df)) < cores * bytes_per_core
    return (
        df.repartition(cores)
        if is_small and not (by_files and _has_balanced_files(df, cores))
        else df
    )


def _has_balanced_files(df: DataFrame, cores: int) -> bool:
    """Return whether ``df`` reads one table with at least one file per core, none over twice the per-core share."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    try:
        files = leaves.head().relation().location().allFiles().toIndexedSeq()
    except Py4JError:
        # This relation type has no file index.
        return False
    file_count = files.size()
    max_file_bytes = 2 * sum(get_input_sizes(df)) / cores
    return (
        leaves.size() == 1
        and file_count >= cores
        and all(
            files.apply(index).getLen() <= max_file_bytes for index in range(file_count)
        )
    )
