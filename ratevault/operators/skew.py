"""Detect data skew by finding *hot* groups: those at least half the size of an average shuffle partition.

Hot groups are detected from a small sample. The sample only affects how work is partitioned.
Results are always computed from all rows and do not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    xxhash64,
)

from ratevault.operators.sizes import get_input_sizes

MAX_SAMPLE_ROWS = 65_536
_MIN_SAMPLE_ROWS = 512
_SAMPLES_PER_TASK = 64
# Spark coalesces small shuffle partitions, so splitting a small table more finely would gain nothing.
_MIN_ROWS_PER_SAMPLE = 64
# Deliberately overestimated, so that sampling selects too many candidate rows rather than too few.
_STORED_BYTES_PER_ROW = 256
# For larger tables, hot join keys are detected from a random subset of files of about this total size.
MAX_SCAN_BYTES = 256 * 1024**3
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values per hot join key."""
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. A collision only causes a small group to be treated as hot."""
    return xxhash64(*keys)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes the rows of a group and is stable across task retries.

    Directly after a scan it uses the row's index in its file, which distinguishes even duplicate
    rows and reads no data columns. Otherwise it hashes all columns.
    """
    metadata = _file_metadata(df)
    return F.hash(*df.columns) if metadata is None else F.hash(metadata["row_index"])


def sample_hot_rows(
    df: DataFrame, keys: Sequence[str], lot: Column, file_sampling_factor: int = 1
) -> DataFrame:
    """Sample rows from the hot groups in proportion to their sizes, up to ``MAX_SAMPLE_ROWS`` in total.

    ``lot`` is the sampling hash and must vary within a group. Spark pushes its filter down as far
    as its columns allow, so downstream joins and aggregates process only the candidate rows.
    A ``file_sampling_factor`` of N means that ``df`` is already filtered to one in N source files.
    """
    input_bytes = sum(get_input_sizes(df))
    row_count = (
        df.count()
        if math.isinf(input_bytes)
        else input_bytes // file_sampling_factor // _STORED_BYTES_PER_ROW
    )
    max_useful_samples = max(row_count // _MIN_ROWS_PER_SAMPLE, _MIN_SAMPLE_ROWS)
    sample_size = min(
        _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession),
        max_useful_samples,
        MAX_SAMPLE_ROWS,
    )
    candidates = df.filter(pmod(lot, lit(max(row_count // sample_size, 1))) == 0)
    sample = candidates.orderBy(rand(0)).limit(sample_size)
    with_counts = sample.withColumn(
        "_draws", count("*").over(Window.partitionBy(*keys))
    )
    return with_counts.filter(col("_draws") >= _SAMPLES_PER_TASK / 2).drop("_draws")


def find_hot_group_hashes(
    df: DataFrame, keys: Sequence[str], searched_bytes: int = MAX_SCAN_BYTES
) -> list[int]:
    """Return the :func:`group_hash` of each hot group; there are at most a few thousand.

    Directly after a scan, files are sampled to limit the data read to roughly ``searched_bytes``.
    """
    metadata = _file_metadata(df)
    file_sampling_factor = (
        1 if metadata is None else max(sum(get_input_sizes(df)) // searched_bytes, 1)
    )
    if file_sampling_factor > 1:
        df = df.filter(
            pmod(xxhash64(metadata["file_path"]), lit(file_sampling_factor)) == 0
        )
    sample = sample_hot_rows(
        df.select(*keys),
        keys,
        xxhash64(monotonically_increasing_id()),
        file_sampling_factor,
    )
    return sample.agg(collect_set(group_hash(keys))).first()[0]


def _file_metadata(df: DataFrame) -> Column | None:
    """Return the file ``_metadata`` column if ``df`` comes directly from a single scan, otherwise None."""
    if len(get_input_sizes(df)) == 1:
        with suppress(AnalysisException):
            return df.metadataColumn("_metadata")
    return None
