"""Exponential smoothing as running sums, without a sequential pass over a series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from ratevault.operators.ordered import OrderedGroups, cumulative_frame

# Orders of magnitude by which weights decay over a block and its warm-up. The combined range fits a double.
_BLOCK_DECADES = 220
_WARMUP_DECADES = 40


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed``, where ``s[0] = x[0]`` and ``s[i] = alpha * x[i] + (1 - alpha) * s[i - 1]`` in each group.

    With ``d = 1 - alpha`` this unrolls to ``s[i] = d**i * sum(alpha * x[j] / d**j)``, a running
    sum. The powers would overflow in a long series, so the sum restarts in blocks, each prefixed
    with warm-up rows copied from the end of the previous block. Rows before the warm-up have a
    weight below 1e-40, which is negligible at double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size, warmup_size = (
        math.ceil(decades / -math.log10(decay))
        for decades in (_BLOCK_DECADES, _WARMUP_DECADES)
    )

    numbered = OrderedGroups(
        df.withColumn("_one", lit(1)), keys, [time_col]
    ).with_totals("_one")
    index = col("running_total") - 1
    output_block = floor(index / block_size)
    warmup_block = floor((index + warmup_size) / block_size)
    blocks = numbered.withColumn(
        "_block", explode(sequence(output_block, warmup_block))
    )
    blocks = blocks.withColumn(
        "_decayed", F.pow(lit(decay), index - col("_block") * block_size)
    )

    term = (
        when(index == 0, 1.0).otherwise(alpha)
        * col(value_col).cast("double")
        / col("_decayed")
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy("running_total")
    )
    smoothed = blocks.withColumn(
        "smoothed", col("_decayed") * F.sum(term).over(cumulative_window)
    )
    return smoothed.filter(col("_block") == output_block).select(
        *df.columns, "smoothed"
    )
