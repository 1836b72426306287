"""Frequent items with a bounded error from one pass over the rows, without a shuffle of every key.

Each task folds its rows into a Misra-Gries summary of at most ``k`` counters
(Misra and Gries, 1982): batch counts are added to the summary, and whenever
more than ``k`` keys remain, the (k+1)-th largest count is subtracted from all
and the keys that drop to zero are forgotten. Summaries are mergeable
(Agarwal et al., 2012): summing the task summaries per key undercounts every
key by at most n / (k + 1), where n is the number of rows summarised. So the
shuffle carries at most ``k`` rows per task, whatever the number of distinct
keys, and a hot key is one counter in each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.lineage import cut


def _summarise(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    counts = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        values = batch[column]
        rows += len(values)
        counts = counts.add(values.value_counts(), fill_value=0)
        if len(counts) > k:
            cut_at = counts.nlargest(k + 1).iloc[-1]
            counts = counts[counts > cut_at] - cut_at
    keys = pd.array(counts.index, dtype="Int64")
    out = pd.DataFrame({"key": keys, "count": counts.to_numpy(dtype="int64")})
    # The row count of the task travels as one row with a NULL key.
    total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [rows]})
    yield pd.concat([out, total], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, error: float) -> tuple[DataFrame, object]:
    """Estimated counts of the frequent non-NULL values of the integer ``column``, and the row total.

    Returns (``key``, ``count``) for every value the merged summary keeps, with
    c - error * n <= count <= c for a value seen c times among n non-NULL rows,
    and the scalar column holding n. A value with c > error * n is always kept.
    """
    k = math.ceil(1.0 / error) - 1
    summaries = cut(
        # NULLs are dropped before the Python step so the column arrives as exact 64-bit integers.
        df.where(F.col(column).isNotNull()).select(column).mapInPandas(
            lambda batches: _summarise(batches, column, k), "key bigint, count bigint"
        )
    )
    total = summaries.where(F.col("key").isNull()).agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    merged = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("count"))
    return merged, total
