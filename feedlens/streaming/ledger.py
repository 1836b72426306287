"""Exactly-once landing of per-batch results from ``foreachBatch``.

Spark's checkpoint records which micro-batches are done, but a batch that was
being written when the query stopped is run again on restart. Each attempt
therefore writes to a folder of its own, ``batch=<id>/attempt=<uuid>``, and
readers take exactly one committed attempt (one holding ``_SUCCESS``) per
batch. A batch is never lost and never counted twice, and no earlier file is
ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Batches, or merged folders of one width, that are combined into one folder.
MERGE_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The path of the first committed attempt (by name) of batch ``batch_id``, if any."""
    folder = f"{root}/batch={batch_id}"
    for attempt in sorted(_children(spark, folder)):
        path = f"{folder}/{attempt}"
        if attempt.startswith("attempt=") and _committed(spark, path):
            return path
    return None


def committed_parts(spark: SparkSession, root: str, low: int = 0, high: int | None = None) -> list[str]:
    """Folders that together hold each committed batch from ``low`` to ``high`` once, merged ones first."""
    spans, batches = [], []
    for name in _children(spark, root):
        kind, _, rest = name.partition("=")
        if kind == "merged":
            first, last, _ = rest.split("-")
            spans.append((int(first), int(last), name))
        elif kind == "batch":
            batches.append(int(rest))
    chosen: list[tuple[int, int, str]] = []

    def wanted(first: int, last: int) -> bool:
        inside = first >= low and (high is None or last <= high)
        return inside and not any(a <= first <= b for a, b, _ in chosen)

    # Merged spans are nested or apart, so the widest ones come first and cover the others.
    for first, last, name in sorted(spans, key=lambda span: span[0] - span[1]):
        if wanted(first, last) and _committed(spark, f"{root}/{name}"):
            chosen.append((first, last, f"{root}/{name}"))
    single = [committed_attempt(spark, root, b) for b in sorted(batches) if wanted(b, b)]
    return [path for _, _, path in chosen] + [path for path in single if path]


def merge_batches(
    spark: SparkSession, root: str, batch_id: int, schema: T.StructType, combine: Callable[[DataFrame], DataFrame], every: int = MERGE_EVERY
) -> None:
    """After every ``every``-th batch, combine the last ``every`` into one folder, and likewise merged folders.

    Readers open at most ``every`` folders of each width, and a row is
    rewritten once per width. The batches' own folders stay.
    """
    width = every
    while (batch_id + 1) % width == 0:
        low = batch_id + 1 - width
        parts = committed_parts(spark, root, low, batch_id)
        if len(parts) > 1:
            combined = combine(spark.read.schema(schema).parquet(*parts))
            combined.write.parquet(f"{root}/merged={low}-{batch_id}-{uuid.uuid4().hex}")
        width *= every


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Land ``df`` as batch ``batch_id`` unless a committed attempt exists; True if written."""
    if committed_attempt(df.sparkSession, root, batch_id) is not None:
        return False
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_committed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches under ``root`` as one DataFrame, each batch once."""
    paths = committed_parts(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
