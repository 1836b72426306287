"""Intermediate tables on shared storage, and joins against tables of a checked size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.lineage import scratch_dir

#: Most rows of a narrow table that a join copies to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def land(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Later steps read the files, so a lost executor costs one task and not the
    steps before, and Spark knows the table's real size when it plans a join.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(narrow: DataFrame) -> DataFrame:
    """A landed table of a few short columns, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows of equal ``key`` are never cut apart.

    Holds one batch and one group; callers bound the size of a group.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        last = column[-1].as_py()
        first = batch.num_rows
        if column[0].as_py() == last:
            first = 0
        else:
            low, high = 0, batch.num_rows - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if column[middle].as_py() >= last else (middle + 1, high)
            first = low
        if rest and (first or rest[-1].column(key)[-1].as_py() != last):
            same = rest[-1].column(key)[-1].as_py() == column[0].as_py()
            if not same:
                yield pa.Table.from_batches(rest)
                rest = []
        if first:
            yield pa.Table.from_batches([*rest, batch.slice(0, first)])
            rest = []
        rest.append(batch.slice(first))
    if rest:
        yield pa.Table.from_batches(rest)


def arrow_map(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``step`` to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from step(batch)

    return df.mapInArrow(run, schema)


def arrow_map_with(df: DataFrame, start: Callable[[], object], step: Callable[[pa.RecordBatch, object], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Like :func:`arrow_map`, with what ``start`` makes at the beginning of each task passed to every step.

    It is freed with the task. Kept in a global, it would stay in memory while the worker serves other stages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = None
        for batch in batches:
            if batch.num_rows:
                made = made or [start()]
                yield from step(batch, made[0])

    return df.mapInArrow(run, schema)


def without_dropped(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rows`` (``doc_id``, ``text_hash``, ``kept``) keeps.

    Rows are told apart by id and text, so another text under the same id is
    not touched. Of repeated rows that are marked kept and ``grouped``, one stays.
    """
    key = ["doc_id", "text_hash"]
    gone = land(rows.where("NOT kept").select(*key).distinct(), "dropped")
    twice = land(rows.where("kept AND grouped").groupBy(*key).count().where("count > 1").select(*key), "repeated")
    marked = docs.withColumn("__hash", F.xxhash64("text"))

    def known(other: DataFrame):
        return marked["doc_id"].eqNullSafe(other["doc_id"]) & (marked["__hash"] == other["text_hash"])

    left = marked.join(sized(gone), known(gone), "left_anti")
    once = left.join(sized(twice), known(twice), "left_anti")
    repeated = left.join(sized(twice), known(twice), "left_semi").dropDuplicates(["doc_id", "__hash"])
    return once.unionByName(repeated).drop("__hash")
