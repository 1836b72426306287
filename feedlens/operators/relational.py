"""Relational building blocks that keep global operations distributed.

A plain ``rank().over(Window.orderBy(...))`` moves every row into one task.
The ranks here are computed over the histogram of distinct sort keys instead
and joined back: a rank with gaps is 1 + the number of rows with a strictly
better key, a dense rank is the position of the key among distinct keys. The
histogram is small when keys are counts (counts that sum to T take at most
about sqrt(2T) distinct values); Spark's adaptive execution broadcasts it when
its measured size allows and falls back to a sort-merge join otherwise.

Whenever a result is read twice (once for a histogram, maximum or summary and
once for the rows themselves), the small scored table is first materialised
with a reliable checkpoint, so the raw event tables beneath it are scanned
once, not once per reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.lineage import cut, landed

Key = tuple[str, bool]  # (column, descending)


def _order(keys: Sequence[Key]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys]


def _join_on_keys(df: DataFrame, table: DataFrame, columns: Sequence[str]) -> DataFrame:
    renamed = table.select(
        *[F.col(c).alias(f"__k_{i}") for i, c in enumerate(columns)],
        *[c for c in table.columns if c not in columns],
    )
    cond = None
    for i, c in enumerate(columns):
        part = df[c].eqNullSafe(renamed[f"__k_{i}"])
        cond = part if cond is None else cond & part
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__k_{i}" for i in range(len(columns))])


def rank_by(df: DataFrame, keys: Sequence[Key] | str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1 + rows whose keys sort strictly before, as SQL ``RANK()``.

    ``keys`` is a list of (column, descending) pairs, or one column ranked descending.
    """
    if isinstance(keys, str):
        keys = [(keys, True)]
    columns = [c for c, _ in keys]
    df = cut(df)
    hist = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy(*_order(keys)).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        *columns,
        (F.coalesce(F.sum("__rows").over(before), F.lit(0)) + F.lit(1)).cast("bigint").alias(rank_col),
    )
    return _join_on_keys(df, hist, columns)


def dense_rank_by(df: DataFrame, keys: Sequence[Key] | str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: position of the row's keys among distinct keys, as ``DENSE_RANK()``."""
    if isinstance(keys, str):
        keys = [(keys, True)]
    columns = [c for c, _ in keys]
    df = cut(df)
    distinct = df.select(*columns).distinct()
    distinct = distinct.select(
        *columns,
        F.row_number().over(Window.orderBy(*_order(keys))).cast("bigint").alias(rank_col),
    )
    return _join_on_keys(df, distinct, columns)


def _sorted_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order`` with ``__pos``, each row's 0-based place in that order, and ``__part``."""
    ordered = cut(df.orderBy(*order))
    row_id = F.monotonically_increasing_id()
    tagged = ordered.select(
        "*",
        F.shiftright(row_id, 33).alias("__part"),
        row_id.bitwiseAND(F.lit((1 << 33) - 1)).alias("__index"),
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    # One row per partition of the sorted data: a bounded broadcast.
    placed = tagged.join(F.broadcast(offsets), "__part").withColumn("__pos", F.col("__offset") + F.col("__index"))
    return placed.drop("__index", "__offset")


def position_overall(df: DataFrame, keys: Sequence[Key], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: ``ROW_NUMBER() OVER (ORDER BY keys)`` without moving all rows into one task.

    ``keys`` must order the rows totally. The rows are range-sorted over many
    tasks and numbered by per-partition offsets, as in :func:`position_in_group`.
    """
    placed = _sorted_positions(df, _order(keys))
    return placed.select(*df.columns, (F.col("__pos") + F.lit(1)).cast("bigint").alias(position_col))


def position_in_group(
    df: DataFrame, group: str, keys: Sequence[Key], position_col: str = "position"
) -> DataFrame:
    """Add ``position_col``: ``ROW_NUMBER() OVER (PARTITION BY group ORDER BY keys)``.

    ``keys`` must order the rows of a group totally. A partitioned window puts a
    whole group into one task, so one group holding a third of the rows would
    stall on one core. Here the rows are sorted globally by (group, keys); the
    sort range-partitions on sampled bounds, which splits a large group over
    many tasks. After a checkpoint fixes the partitions, a row's global position
    is its partition's offset (one row per partition, broadcast) plus its index
    inside the partition, and its position in the group is the global position
    minus the group's first one. Row ids are reproducible from the checkpoint,
    so reading it twice (for the offsets and for the rows) yields the same ids.
    The group's first position is joined back by (group, partition), so even
    the largest group meets the join as one key per partition it spans.
    Rows with a NULL group get NULL.
    """
    placed = _sorted_positions(df, [F.col(group).asc_nulls_last(), *_order(keys)])
    # At most one row per (group, partition): groups plus partitions rows in all.
    firsts = placed.where(F.col(group).isNotNull()).groupBy(group, "__part").agg(F.min("__pos").alias("__first"))
    starts = firsts.groupBy(group).agg(F.min("__first").alias("__start"))
    by_part = firsts.join(starts, group).select(group, "__part", "__start")
    out = placed.join(by_part, [group, "__part"], "left")
    position = (F.col("__pos") - F.col("__start") + F.lit(1)).cast("bigint")
    return out.select(*df.columns, position.alias(position_col))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest value; all ties kept, NULLs never match."""
    df = cut(df)
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` with ``column NOT IN (SELECT other_column FROM other)``, SQL NULL rules.

    An empty ``other`` keeps every row. Otherwise a NULL in ``other_column``
    empties the result and a NULL in ``column`` is never kept. Implemented as
    an anti join against the distinct values plus two scalar facts read from
    those same materialised values, so ``other`` is scanned once and neither
    side is broadcast whole.
    """
    seen = cut(other.select(F.col(other_column).alias("__v")).distinct())
    values = seen.where(F.col("__v").isNotNull())
    kept = df.join(values, df[column] == values["__v"], "left_anti")
    other_empty = ~seen.exists()
    other_has_null = seen.where(F.col("__v").isNull()).exists()
    return kept.where(other_empty | (~other_has_null & F.col(column).isNotNull()))


#: Rows that a task groups or sorts at a time, about.
ROWS_AT_ONCE = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Into how many tasks to deal ``rows`` that are grouped or sorted.

    Adaptive execution sizes tasks by compressed bytes. Rows of a few integers
    compress to a few bytes each, so such a task can hold many millions of
    rows, which take gigabytes once they are unpacked and sorted.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_AT_ONCE))


#: Pairs of rows that a task of :func:`join_in_parts` makes, about.
PAIRS_AT_ONCE = 2_000_000


def join_in_parts(left: DataFrame, right: DataFrame, key: str, how: str = "inner", pairs: int | None = None) -> DataFrame:
    """Join on ``key`` (``how``: inner or left) where a few keys make most of the pairs.

    A hash join makes all pairs of a key in one task, and narrow rows that meet
    many others are too few bytes for Spark to split. Here the left rows of such
    a key are dealt into parts, each of which meets all right rows of the key,
    and the number of tasks follows the number of pairs: a task makes about
    ``pairs`` of them, by default ``PAIRS_AT_ONCE``. Both tables are read twice,
    so they should be stored ones.
    """
    pairs = pairs or PAIRS_AT_ONCE
    most = max(1, pairs // 4)
    sizes = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__left"))
    sizes = sizes.join(right.groupBy(key).agg(F.count(F.lit(1)).alias("__right")), key, "left")
    sizes = landed(sizes.select(key, (F.col("__left") * F.coalesce("__right", F.lit(1))).alias("__pairs")), "pairs-per-key")
    tasks = max(left.sparkSession.sparkContext.defaultParallelism, -(-(sizes.agg(F.sum("__pairs")).first()[0] or 0) // pairs))
    # At most a few times as many keys as tasks are this large.
    large = F.broadcast(sizes.where(F.col("__pairs") > most).select(key, F.ceil(F.col("__pairs") / most).alias("__parts")))
    parts = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = left.join(large, key, "left").withColumn("__part", F.pmod(F.xxhash64(*left.columns), parts)).drop("__parts")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("__parts", F.lit(1)) - 1))
    met = right.join(large, key, "left").withColumn("__part", every).drop("__parts")
    on = [key, "__part"]
    return dealt.repartition(tasks, *on).join(met.repartition(tasks, *on), on, how).drop("__part")


def count_rows(df: DataFrame) -> Column:
    """``COUNT(*)`` of ``df`` as a lazily evaluated scalar column."""
    return df.agg(F.count(F.lit(1))).scalar()
