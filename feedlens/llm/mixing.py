"""Mixing sources to target weights.

Every source gets a target in words. Its documents are put in a random order,
repeated as often as the target needs, and cut into blocks. A tree splits the
exact block counts of all sources among the output shards: at each node the
left half draws its share from a multivariate hypergeometric distribution, so
every shard is a random sample of the mix and the counts still add up. Blocks
are then drawn in a permuted order without overlap, and each shard is shuffled
by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd, isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import land, sized, without_dropped

#: No document is taken more often than this.
MOST_COPIES = 3
#: Words of an output shard, and blocks that it is drawn from.
SHARD_WORDS, SHARD_BLOCKS = 1 << 24, 1 << 10
#: Tasks that a shard's rows are dealt over.
SHARD_FILES = 16
#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; none gets over ``MOST_COPIES`` times its size, the others share the rest."""
    got = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > MOST_COPIES * sizes[i]]
        for i in full or open_:
            got[i] = float(MOST_COPIES * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(got[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return got


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    stack = [(0, shards, np.array(quotas, dtype=np.int64))]
    while stack:
        low, high, here = stack.pop()
        if high - low == 1:
            out[low] = here
            continue
        middle = (low + high) // 2
        take = int(here.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(here, take, method="marginals")
        stack += [(low, middle, left), (middle, high, here - left)]
    return out


def _source_table(docs: DataFrame, totals: list, weights: Sequence[float], shard_words: int, seed: int) -> DataFrame:
    """One row per source: size, target, blocks, and for each shard where its blocks end in the permuted order."""
    totals = sorted(totals, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["words"] for r in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    block_words = max(1, shard_words // SHARD_BLOCKS)
    blocks = [max(1, -(-int(t) // block_words)) for t in goal]
    shards = max(1, -(-int(sum(goal)) // shard_words))
    ends = np.cumsum(split_quotas(blocks, shards, seed), axis=0)
    # A step without a common factor visits every block once.
    steps = [next(a for a in range(max(1, int(n * 0.618)), 2 * n + 2) if gcd(a, n) == 1) for n in blocks]
    rows = [
        (i, r["source"], size, target, block_words, n, step, part.tolist())
        for i, (r, size, target, n, step, part) in enumerate(zip(totals, sizes, goal, blocks, steps, ends.T))
    ]
    fields = "source_no int, source string, source_size bigint, target double, block_words bigint, blocks bigint, step bigint, ends array<bigint>"
    return docs.sparkSession.createDataFrame(rows, fields)


def _started(rows: DataFrame) -> DataFrame:
    """Add ``start``: words before each document in its source's random order.

    Buckets of that order are summed first, so that no task holds a source whole.
    """
    buckets = isqrt(rows.count()) + 1
    rows = rows.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    until = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    sums = land(sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(until), F.lit(0)).alias("before")), "buckets")
    inside = Window.partitionBy("source_no", "bucket").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return rows.join(sized(sums), ["source_no", "bucket"]).withColumn("start", F.col("before") + F.col("inside")).drop("bucket", "before", "inside")


def _nearer(rows: DataFrame) -> DataFrame:
    """Take one document of each source once more or less where that brings the source nearer to its target."""
    gaps = rows.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    change = F.signum("gap").cast("int")
    after = F.abs(F.col("gap") - change * F.col("size"))
    useful = (F.col("copies") + change).between(0, MOST_COPIES) & (after < F.abs("gap"))
    one = rows.join(sized(land(gaps, "gaps")), "source_no").where(useful).groupBy("source_no")
    one = one.agg(F.min_by(F.struct("row", change.alias("change")), F.struct(after, F.col("key"), F.col("row"))).alias("one"))
    one = land(one.select("source_no", "one.*"), "changes")
    return rows.join(sized(one), ["source_no", "row"], "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """Decide how often and where the mix takes each of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in code-point order, null last, get ``weights`` in turn; together
    they share as many words as the documents have. No source gets over three
    times its size; what it cannot take goes to the others by weight. Returns
    one row per input row:

    - ``doc_id``, and ``text_hash``, which tells rows with a repeated doc_id apart;
    - ``size`` of the text in words, ``source_size`` and ``target`` of its source;
    - ``taken``: words that the mix takes from the document, repeats counted;
    - ``draws``: (``shard``, ``draw``) for each time it is taken; a shard is read in the order of ``draw``.

    Null, empty and blank texts have size 0. Only one row per source reaches
    the driver. The same input gives the same mix. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        F.col("source").cast("string"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = land(rows, "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("words")).collect()
    table = _source_table(docs, totals, weights, shard_words, seed)
    rows = _started(land(rows.join(F.broadcast(table.select("source_no", F.col("source").alias("name"), "source_size", "target")), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source"), "rows"))
    copies = F.ceil((F.col("target") - F.col("start") - F.col("size") / 2) / F.greatest("source_size", F.lit(1)))
    rows = land(rows.withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), copies)).cast("int")), "copies")
    rows = land(_nearer(land(_nearer(rows), "nearer")), "nearest")

    def draw(copy):
        block = F.least(F.floor((F.col("start") + copy * F.col("source_size")) / F.col("block_words")), F.col("blocks") - 1)
        turn = F.pmod(block * F.col("step"), F.col("blocks"))
        shard = F.size(F.filter("ends", lambda end: end <= turn))
        return F.struct(shard.alias("shard"), F.xxhash64("key", "start", copy).alias("draw"))

    draws = F.transform(F.slice(F.array(*[F.lit(i) for i in range(MOST_COPIES)]), F.lit(1), F.col("copies")), draw)
    return rows.join(F.broadcast(table.select("source_no", "block_words", "blocks", "step", "ends")), "source_no").select(
        "doc_id", "text_hash", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), draws.alias("draws")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shard_words: int = SHARD_WORDS) -> DataFrame:
    """The rows of ``docs`` that :func:`mix` takes, each as often as it is taken, in shuffled order.

    A shard's rows are dealt by chance over up to ``SHARD_FILES`` tasks, so a
    few large shards still keep many tasks busy; each task's rows are sorted by
    shard and then by draw. Nulls and repeated rows are treated as by
    :func:`mix`. All columns of ``docs`` stay, whatever their names.
    """
    plan = land(mix(docs, weights, shard_words), "mix")
    once = without_dropped(docs, plan.select("doc_id", "text_hash", F.lit(True).alias("kept"), F.lit(True).alias("grouped")))
    taken = plan.select("doc_id", "text_hash", F.explode("draws").alias("d"))
    taken = land(taken.select("doc_id", "text_hash", F.col("d.shard").alias("__shard"), F.col("d.draw").alias("__draw")), "draws")
    once = once.withColumn("__hash", F.xxhash64("text"))
    known = once["doc_id"].eqNullSafe(taken["doc_id"]) & (once["__hash"] == taken["text_hash"])
    out = once.join(sized(taken), known).repartition("__shard", F.pmod("__draw", F.lit(SHARD_FILES))).sortWithinPartitions("__shard", "__draw")
    return out.select(*[once[c] for c in docs.columns])
