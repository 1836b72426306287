"""Even placement of documents on shards through a lookup table.

Every shard has its own permutation of the slots of a prime-sized table. The
shards take turns; each claims the first slot of its permutation that is still
free (Eisenbud et al., 2016). Shards so own equal parts of the table to within
one slot per turn, and adding or removing a shard moves few other slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well above a hundred times the number of shards, for shares within one percent.
SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The owner of each slot, as a position in ``shards``; ``slots`` is prime and names are distinct."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, isqrt(slots) + 1)):
        raise ValueError("the number of slots must be prime, or a shard's order of preference would miss some")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, left = [-1] * slots, slots
    while True:
        for shard, step in enumerate(skip):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step) % slots
            owner[place[shard]] = shard
            left -= 1
            if not left:
                return owner


def lookup_table(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (``slot``, ``shard``), made from one constant by Spark itself."""
    packed = F.lit(bytearray(b"".join(i.to_bytes(4, "big") for i in fill_table(shards, slots))))
    names = F.array(*[F.lit(name) for name in shards])
    owner = F.conv(F.hex(F.substring(packed, F.col("id").cast("int") * 4 + 1, F.lit(4))), 16, 10).cast("int")
    return docs.sparkSession.range(0, slots, 1, 1).select(F.col("id").alias("slot"), F.get(names, owner).alias("shard"))


def place(docs: DataFrame, shards: Sequence[str], key: Column | None = None, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``docs``, replacing columns of those names.

    ``key`` decides the slot; by default doc_id and text together, so that rows
    without a doc_id spread as well. Equal keys share a shard. The table has
    ``slots`` rows whatever the input, so every task holds a copy.
    """
    key = F.xxhash64("doc_id", "text") if key is None else F.xxhash64(key)
    kept = docs.drop("slot", "shard")
    return kept.withColumn("slot", F.pmod(key, F.lit(slots))).join(F.broadcast(lookup_table(docs, shards, slots)), "slot", "left")
