"""Cleaning jobs: de-duplicated likes, follows and interactions, a like quarantine, and the whole network.

Each job returns its result lazily; :mod:`feedlens.sources.sinks` writes it
to a new location, so the input is never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, ntz
from feedlens.operators.lineage import landed
from feedlens.sources import Network
from feedlens.sources.sinks import write_new


def dedupe_likes(net: Network) -> DataFrame:
    """One like per (user_id, photo_id): the earliest known time and how many rows it had."""
    return (
        net.likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
        .groupBy("user_id", "photo_id")
        .agg(F.min("created_at").alias("created_at"), F.count(F.lit(1)).cast("bigint").alias("like_rows"))
    )


def dedupe_follows(net: Network) -> DataFrame:
    """One edge per ordered (follower_id, followee_id), self-follows kept, earliest known time."""
    return (
        net.follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .groupBy("follower_id", "followee_id")
        .agg(F.min("created_at").alias("created_at"), F.count(F.lit(1)).cast("bigint").alias("edge_rows"))
    )


def dedupe_interactions(net: Network) -> DataFrame:
    """One row per interaction id; among differing copies the earliest, then smallest type, NULL last.

    The choice is a grouped minimum over a struct, which Spark combines map-side,
    so an id delivered very many times still costs one row per partition.
    """
    best = F.min(
        F.struct(
            F.col("created_at"),
            F.col("engagement_type").isNull().alias("type_missing"),
            F.col("engagement_type"),
            F.col("user_id"),
        )
    )
    return net.user_interactions.groupBy("id").agg(best.alias("b")).select(
        "id", F.col("b.user_id").alias("user_id"), F.col("b.created_at").alias("created_at"),
        F.col("b.engagement_type").alias("engagement_type"),
    )


# Reasons a like row is held back, in the order they are tested.
QUARANTINE_REASONS = ["null_user", "null_photo", "null_time", "unknown_user", "unknown_photo", "future", "repeat"]


def quarantine_likes(net: Network, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every like row with the first reason it is held back, or ``valid``.

    Of n identical rows, the one with the smallest row id stays and n - 1 are
    ``repeat``. Rows are numbered once and written, so both readers see the same
    ids. The tables joined to them are written as well: each join then shuffles
    both of its sides, which lets adaptive execution split a viral post or a
    row copied very many times over several tasks.
    """
    likes = landed(net.likes.select("user_id", "photo_id", "created_at").withColumn("row_id", F.monotonically_increasing_id()), "likes")
    users = net.users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    users = landed(users.withColumn("known_user", F.lit(True)), "known-users")
    posts = net.photos.select(F.col("id").alias("photo_id")).where(F.col("photo_id").isNotNull()).distinct()
    posts = landed(posts.withColumn("known_photo", F.lit(True)), "known-posts")
    flagged = (
        likes.join(users, "user_id", "left")
        .join(posts, "photo_id", "left")
    )
    complete = F.col("user_id").isNotNull() & F.col("photo_id").isNotNull() & F.col("created_at").isNotNull()
    keys = ["user_id", "photo_id", "created_at"]
    firsts = likes.where(complete).groupBy(*keys).agg(F.min("row_id").alias("first_id"))
    firsts = landed(firsts, "first-likes")
    marked = flagged.join(firsts, keys, "left")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("photo_id").isNull(), "null_photo")
        .when(F.col("created_at").isNull(), "null_time")
        .when(F.col("known_user").isNull(), "unknown_user")
        .when(F.col("known_photo").isNull(), "unknown_photo")
        .when(F.col("created_at") > ntz(as_of), "future")
        .when(F.col("row_id") != F.col("first_id"), "repeat")
        .otherwise("valid")
    )
    return marked.select("user_id", "photo_id", "created_at", reason.alias("reason"))


def reason_counts(split: DataFrame) -> DataFrame:
    """Rows per reason of a :func:`quarantine_likes` result."""
    return split.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def write_clean_likes(net: Network, clean: str, quarantine: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write valid likes to ``clean`` and all others, with their reason, to ``quarantine``; returns rows per reason.

    Both are new folders.
    """
    split = landed(quarantine_likes(net, as_of), "quarantine")
    write_new(split.where("reason = 'valid'").drop("reason"), clean)
    write_new(split.where("reason <> 'valid'"), quarantine)
    return reason_counts(split)


# The id each table's rows go by, and the table that each of their references points at. Tables come after those they refer to.
REFERENCES: dict[str, dict[str, str | None]] = {
    "users": {"id": None},
    "tags": {"id": None},
    "photos": {"id": None, "user_id": "users"},
    "likes": {"user_id": "users", "photo_id": "photos"},
    "comments": {"id": None, "user_id": "users", "photo_id": "photos"},
    "follows": {"follower_id": "users", "followee_id": "users"},
    "photo_tags": {"photo_id": "photos", "tag_id": "tags"},
    "user_interactions": {"id": None, "user_id": "users"},
}
STATUSES = ["null_key", "dangling", "repeated", "kept"]
#: Copies of one row that a task writes at a time.
REPEATS_AT_ONCE = 100_000


def _referring(rows: DataFrame, references: dict[str, str | None], known: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``status``: ``null_key``, ``dangling``, or NULL if every id is set and every reference is met."""
    met = []
    for column, target in references.items():
        if target:
            found = f"__{column}"
            rows = rows.join(known[target].select(F.col("id").alias(column), F.lit(True).alias(found)), column, "left")
            met.append(F.col(found).isNotNull())
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in references])
    broken = ~reduce(lambda a, b: a & b, met, F.lit(True))
    return rows.withColumn("status", F.when(missing, "null_key").when(broken, "dangling")).drop(*[f"__{c}" for c in references])


def clean_network(net: Network, clean: str, held_back: str) -> DataFrame:
    """Write the usable rows of every table below ``clean`` and all others, with their ``status``, below ``held_back``.

    A row gets the first status that applies: ``null_key`` if its own id or one
    that it refers to is NULL; ``dangling`` if it refers to an account, post or
    tag that isn't there, a post that was held back included; ``repeated`` for
    all but one of several equal rows; else ``kept``. No value is changed, and
    other jobs can read ``clean`` as their source, this one too: it then keeps
    every row. Both folders must be new. Returns the number of rows per table and status.
    """
    known: dict[str, DataFrame] = {}
    counts = []
    for name, references in REFERENCES.items():
        table = net.table(name)
        # Equal rows are counted within each task first, so that one stored very many times is no hot key, and each is looked up and stored once.
        unique = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__rows"))
        marked = landed(_referring(unique, references, known).select(*table.columns, "__rows", "status"), f"marked-{name}")
        usable = F.col("status").isNull()
        kept = f"{clean.rstrip('/')}/{name}"
        write_new(marked.where(usable).select(*table.columns), kept)
        # Rows held back are written as often as they were stored, in runs of bounded length.
        held = marked.withColumn("__rows", F.col("__rows") - usable.cast("bigint")).fillna("repeated", ["status"]).where("__rows > 0")
        runs = held.withColumn("__start", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__rows"), F.lit(REPEATS_AT_ONCE).cast("bigint"))))
        last = F.least(F.col("__rows"), F.col("__start") + (REPEATS_AT_ONCE - 1))
        write_new(runs.withColumn("__n", F.explode(F.sequence("__start", last))).select(*table.columns, "status"), f"{held_back.rstrip('/')}/{name}")
        if "id" in references:
            known[name] = net.spark.read.schema(table.schema).parquet(kept).select("id").distinct()
        tally = held.groupBy("status").agg(F.sum("__rows").alias("n")).unionByName(
            marked.where(usable).agg(F.count(F.lit(1)).alias("n")).select(F.lit("kept").alias("status"), "n")
        )
        counts.append(tally.select(F.lit(name).alias("table_name"), "*"))
    totals = reduce(DataFrame.unionByName, counts).groupBy("table_name")
    each = [F.coalesce(F.sum(F.when(F.col("status") == s, F.col("n"))), F.lit(0)).cast("bigint").alias(s) for s in STATUSES]
    return totals.agg(F.sum("n").cast("bigint").alias("rows_read"), *each)
