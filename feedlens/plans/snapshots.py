"""Incrementally maintained tables: a daily engagement snapshot and a per-post engagement table.

Both keep every earlier write: a rebuilt day is a new run under that day's
partition, and each merged batch of events produces a new version of the
per-post table. Readers pick the newest committed run or version, so reruns
replace results without anything being deleted, and a stop half-way through
leaves only an uncommitted folder that is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import join_in_parts
from feedlens.operators.lineage import landed
from feedlens.sources import Network
from feedlens.sources.sinks import is_committed, list_folders, new_run_id, record, write_new

# Daily engagement snapshot.


def daily_engagement(net: Network, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Per (day, owner) with events: raw likes and comments received that day and distinct likers.

    ``days`` limits the work to those calendar days (the filter reaches the
    scan). Events are first reduced to one row per (post, day, actor), so a
    viral post is a handful of rows before the join that finds its owner.
    """
    owners = net.photos.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))

    def per_post(events: DataFrame, kind: str) -> DataFrame:
        timed = events.where(F.col("created_at").isNotNull() & F.col("photo_id").isNotNull())
        if days is not None:
            wanted = sorted(set(days))
            lo = dt.datetime.combine(wanted[0], dt.time())
            hi = dt.datetime.combine(wanted[-1] + dt.timedelta(days=1), dt.time())
            timed = timed.where(
                (F.col("created_at") >= F.lit(lo.isoformat(" ")).cast("timestamp_ntz"))
                & (F.col("created_at") < F.lit(hi.isoformat(" ")).cast("timestamp_ntz"))
                & F.to_date("created_at").isin(wanted)
            )
        return (
            timed.groupBy("photo_id", F.to_date("created_at").alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("kind", F.lit(kind))
        )

    events = per_post(net.likes, "like").unionByName(per_post(net.comments, "comment"))
    by_actor = (
        join_in_parts(landed(events, "daily-events"), owners, "photo_id")
        .groupBy("day", "owner", "user_id")
        .agg(
            F.sum(F.when(F.col("kind") == "like", F.col("rows")).otherwise(0)).alias("likes"),
            F.sum(F.when(F.col("kind") == "comment", F.col("rows")).otherwise(0)).alias("comments"),
        )
    )
    return by_actor.groupBy("day", F.col("owner").alias("user_id")).agg(
        F.sum("likes").cast("bigint").alias("likes_received"),
        F.sum("comments").cast("bigint").alias("comments_received"),
        F.count_if((F.col("likes") > 0) & F.col("user_id").isNotNull()).cast("bigint").alias("likers"),
    )


SNAPSHOT_ROWS = "user_id bigint, likes_received bigint, comments_received bigint, likers bigint, day date, run string"


def write_daily_snapshot(net: Network, table: str, days: Iterable[dt.date] | None = None) -> str:
    """(Re)build the given days, or all, as a new run under each day's partition; returns the run id.

    The run counts once ``<table>/runs`` records the days it rebuilt (NULL: all
    of them), so a day left without events loses its old rows, and readers never
    see a run that stopped half-way. Rows are clustered by day before the write
    (a rebalance, which adaptive execution splits further for an unusually heavy
    day), so each day gets few files instead of one per task.
    """
    run, days = new_run_id(), None if days is None else sorted(set(days))
    if days != []:
        rows = daily_engagement(net, days).withColumn("run", F.lit(run)).hint("rebalance", "day")
        rows.write.partitionBy("day", "run").mode("append").parquet(f"{table}/rows")
        spark = net.likes.sparkSession
        record(spark.createDataFrame([(run, day) for day in days or [None]], "run string, day date"), f"{table}/runs")
    return run


def read_daily_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot as readers see it: for every day, the newest recorded run that rebuilt it."""
    runs = spark.read.schema("run string, day date").parquet(f"{table}/runs")
    whole = runs.where("day IS NULL").agg(F.max("run")).first()[0]
    newest = runs.where("day IS NOT NULL").groupBy("day").agg(F.max("run").alias("newest"))
    stored = spark.read.schema(SNAPSHOT_ROWS).parquet(f"{table}/rows").join(newest, "day", "left")
    return stored.where(F.col("run") == F.greatest("newest", F.lit(whole).cast("string"))).select(
        "day", "user_id", "likes_received", "comments_received", "likers"
    )


# Per-post engagement table kept current by merging batches.


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    found = []
    for name in list_folders(spark, target):
        if name.startswith("v=") and is_committed(spark, f"{target}/{name}/done"):
            found.append((int(name[2:].split("-", 1)[0]), f"{target}/{name}"))
    return sorted(found)


def merged_through(spark: SparkSession, target: str) -> int:
    """The last batch id merged into ``target``; -1 when the target does not exist yet."""
    versions = _versions(spark, target)
    return versions[-1][0] if versions else -1


def read_post_engagement_table(spark: SparkSession, target: str) -> DataFrame:
    """The per-post table as of its newest committed version."""
    versions = _versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(f"{versions[-1][1]}/posts")


# A version stores its batch's new like pairs in ``likers``; every COMPACT_EVERY-th version stores
# the whole pair set in ``likers_all`` instead, so readers never open more than that many folders.
COMPACT_EVERY = 16


def _likers_of(spark: SparkSession, versions: list[tuple[int, str]]) -> list[str]:
    """Folders holding every pair so far: the newest whole set and the new pairs after it."""
    folders: list[str] = []
    for _, path in reversed(versions):
        if "likers_all" in list_folders(spark, path):
            folders.append(f"{path}/likers_all")
            break
        folders.append(f"{path}/likers")
    return folders[::-1]


def read_likers(spark: SparkSession, target: str) -> DataFrame:
    """Every distinct (photo_id, user_id) like pair merged so far."""
    versions = _versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(*_likers_of(spark, versions))


def merge_batch(
    spark: SparkSession,
    target: str,
    batch_id: int,
    likes: DataFrame,
    comments: DataFrame,
    photos: DataFrame,
    compact_every: int = COMPACT_EVERY,
) -> bool:
    """Merge one batch of like and comment rows into ``target`` by photo_id; False if already merged.

    Batches are merged in id order. The new version combines the previous one
    with the batch by a full outer join on photo_id: raw counts add, the latest
    time wins, and distinct likers grow by the batch's pairs not seen before.
    Each version stores only those new (post, liker) pairs, found by an anti
    join against the earlier versions' pairs narrowed to the batch's posts, so
    a batch writes in proportion to its own size, not to the whole history.
    Every ``compact_every``-th version also writes the whole pair set, which
    bounds how many folders later merges and readers open.
    The version only counts once its ``done`` marker is written, so a stop at
    any point leaves the previous version current and the batch is merged again.
    """
    last = merged_through(spark, target)
    if batch_id <= last:
        return False
    if batch_id != last + 1:
        raise ValueError(f"batch {batch_id} arrives before batch {last + 1}")
    like_rows = likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("like_rows"), F.max("created_at").alias("like_at")
    )
    comment_rows = comments.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("comment_rows"), F.max("created_at").alias("comment_at")
    )
    batch = like_rows.join(comment_rows, "photo_id", "full").select(
        "photo_id",
        F.coalesce("like_rows", F.lit(0)).alias("like_rows"),
        F.coalesce("comment_rows", F.lit(0)).alias("comment_rows"),
        F.greatest("like_at", "comment_at").alias("last_event_at"),
    )
    pairs = (
        likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
        .select("photo_id", "user_id")
        .distinct()
    )
    versions = _versions(spark, target)
    earlier = _likers_of(spark, versions) if versions else []
    if earlier:
        touched = pairs.select("photo_id").distinct()
        seen = spark.read.parquet(*earlier).join(touched, "photo_id", "left_semi")
        pairs = pairs.join(seen, ["photo_id", "user_id"], "left_anti")
    folder = f"{target}/v={batch_id:010d}-{uuid.uuid4().hex[:8]}"
    write_new(pairs, f"{folder}/likers")
    added = (
        spark.read.parquet(f"{folder}/likers").groupBy("photo_id").agg(F.count(F.lit(1)).alias("new_likers"))
    )
    if earlier and (batch_id + 1) % compact_every == 0:
        whole = spark.read.parquet(*earlier).unionByName(spark.read.parquet(f"{folder}/likers"))
        write_new(whole, f"{folder}/likers_all")
    batch = batch.join(added, "photo_id", "left").select(
        "photo_id",
        F.coalesce("like_rows", F.lit(0)).alias("like_rows"),
        F.coalesce("comment_rows", F.lit(0)).alias("comment_rows"),
        F.coalesce("new_likers", F.lit(0)).alias("distinct_likers"),
        "last_event_at",
    )
    if versions:
        old_posts = spark.read.parquet(f"{versions[-1][1]}/posts").select(
            "photo_id", "like_rows", "comment_rows", "distinct_likers", "last_event_at"
        )
        combined = old_posts.alias("o").join(batch.alias("b"), "photo_id", "full").select(
            "photo_id",
            *[
                (F.coalesce(f"o.{c}", F.lit(0)) + F.coalesce(f"b.{c}", F.lit(0))).alias(c)
                for c in ("like_rows", "comment_rows", "distinct_likers")
            ],
            F.greatest("o.last_event_at", "b.last_event_at").alias("last_event_at"),
        )
    else:
        combined = batch
    owners = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"))
    posts = combined.join(owners, "photo_id", "left").select(
        "photo_id",
        "owner_id",
        F.col("like_rows").cast("bigint").alias("like_rows"),
        F.col("comment_rows").cast("bigint").alias("comment_rows"),
        F.col("distinct_likers").cast("bigint").alias("distinct_likers"),
        "last_event_at",
    )
    write_new(posts, f"{folder}/posts")
    write_new(spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")), f"{folder}/done")
    return True


def upsert_batches(
    spark: SparkSession, target: str, batches: Iterable[tuple[int, DataFrame, DataFrame]], photos: DataFrame
) -> DataFrame:
    """Merge every (batch_id, likes, comments) not yet in ``target``, in order; return the table."""
    for batch_id, likes, comments in batches:
        merge_batch(spark, target, batch_id, likes, comments, photos)
    return read_post_engagement_table(spark, target)
