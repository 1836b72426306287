"""Streaming jobs over the like, comment and interaction logs.

Each job reads its table with ``readStream`` (files in arrival order), turns
every micro-batch into small mergeable partial aggregates, and lands them
exactly once with :mod:`feedlens.streaming.ledger`. The final result merges
the partials, so late rows, however late, land in their own hour, window or
session, and a restart from the checkpoint neither loses nor repeats a batch.

The interaction stream instead uses Spark's own state store and file sink:
``dropDuplicates`` on the event id keeps one copy across all batches and
restarts, and the file sink's commit log writes each batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import equals_ignoring_case_accents
from feedlens.operators import join_in_parts, tasks_for
from feedlens.operators.lineage import landed
from feedlens.sources import load_table, table_path
from feedlens.streaming.ledger import merge_batches, read_committed, write_batch_once

# Sessions end after this many quiet minutes.
SESSION_GAP_MINUTES = 30

Step = Callable[[DataFrame], DataFrame]


def stream_source(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``source`` read as a stream of its files, with the stored schema.

    A table stored as one file is streamed through a glob that matches only it.
    """
    path = table_path(spark, source, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, sink: str, schema: T.StructType, partials: Step, combine: Step) -> None:
    """Land each batch's partials once, and combine those of earlier batches from time to time."""

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(partials(batch), sink, batch_id)
        merge_batches(batch.sparkSession, sink, batch_id, schema, combine)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("rows").alias("rows"))


# Hourly likes per post.

HOURLY_PARTIAL = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (post, clock hour, liker): like rows in one batch."""
    return (
        batch.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("photo_id", F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hourly_post_likes_table(spark: SparkSession, sink: str) -> DataFrame:
    """The hourly like counts merged from every landed batch."""
    parts = read_committed(spark, sink, HOURLY_PARTIAL)
    return parts.groupBy("photo_id", "hour_start").agg(
        F.sum("rows").cast("bigint").alias("likes"), F.count_distinct("user_id").cast("bigint").alias("likers")
    )


def run_hourly_post_likes(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the like log into per-batch hourly partials under ``sink``; return the merged table."""
    stream = stream_source(spark, source, "likes", max_files_per_trigger)
    _run(stream, checkpoint, sink, HOURLY_PARTIAL, hourly_partials, lambda parts: _summed(parts, "photo_id", "hour_start", "user_id"))
    return hourly_post_likes_table(spark, sink)


# Trending tags in sliding windows.

# Windows start as often as this, and span so many of these slots.
SLOT_MINUTES, SLOTS = 15, 4

TRENDING_PARTIAL = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def trending_partials(batch: DataFrame, links: DataFrame) -> DataFrame:
    """Per (tag, 15-minute slot, liker): like rows in one batch. Slots are numbered from 1970."""
    per_post = (
        batch.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("photo_id", F.floor(_micros(F.col("created_at")) / (SLOT_MINUTES * 60_000_000)).cast("bigint").alias("slot"), "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    met = join_in_parts(landed(per_post, "likes-by-slot"), links, "photo_id")
    return met.groupBy("tag_id", "slot", "user_id").agg(F.sum("rows").alias("rows"))


def trending_tags_table(spark: SparkSession, sink: str, tags: DataFrame) -> DataFrame:
    """Like rows and likers per (tag, window) merged from every landed batch, with tag names.

    A slot's likes belong to the window that starts with it and the three
    before. Its liker is new only to those windows that start after the liker's
    previous slot, so likers are added up and never kept as sets.
    """
    parts = _summed(read_committed(spark, sink, TRENDING_PARTIAL), "tag_id", "slot", "user_id")
    previous = F.lag("slot").over(Window.partitionBy("tag_id", "user_id").orderBy("slot"))
    windows = F.explode(F.sequence(F.col("slot") - (SLOTS - 1), F.col("slot"))).alias("first_slot")
    spread = parts.withColumn("previous", previous).select("tag_id", "user_id", "rows", "previous", windows)
    new = F.col("user_id").isNotNull() & (F.col("previous").isNull() | (F.col("first_slot") > F.col("previous")))
    merged = spread.groupBy("tag_id", "first_slot").agg(
        F.sum("rows").cast("bigint").alias("likes"), F.count_if(new).cast("bigint").alias("likers")
    )
    epoch, minutes = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("first_slot") * SLOT_MINUTES
    merged = merged.withColumn("window_start", F.timestamp_add("MINUTE", minutes, epoch))
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    return merged.join(names, "tag_id").select("tag_id", "window_start", "tag_name", "likes", "likers")


def run_trending_tags(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream likes against the static post-to-tag bridge; return likes per tag and sliding hour."""
    tags = load_table(spark, source, "tags")
    known = tags.select(F.col("id").alias("tag_id")).where(F.col("tag_id").isNotNull()).distinct()
    links = load_table(spark, source, "photo_tags").select("photo_id", "tag_id").distinct().join(known, "tag_id", "left_semi")
    links = landed(links, "known-links")
    stream = stream_source(spark, source, "likes", max_files_per_trigger)
    _run(
        stream,
        checkpoint,
        sink,
        TRENDING_PARTIAL,
        lambda batch: trending_partials(batch, links),
        lambda parts: _summed(parts, "tag_id", "slot", "user_id"),
    )
    return trending_tags_table(spark, sink, tags)


# Activity sessions.

SESSION_PARTIAL = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("first_at", T.TimestampNTZType()),
        T.StructField("last_at", T.TimestampNTZType()),
        T.StructField("likes", T.LongType()),
        T.StructField("comments", T.LongType()),
    ]
)

_BUCKET_MICROS = SESSION_GAP_MINUTES * 60 * 1_000_000


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def session_partials(batch: DataFrame) -> DataFrame:
    """Per (account, gap-wide time bucket): first and last event and events of each kind."""
    events = batch.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    events = events.withColumn("bucket", F.floor(_micros(F.col("created_at")) / _BUCKET_MICROS).cast("bigint"))
    dealt = events.repartition(tasks_for(batch.sparkSession, batch.count()), "user_id", "bucket")
    return dealt.groupBy("user_id", "bucket").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_if(F.col("kind") == "like").cast("bigint").alias("likes"),
        F.count_if(F.col("kind") == "comment").cast("bigint").alias("comments"),
    )


def _merged_buckets(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "bucket").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
    )


def sessions_from_partials(parts: DataFrame) -> DataFrame:
    """Sessions per account: a new one starts when 30 or more minutes passed since the last event.

    Buckets are as wide as the gap, so events inside one bucket always share a
    session and a session can start only at a bucket's first event. Each
    account contributes at most one row per bucket, so the per-account window
    is bounded by the time span covered, not by how many events it has. The
    rows are dealt by account once, into tasks of a bounded number of rows.
    """
    buckets = _merged_buckets(parts.repartition(tasks_for(parts.sparkSession, parts.count()), "user_id"))
    order = Window.partitionBy("user_id").orderBy("bucket")
    previous_bucket = F.lag("bucket").over(order)
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_at").over(order), F.col("first_at"))
    starts = previous_bucket.isNull() | (previous_bucket != F.col("bucket") - 1) | (gap >= F.lit(_BUCKET_MICROS))
    numbered = buckets.withColumn("is_start", starts.cast("int")).withColumn(
        "session", F.sum("is_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("comments").cast("bigint").alias("comments"),
    ).drop("session")


def user_sessions_table(spark: SparkSession, sink: str) -> DataFrame:
    """Sessions merged from every landed batch."""
    return sessions_from_partials(read_committed(spark, sink, SESSION_PARTIAL))


def run_user_sessions(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream likes and comments together into session partials; return the sessions."""
    likes = stream_source(spark, source, "likes", max_files_per_trigger).select(
        "user_id", "created_at", F.lit("like").alias("kind")
    )
    comments = stream_source(spark, source, "comments", max_files_per_trigger).select(
        "user_id", "created_at", F.lit("comment").alias("kind")
    )
    stream = likes.unionByName(comments)
    _run(stream, checkpoint, sink, SESSION_PARTIAL, session_partials, _merged_buckets)
    return user_sessions_table(spark, sink)


# De-duplicated, relabelled interaction log.


def run_dedupe_interactions(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the interaction log, keep one row per event id, relabel Like to Heart, land it once."""
    stream = stream_source(spark, source, "user_interactions", max_files_per_trigger)
    relabelled = stream.dropDuplicates(["id"]).select(
        "id",
        "user_id",
        "created_at",
        F.when(equals_ignoring_case_accents(F.col("engagement_type"), "Like"), F.lit("Heart"))
        .otherwise(F.col("engagement_type"))
        .alias("engagement_type"),
    )
    query = (
        relabelled.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


#: Streams by name; each takes (spark, source, table folder, checkpoint folder) and goes on where it stopped.
STREAMS = {
    "hourly-post-likes": run_hourly_post_likes,
    "trending-tags": run_trending_tags,
    "user-sessions": run_user_sessions,
    "dedupe-interactions": run_dedupe_interactions,
}
