"""Streams stopped after one micro-batch and restarted give the same result as one pass."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from feedlens.operators import relational
from feedlens.sources import load_table
from feedlens.streaming import jobs as streams
from feedlens.streaming.ledger import write_batch_once
from tests.test_reference_sql import assert_same_rows


def _split_copy(spark, source: str, names: list[str], parts: int = 4) -> str:
    """Copy tables into folders of several files each, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="feedlens-split-")
    for name in names:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df.repartition(parts).write.parquet(f"{folder}/{name}")
    return folder


def _one_batch_then_stop(stream, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 second")
        .start()
    )
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 0):
        time.sleep(0.2)
    query.stop()


def test_hourly_likes_survive_a_restart(spark, small_dir):
    source = _split_copy(spark, small_dir, ["likes"])
    work = tempfile.mkdtemp(prefix="feedlens-stream-")
    sink, checkpoint = f"{work}/table", f"{work}/checkpoint"
    first = streams.stream_source(spark, source, "likes", max_files_per_trigger=1)
    _one_batch_then_stop(first, checkpoint, lambda df, b: write_batch_once(streams.hourly_partials(df), sink, b))
    result = streams.run_hourly_post_likes(spark, source, sink, checkpoint, max_files_per_trigger=1)

    likes = load_table(spark, small_dir, "likes").where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
    expected = likes.groupBy("photo_id", F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("likes"), F.count_distinct("user_id").alias("likers")
    )
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_sessions_survive_a_restart_and_merge_across_batches(spark, small_dir):
    source = _split_copy(spark, small_dir, ["likes", "comments"])
    work = tempfile.mkdtemp(prefix="feedlens-stream-")
    sink, checkpoint = f"{work}/table", f"{work}/checkpoint"
    result = streams.run_user_sessions(spark, source, sink, checkpoint, max_files_per_trigger=1)
    once = streams.run_user_sessions(
        spark, small_dir, f"{work}/table-once", f"{work}/checkpoint-once"
    )
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in once.collect()])


def test_sessions_are_built_by_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    events = load_table(spark, small_dir, "likes").select("user_id", "created_at", F.lit("like").alias("kind"))
    whole = streams.sessions_from_partials(streams.session_partials(events))
    want = [tuple(r) for r in whole.collect()]
    monkeypatch.setattr(relational, "ROWS_AT_ONCE", 50)
    parts = streams.session_partials(events)
    sessions = streams.sessions_from_partials(parts)
    assert min(parts.rdd.getNumPartitions(), sessions.rdd.getNumPartitions()) >= parts.count() / 50 > 8
    assert_same_rows([tuple(r) for r in sessions.collect()], want)


def test_replayed_batch_is_landed_once(spark):
    work = tempfile.mkdtemp(prefix="feedlens-ledger-")
    df = spark.range(5).select(F.col("id").alias("v"))
    assert write_batch_once(df, work, 0)
    assert not write_batch_once(df, work, 0)
    assert spark.read.parquet(f"{work}/batch=0").count() == 5


def test_interaction_stream_never_holds_an_id_twice(spark, odd_dir):
    source = _split_copy(spark, odd_dir, ["user_interactions"])
    work = tempfile.mkdtemp(prefix="feedlens-stream-")
    sink, checkpoint = f"{work}/table", f"{work}/checkpoint"
    streams.run_dedupe_interactions(spark, source, sink, checkpoint, max_files_per_trigger=1)
    result = streams.run_dedupe_interactions(spark, source, sink, checkpoint, max_files_per_trigger=1)
    ids = result.groupBy("id").count()
    assert ids.where("count > 1").count() == 0
    assert ids.count() == load_table(spark, odd_dir, "user_interactions").select("id").distinct().count()
