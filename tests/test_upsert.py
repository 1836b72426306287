"""Merging like and comment batches into the per-post table, with repeats split over batches."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.operators import scratch_dir
from feedlens.plans.snapshots import merge_batch, read_likers, read_post_engagement_table
from feedlens.sources.sinks import list_folders

T0 = dt.datetime(2023, 1, 1)


def _likes(spark, rows):
    return spark.createDataFrame(
        [(u, p, None if m is None else T0 + dt.timedelta(minutes=m)) for u, p, m in rows],
        "user_id bigint, photo_id bigint, created_at timestamp_ntz",
    )


def _comments(spark, rows):
    return spark.createDataFrame(
        [(i, "made-up text", u, p, T0 + dt.timedelta(minutes=m)) for i, u, p, m in rows],
        "id bigint, comment_text string, user_id bigint, photo_id bigint, created_at timestamp_ntz",
    )


@pytest.mark.parametrize("compact_every", [16, 2, 1])
def test_batches_add_only_new_likers(spark, compact_every):
    photos = spark.createDataFrame([(1, "u", 10, T0), (2, "u", 20, T0)], "id bigint, image_url string, user_id bigint, created_at timestamp_ntz")
    batches = [
        ([(5, 1, 1), (5, 1, 2), (6, 1, 3), (7, None, 4)], [(1, 8, 2, 5)]),
        ([(5, 1, 9), (6, 2, 10), (8, 3, None)], []),  # post 3 is unknown; one row has no time
        ([], [(2, 9, 1, 20), (3, 9, 1, 21)]),  # a batch without likes
        ([(6, 1, 30), (9, 1, 31)], []),
    ]
    target = scratch_dir(spark, "upsert-test")
    for b, (likes, comments) in enumerate(batches):
        assert merge_batch(
            spark, target, b, _likes(spark, likes), _comments(spark, comments), photos, compact_every=compact_every
        )
    got = {tuple(r) for r in read_post_engagement_table(spark, target).collect()}
    assert got == {
        (1, 10, 6, 2, 3, T0 + dt.timedelta(minutes=31)),
        (2, 20, 1, 1, 1, T0 + dt.timedelta(minutes=10)),
        (3, None, 1, 0, 1, None),
    }
    pairs = [tuple(r) for r in read_likers(spark, target).collect()]
    assert sorted(pairs) == sorted({(1, 5), (1, 6), (1, 9), (2, 6), (3, 8)})
    whole_sets = [v for v in list_folders(spark, target) if "likers_all" in list_folders(spark, f"{target}/{v}")]
    assert len(whole_sets) == (len(batches) // compact_every if compact_every > 1 else len(batches) - 1)
