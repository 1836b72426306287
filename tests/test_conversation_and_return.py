"""Comment-thread depth and creator return rate against brute-force answers built in the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from feedlens.plans.cohorts import creator_return_rate
from feedlens.plans.conversation import comment_thread_depth
from feedlens.sources import Network

T0 = dt.datetime(2023, 1, 1)
DAY = dt.timedelta(days=1)


def _users(spark, rows):
    return spark.createDataFrame(rows, "id bigint, username string, created_at timestamp_ntz")


def _photos(spark, rows):
    return spark.createDataFrame(
        [(pid, "u", uid, at) for pid, uid, at in rows],
        "id bigint, image_url string, user_id bigint, created_dat timestamp_ntz",
    )


def test_return_rate_at_the_thirty_day_edge(spark):
    rng = random.Random(11)
    users = [(u, f"user{u}", T0 + dt.timedelta(days=40 * (u % 3))) for u in range(1, 31)]
    users.append((31, "no sign-up time", None))
    photos = []
    pid = 0
    for u in range(1, 32):
        start = T0 + dt.timedelta(days=rng.randrange(0, 400), seconds=rng.randrange(0, 86400))
        at = start
        for _ in range(rng.randrange(1, 5)):
            pid += 1
            photos.append((pid, u, at))
            # Gaps straddle the limit: exactly 30 days, a second more or less, or far apart.
            at = at + rng.choice([30 * DAY, 30 * DAY + dt.timedelta(seconds=1), 30 * DAY - dt.timedelta(seconds=1), 61 * DAY, 45 * DAY])
    photos += [(900, None, T0), (901, 5, None), (902, 999, T0)]  # no owner, no time, owner without account
    got = {tuple(r) for r in creator_return_rate(Network.of(spark, users=_users(spark, users), photos=_photos(spark, photos))).collect()}

    times = defaultdict(list)
    for _, uid, at in photos:
        if uid is not None and at is not None:
            times[uid].append(at)
    signup = {u: (None if at is None else dt.date(at.year, at.month, 1)) for u, _, at in users}
    per_month = defaultdict(lambda: [0, 0])
    for uid, ts in times.items():
        if uid not in signup:
            continue
        ts.sort()
        returned = any(b - a <= 30 * DAY for a, b in zip(ts, ts[1:]))
        per_month[signup[uid]][0] += 1
        per_month[signup[uid]][1] += int(returned)
    want = {
        (month, c, r, float(int((2 * r * 10000 + c) // (2 * c))) / 10000) for month, (c, r) in per_month.items()
    }
    assert got == want


def test_thread_depth_on_built_rows(spark):
    photos = [(1, 10, T0), (2, 20, T0), (3, None, T0)]
    comments = [
        (1, 11, 1), (2, 11, 1), (3, 12, 1), (4, 10, 1), (5, 10, 1), (6, None, 1),
        (7, 21, 2), (8, 99, 404),  # a comment on a post that does not exist
    ]
    comment_df = spark.createDataFrame(
        [(cid, "made-up text", uid, pid, T0) for cid, uid, pid in comments],
        "id bigint, comment_text string, user_id bigint, photo_id bigint, created_at timestamp_ntz",
    )
    net = Network.of(spark, photos=_photos(spark, photos), comments=comment_df)
    got = {tuple(r) for r in comment_thread_depth(net).collect()}
    assert got == {
        (1, 10, 6, 3, 2, 2, 2.0),
        (2, 20, 1, 1, 0, 0, 1.0),
        (3, None, 0, 0, 0, 0, None),
    }


def test_like_latency_bands_at_their_bounds(spark):
    from feedlens.plans.engagement import like_latency_profile

    us = dt.timedelta(microseconds=1)
    hour = dt.timedelta(hours=1)
    photos = [(1, 10, T0), (2, 10, None)]
    offsets = [-us, dt.timedelta(0), hour - us, hour, 24 * hour, 7 * DAY - us, 7 * DAY, 30 * DAY - us, 30 * DAY, 400 * DAY]
    likes = [(5, 1, T0 + o) for o in offsets] + [(5, 1, None), (5, 2, T0), (5, 99, T0), (6, None, T0)]
    like_df = spark.createDataFrame(likes, "user_id bigint, photo_id bigint, created_at timestamp_ntz")
    net = Network.of(spark, photos=_photos(spark, photos), likes=like_df)
    got = {r.band_order: (r.age_band, r.like_rows, r.share) for r in like_latency_profile(net).collect()}
    assert got == {
        0: ("before post", 1, 0.1),
        1: ("first hour", 2, 0.2),
        2: ("first day", 1, 0.1),
        3: ("first week", 2, 0.2),
        4: ("first month", 2, 0.2),
        5: ("later", 2, 0.2),
    }
