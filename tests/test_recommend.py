"""Post recommendations and per-group numbering against brute-force answers built in the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.operators import position_in_group, position_overall
from feedlens.operators.lineage import landed
from feedlens.plans.recommend import like_recommendations
from feedlens.sources import Network, load_table

T0 = dt.datetime(2023, 1, 1)


def _brute_force(likes: list[tuple], photos: list[tuple], k: int = 10) -> set[tuple]:
    liked = {(u, p) for u, p in likes if p is not None}
    owner = {pid: uid for pid, uid in photos if pid is not None and uid is not None}
    likers: dict[int, int] = defaultdict(int)
    for _, p in liked:
        likers[p] += 1
    affinity: dict[tuple[int, int], int] = defaultdict(int)
    for u, p in liked:
        if p in owner and owner[p] != u:
            affinity[(u, owner[p])] += 1
    out = set()
    for u in {u for u, _ in liked}:
        rows = []
        for p, c in owner.items():
            if c == u or (u, p) in liked:
                continue
            a = affinity.get((u, c), 0)
            rows.append((u, p, c, a, likers.get(p, 0), likers.get(p, 0) * (1 + a)))
        rows.sort(key=lambda r: (-r[5], r[1]))
        out |= {row + (i + 1,) for i, row in enumerate(rows[:k])}
    return out


def _network(spark, likes: list[tuple], photos: list[tuple]) -> Network:
    like_df = spark.createDataFrame(
        [(u, p, T0) for u, p in likes], "user_id bigint, photo_id bigint, created_at timestamp_ntz"
    )
    photo_df = spark.createDataFrame(
        [(pid, "u", uid, T0) for pid, uid in photos],
        "id bigint, image_url string, user_id bigint, created_dat timestamp_ntz",
    )
    return Network.of(spark, likes=like_df, photos=photo_df)


def test_position_in_group_matches_row_number_with_a_hot_group(spark):
    # Group 1 holds a third of the rows; group NULL and ties in the score occur.
    rows = [(1 if i % 3 == 0 else i % 50 + 2, i % 7, i) for i in range(3000)]
    rows += [(None, 1, 5000), (None, 2, 5001)]
    df = spark.createDataFrame(rows, "g bigint, score bigint, id bigint")
    got = position_in_group(df, "g", [("score", True), ("id", False)], "pos")
    order = Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("id"))
    want = df.where(F.col("g").isNotNull()).withColumn("pos", F.row_number().over(order))
    assert got.where(F.col("g").isNull()).where(F.col("pos").isNotNull()).count() == 0
    assert sorted(map(tuple, got.where(F.col("g").isNotNull()).collect())) == sorted(
        map(tuple, want.collect())
    )


def test_position_overall_matches_row_number(spark):
    rows = [(i % 13, (i * 7919) % 5000) for i in range(5000)]
    df = spark.createDataFrame(rows, "score bigint, id bigint").repartition(6)
    got = position_overall(df, [("score", True), ("id", False)], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("id"))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_recommendations_match_brute_force_on_built_rows(spark):
    photos = [(p, 100 + p % 4) for p in range(1, 41)]  # creators 100..103, ten posts each
    photos += [(41, None), (42, 1), (43, 1)]  # a post without owner; account 1 also posts
    likes = []
    for u in range(1, 13):
        for p in range(u, 41, u + 2):
            likes.append((u, p))
    likes += [(1, 5), (1, 5), (2, 41), (3, 999), (4, None), (1, 42), (5, 42), (6, 43), (6, 42)]
    likes += [(7, p) for p in range(1, 41, 4)]  # account 7 liked every post of creator 101
    got = {tuple(r) for r in like_recommendations(_network(spark, likes, photos)).collect()}
    assert got == _brute_force(likes, photos)
    # Own posts are never suggested, and liked creators lift their posts above equally liked ones.
    assert all(row[2] != row[0] for row in got)
    assert any(row[3] > 0 for row in got)


def test_recommendations_match_brute_force_on_stored_tables(spark, small_dir):
    likes = [(r.user_id, r.photo_id) for r in load_table(spark, small_dir, "likes").collect()]
    photos = [(r.id, r.user_id) for r in load_table(spark, small_dir, "photos").collect()]
    got = {tuple(r) for r in jobs.like_recommendations(spark, small_dir).collect()}
    assert got == _brute_force(likes, photos)


def test_recommendation_plan_has_no_pair_product_and_limits_before_the_shuffle(spark, small_dir):
    plan = jobs.like_recommendations(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan


def test_recommendations_with_a_short_broadcast_head(spark, monkeypatch):
    # Most global positions then go through the shuffled tail instead of the broadcast head.
    from feedlens.plans import recommend

    monkeypatch.setattr(recommend, "BROADCAST_HEAD", 3)
    photos = [(p, 100 + p % 5) for p in range(1, 61)]
    likes = [(u, p) for u in range(1, 30) for p in range(1, 61) if (u * p) % 7 == 0 or p % 11 == 0]
    got = {tuple(r) for r in recommend.like_recommendations(_network(spark, likes, photos)).collect()}
    assert got == _brute_force(likes, photos)


def test_creators_who_cannot_make_a_list_are_not_looked_up(spark, monkeypatch):
    from feedlens.plans import recommend

    stored = {}
    monkeypatch.setattr(recommend, "landed", lambda df, name: stored.setdefault(name, landed(df, name)))
    # Made-up likes: twenty posts of creator 100 have ten likers each; account 1 liked one of them and one that nobody else did.
    photos = [(p, 100) for p in range(1, 21)] + [(50, 200), (51, 200)]
    likes = [(u, p) for u in range(10, 20) for p in range(1, 21)] + [(1, 1), (1, 50)]
    got = {tuple(r) for r in recommend.like_recommendations(_network(spark, likes, photos)).collect()}
    assert got == _brute_force(likes, photos)
    assert [r.owner_id for r in stored["creator-affinities"].where("user_id = 1").collect()] == [100]


def test_candidates_are_dealt_by_their_number(spark, monkeypatch):
    from feedlens.operators import relational

    monkeypatch.setattr(relational, "ROWS_AT_ONCE", 10)
    photos, likes = [(p, 100 + p % 5) for p in range(1, 61)], [(u, p) for u in range(1, 30) for p in range(1, 61) if (u * p) % 7 == 0]
    found = like_recommendations(_network(spark, likes, photos))
    asked = len(likes) + 29 * 10
    assert f", {-(-asked // 10)}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == _brute_force(likes, photos)


def test_hit_rate_matches_brute_force(spark):
    from feedlens.plans.recommend import recommendation_hit_rate

    photos = [(p, 100 + p % 6) for p in range(1, 50)]
    rows = []
    for u in range(1, 40):
        for j, p in enumerate(range(u % 7 + 1, 50, u % 5 + 2)):
            rows.append((u, p, T0 + dt.timedelta(hours=u + 3 * j)))
    rows += [(3, 9, None), (3, 9, T0), (41, 5, T0)]  # a like without time, a repeat, a one-like account
    like_df = spark.createDataFrame(rows, "user_id bigint, photo_id bigint, created_at timestamp_ntz")
    photo_df = spark.createDataFrame(
        [(pid, "u", uid, T0) for pid, uid in photos], "id bigint, image_url string, user_id bigint, created_dat timestamp_ntz"
    )
    got = tuple(recommendation_hit_rate(Network.of(spark, likes=like_df, photos=photo_df)).first())

    firsts: dict[tuple[int, int], dt.datetime] = {}
    for u, p, t in rows:
        if p is not None and t is not None:
            firsts[(u, p)] = min(t, firsts.get((u, p), t))
    per_user = defaultdict(list)
    for (u, p), t in firsts.items():
        per_user[u].append((t, p))
    held = {u: max(v)[1] for u, v in per_user.items() if len(v) >= 2}
    training = [(u, p) for u, p, _ in rows if held.get(u) != p]
    recs = _brute_force(training, photos)
    recommended = {(r[0], r[1]) for r in recs}
    likers = defaultdict(set)
    for u, p in training:
        likers[p].add(u)
    popular = {p for p, _ in sorted(((p, len(s)) for p, s in likers.items()), key=lambda x: (-x[1], x[0]))[:10]}
    hits = sum((u, p) in recommended for u, p in held.items())
    popular_hits = sum(p in popular for p in held.values())
    with_recs = sum(any(r[0] == u for r in recs) for u in held)
    n = len(held)
    assert got == (
        n, with_recs, hits, popular_hits,
        int((2 * hits * 10000 + n) // (2 * n)) / 10000, int((2 * popular_hits * 10000 + n) // (2 * n)) / 10000,
    )
