"""Campaign, forecast, reach and spam jobs against brute force, on the stored tables and on small made-up networks."""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from feedlens.operators.lineage import landed
from feedlens.plans import campaigns, cleaning, forecast, hashtags, spam
from feedlens.sources import Network, load_table, struct_type

START = dt.datetime(2024, 1, 1)
# White space as Unicode defines it; Python's own definition has four control characters more.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _network(spark, **rows) -> Network:
    return Network.of(spark, **{name: spark.createDataFrame(rows.get(name, []), struct_type(name)) for name in ("users", "photos", "likes", "comments", "follows", "tags", "photo_tags", "user_interactions")})


def _followers(rows) -> dict[int, set[int]]:
    found = defaultdict(set)
    for follower, followee in rows:
        if follower is not None and followee is not None and follower != followee:
            found[followee].add(follower)
    return found


def _greedy(users: dict[int, str], followers: dict[int, set[int]], k: int) -> list[tuple]:
    reached, team = set(), []
    while len(team) < k:
        new, user = max(((len(followers[u] - reached), -u) for u in users), default=(0, 0))
        if not new:
            break
        reached |= followers[-user]
        team.append((len(team) + 1, -user, users[-user], len(followers[-user]), new, len(reached)))
    return team


@pytest.mark.parametrize("front_runners", [1, 100])
def test_team_equals_greedy_choice(spark, small_dir, odd_dir, monkeypatch, front_runners):
    monkeypatch.setattr(campaigns, "FRONT_RUNNERS", front_runners)
    for folder in (small_dir, odd_dir):
        users = {r.id: r.username for r in load_table(spark, folder, "users").collect()}
        followers = _followers((r.follower_id, r.followee_id) for r in load_table(spark, folder, "follows").collect())
        assert [tuple(r) for r in campaigns.influencer_team(Network.load(spark, folder)).orderBy("position").collect()] == _greedy(users, followers, 5)


def test_team_passes_over_accounts_that_share_their_followers(spark):
    # Account 2 has nearly the followers of account 1, account 3 has few but its own; the fourth would add nobody.
    edges = [(i, 1) for i in range(100, 150)] + [(i, 2) for i in range(100, 149)] + [(i, 3) for i in range(200, 203)] + [(100, 4), (None, 4), (4, 4)]
    net = _network(spark, users=[(i, f"u{i}", None) for i in (1, 2, 3, 4)], follows=[(a, b, None) for a, b in edges * 2])
    assert [(r.user_id, r.new_followers, r.team_reach) for r in campaigns.influencer_team(net).orderBy("position").collect()] == [(1, 50, 50), (3, 3, 53)]
    assert campaigns.influencer_team(_network(spark)).count() == 0


def test_digest_cuts_posts_before_they_are_copied(spark):
    posts = [(i, (i * 7919) % 1000) for i in range(5000)]
    table = spark.createDataFrame([(1, i, score, START + dt.timedelta(hours=i)) for i, score in posts], "owner_id bigint, photo_id bigint, total_engagement bigint, created_at timestamp_ntz")
    kept = {r.photo_id for r in table.orderBy("owner_id", "created_at", ascending=[True, False]).coalesce(1).mapInArrow(campaigns._best_since(10), table.schema).collect()}
    for since in range(-1, 5000, 97):
        assert {i for _, i in sorted((-score, i) for i, score in posts if i > since)[:10]} <= kept
    assert len(kept) < 150


def _assert_close_to_exact(net, rows):
    followers = _followers((r.follower_id, r.followee_id) for r in net.follows.collect())
    assert sorted(r.user_id for r in rows) == sorted(r.id for r in net.users.collect())
    for row in rows:
        seen, edge, sizes = {row.user_id}, {row.user_id}, []
        while edge:
            edge = {f for u in edge for f in followers[u]} - seen
            seen |= edge
            sizes.append(len(seen) - 1)
        want = [sizes[min(i, len(sizes) - 1)] for i in range(6)] + [sizes[-1]]
        assert np.allclose(row[1:], want, rtol=0.1, atol=0), (row, want)


def _area(score: np.ndarray, positive: np.ndarray) -> float:
    """Chance that a positive row scores above a negative one, ties counting half."""
    above = (score[positive][:, None] > score[~positive]).mean()
    return above + (score[positive][:, None] == score[~positive]).mean() / 2


def test_forecast_ranks_better_than_activity_alone(spark, small_dir):
    net = Network.load(spark, small_dir.replace("sf0.001", "sf0.01"))
    date = dt.datetime(2024, 4, 1)
    acts = defaultdict(list)
    for table in (net.photos, net.likes, net.comments):
        for r in table.where("user_id IS NOT NULL AND created_at IS NOT NULL").select("user_id", "created_at").collect():
            acts[r.user_id].append(r.created_at)
    recent = {u: sum(dt.datetime(2024, 1, 1) <= t < date for t in times) for u, times in acts.items()}
    known = {r.id for r in net.users.collect()}
    rows = forecast.churn_forecast(net, str(date)).collect()
    assert {r.user_id for r in rows} == {u for u, n in recent.items() if n and u in known}
    assert all(r.went_quiet == (not any(date <= t < dt.datetime(2024, 7, 1) for t in acts[r.user_id])) for r in rows)
    chance, quiet = np.array([r.quiet_probability for r in rows]), np.array([r.went_quiet for r in rows])
    assert _area(chance, quiet) >= _area(-np.array([recent[r.user_id] for r in rows]), quiet) - 0.01
    # The future must not matter: without it, the scores are the same.
    before = {name: getattr(net, name).where(f"created_at < '{date}'") for name in ("photos", "likes", "comments")}
    blind = forecast.quiet_probability(Network.of(spark, users=net.users, **before), str(date))
    assert np.allclose([r.quiet_probability for r in blind.orderBy("user_id").collect()], [r[1] for r in sorted(map(tuple, rows))], atol=1e-6)


def test_forecast_without_history(spark):
    assert forecast.quiet_probability(_network(spark)).count() == 0
    net = _network(spark, users=[(1, "a", None)], likes=[(1, 5, dt.datetime(2024, 6, 1)), (2, 5, dt.datetime(2024, 6, 1))])
    assert [tuple(r) for r in forecast.quiet_probability(net).collect()] == [(1, 0.5)]


def test_pairs_that_need_the_crowded_posts_are_found(spark):
    # Made-up likes: everybody likes posts 1 and 2 at once; accounts 7 and 8 also meet on post 3, exactly five minutes apart.
    minute = dt.timedelta(minutes=1)
    likes = [(u, p, START + u * dt.timedelta(seconds=1)) for u in range(60) for p in (1, 2)] + [(7, 3, START), (8, 3, START + 5 * minute), (9, 3, START + 11 * minute)]
    net = _network(spark, likes=[*likes, *likes[:50], (None, 3, START), (5, None, START), (5, 3, None)])
    got = [tuple(r) for r in spam.coordinated_likes(net).collect()]
    assert got == [(7, 8, 3, START, START + 5 * minute)]


def test_only_accounts_that_can_be_in_a_pair_are_paired(spark):
    # Made-up likes as (post, account, stretch): accounts 1 and 2 are in company on three posts, account 3 on two, account 4 never.
    rows = [(p, u, p + u) for p in (1, 2, 3) for u in (1, 2)] + [(1, 3, 4), (2, 3, 5), (3, 3, 90), *[(p, 4, 50) for p in (1, 2, 3)]]
    likes = spark.createDataFrame(rows, "photo_id bigint, user_id bigint, slot bigint")
    assert {r.user_id for r in spam._able_to_meet(likes, 3).collect()} == {1, 2}


def test_coordinated_pairs_equal_brute_force(spark):
    # Made-up likes of few accounts within two hours, some at the same moment and some repeated.
    rng = random.Random(3)
    likes = [(rng.randrange(25), rng.randrange(12), START + dt.timedelta(seconds=30 * rng.randrange(240))) for _ in range(900)]
    posts, times = defaultdict(set), defaultdict(list)
    for u, p, at in likes:
        for v, q, other in likes:
            if p == q and u < v and abs(at - other) <= dt.timedelta(minutes=5):
                posts[u, v].add(p)
                times[u, v] += [at, other]
    want = sorted((*pair, len(found), min(times[pair]), max(times[pair])) for pair, found in posts.items() if len(found) >= 3)
    assert want and sorted(map(tuple, spam.coordinated_likes(_network(spark, likes=likes)).collect())) == want


def _reduced(text: str | None) -> str:
    folded = re.sub(f"(?<![^{WHITE}])@[^{WHITE}]+", "", (text or "").casefold())
    return re.sub(f"[{WHITE}]+", " ", folded).strip(" ")


def test_copied_comments_equal_brute_force(spark, odd_dir):
    # Made-up texts for letters with an irregular lower case, mentions and white space.
    odd = ["Straße @ann", "STRASSE", "strasse  @bob @", "@x  STRASSE @", "ǅİ \x1cA", "ǆi̇ \x1ca", "a@b", "A@B ", "@a@b", "ſK", "SK", None, "\u3000"]
    made = [(i, text, i % 3 or None, i, START + dt.timedelta(days=i)) for i, text in enumerate(odd * 2)]
    for comments in (load_table(spark, odd_dir, "comments"), spark.createDataFrame(made, struct_type("comments"))):
        groups = defaultdict(list)
        for r in comments.collect():
            groups[_reduced(r.comment_text)].append(r)
        want = []
        for text, rows in groups.items():
            authors, posts = ({v for v in values if v is not None} for values in ([r.user_id for r in rows], [r.photo_id for r in rows]))
            if text and len(posts) > 1:
                want.append((text, len(rows), len(authors), len(posts), min((r.created_at for r in rows if r.created_at), default=None)))
        assert sorted(map(tuple, spam.copied_comments(Network.of(spark, comments=comments)).collect())) == sorted(want)


def test_a_post_with_many_tags_pairs_them_all(spark):
    tags = range(300)
    net = _network(spark, photos=[(1, "", 1, START)], tags=[(t, str(t), None) for t in tags], photo_tags=[(1, t) for t in tags] * 2)
    pairs = hashtags.tag_pairs(net).collect()
    assert {(r.tag_a, r.tag_b) for r in pairs} == {(a, b) for a in tags for b in tags if a < b} and len(pairs) == 300 * 299 / 2
    assert {(r.posts_together, r.lift, r.mean_engagement) for r in pairs} == {(1, 1.0, 0.0)}


def test_cleaned_tables_are_a_source_that_stays_clean(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "REPEATS_AT_ONCE", 3)
    rng = random.Random(1)
    likes = [(rng.choice([1, 2, 9, None]), rng.choice([10, 11, 12, 99, None]), rng.choice([START, None])) for _ in range(300)]
    photos = [(10, "a", 1, START), (11, None, 2, START), (12, "b", 9, START), (13, "b", None, START)]
    net = _network(spark, users=[(1, "a", START), (2, None, None)], photos=photos, likes=likes, follows=[(1, 2, None)] * 8)
    work = tempfile.mkdtemp(prefix="feedlens-clean-")
    first = {r.table_name: r for r in cleaning.clean_network(net, f"{work}/a", f"{work}/b").collect()}
    good = [x for x in likes if x[0] in (1, 2) and x[1] in (10, 11)]
    assert first["likes"][1:] == (300, sum(None in x[:2] for x in likes), 300 - sum(None in x[:2] for x in likes) - len(good), len(good) - len(set(good)), len(set(good)))
    assert first["photos"][1:] == (4, 1, 1, 0, 2) and first["follows"][1:] == (8, 0, 0, 7, 1) and first["tags"][1:] == (0, 0, 0, 0, 0)
    held = spark.read.parquet(f"{work}/b/likes").drop("status").collect()
    kept = spark.read.parquet(f"{work}/a/likes").collect()
    assert sorted(map(repr, map(tuple, [*held, *kept]))) == sorted(map(repr, likes))
    again = cleaning.clean_network(Network.load(spark, f"{work}/a"), f"{work}/c", f"{work}/d").collect()
    assert {r.table_name: r.rows_read for r in again} == {r.table_name: r.kept for r in again} == {t: r.kept for t, r in first.items()}


def test_cleaning_stores_each_table_once_besides_its_results(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(cleaning, "landed", lambda df, name: stored.append(name) or landed(df, name))
    work = tempfile.mkdtemp(prefix="feedlens-clean-")
    cleaning.clean_network(_network(spark, users=[(1, "a", START)] * 3), f"{work}/a", f"{work}/b")
    assert len(stored) == len(cleaning.REFERENCES)
