"""A five-account network with answers worked out by hand, reporting date 2024-06-30."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import activity, engagement, hashtags, measures, quality
from feedlens.sources import Network, struct_type

AS_OF = "2024-06-30 00:00:00"
OLD = dt.datetime(2024, 1, 10)
EDGE = dt.datetime(2024, 5, 30)
NEW = dt.datetime(2024, 6, 15)
LATE = dt.datetime(2024, 7, 5)


def _day(y, m, d):
    return dt.datetime(y, m, d)


@pytest.fixture(scope="module")
def net(spark) -> Network:
    frames = {
        "users": [
            (1, "ann", _day(2023, 1, 5)),
            (2, "bo", _day(2023, 1, 20)),
            (3, "cy", _day(2023, 2, 1)),
            (4, "di", _day(2023, 3, 1)),
            (5, "ed", _day(2023, 4, 1)),
        ],
        "photos": [(10, "u/10", 1, OLD), (11, "u/11", 1, NEW), (12, "u/12", 2, OLD), (13, "u/13", 3, OLD), (14, "u/14", 1, OLD)],
        "likes": [(2, 10, OLD), (3, 10, EDGE), (3, 11, LATE), (1, 12, NEW), (3, 12, OLD)],
        "comments": [(1, "c", 2, 10, OLD), (2, "c", 2, 10, OLD), (3, "c", 4, 10, OLD), (4, "c", 1, 12, NEW), (5, "c", 1, 13, OLD)],
        "follows": [(1, 2, OLD), (2, 1, NEW), (1, 3, OLD), (3, 1, OLD), (4, 2, OLD)],
        "tags": [(100, "sun", OLD), (101, "food", OLD), (102, "art", OLD), (103, "unused", OLD)],
        "photo_tags": [(10, 100), (10, 101), (11, 100), (12, 102), (13, 102)],
        "user_interactions": [
            (1, 1, OLD, "Like"),
            (2, 1, OLD, "like"),
            (3, 2, OLD, "Comment"),
            (4, 2, OLD, "Heart"),
            (5, 3, OLD, None),
            (6, 3, OLD, "Liked"),
        ],
    }
    dfs = {name: spark.createDataFrame(rows, struct_type(name)) for name, rows in frames.items()}
    return Network.of(spark, **dfs)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_post_engagement_counts_repeat_comments(net):
    got = {r.photo_id: r.total_engagement for r in measures.post_engagement(net).collect()}
    assert got == {10: 5, 11: 1, 12: 3, 13: 1, 14: 0}


def test_post_audience_counts_repeat_commenters_once(net):
    got = {r.photo_id: r.audience for r in measures.post_audience(net).collect()}
    assert got == {10: 4, 11: 1, 12: 3, 13: 1, 14: 0}


def test_user_activity_needs_all_three(net):
    assert rows(activity.user_activity(net)) == [(1, 2, 1, 3), (2, 2, 1, 1)]


def test_tags_per_post_ignores_untagged_posts(net):
    assert hashtags.tags_per_post(net).first()[0] == 1.25


def test_creator_ranking_and_its_order(net):
    got = [tuple(r) for r in engagement.creator_ranking(net).collect()]
    assert got == [(1, "ann", 3, 3, 6, 1), (2, "bo", 2, 1, 3, 2), (3, "cy", 0, 1, 1, 3)]
    assert [tuple(r)[-1] for r in engagement.segment_ranking(net).collect()] == [1, 2, 3]


def test_engagement_per_post_counts_posts_without_engagement(net):
    got = [tuple(r) for r in engagement.engagement_per_post(net).collect()]
    assert got == [(1, "ann", 6, 3, 2.0), (2, "bo", 3, 1, 3.0), (3, "cy", 1, 1, 1.0)]


def test_never_liked(net):
    assert rows(activity.never_liked(net)) == [(4, "di"), (5, "ed")]


def test_never_liked_null_liker_empties_the_result(spark, net):
    likes = net.likes.unionByName(spark.createDataFrame([(None, 10, OLD)], struct_type("likes")))
    changed = Network.of(spark, **{**net.frames, "likes": likes})
    assert activity.never_liked(changed).count() == 0


def test_never_liked_without_likes_returns_everyone(spark, net):
    empty = Network.of(spark, **{**net.frames, "likes": net.likes.limit(0)})
    assert activity.never_liked(empty).count() == 5


def test_best_tags_keep_ties(net):
    assert rows(hashtags.best_tags_per_user(net)) == [(1, "ann", "food"), (1, "ann", "sun"), (2, "bo", "art")]


def test_tag_reach_ranks_fewer_commenters_higher(net):
    got = rows(hashtags.tag_reach_ranking(net))
    assert got == sorted(
        [(102, "art", 2, 2, 1, 1), (100, "sun", 2, 2, 2, 2), (101, "food", 1, 2, 2, 3), (103, "unused", 0, 0, 0, 4)],
        key=repr,
    )


def test_user_contributions_count_given_not_received(net):
    assert rows(activity.user_contributions(net)) == [(1, 2, 1, 3), (2, 2, 1, 1)]


def test_recent_engagement_counts_edge_and_late_rows(net):
    got = [tuple(r) for r in engagement.recent_engagement_ranking(net, AS_OF, 1).collect()]
    assert got == [(1, "ann", 2, 1), (2, "bo", 2, 1), (3, "cy", 0, 3), (4, "di", 0, 3), (5, "ed", 0, 3)]


def test_most_liked_tags_ignore_unliked_posts(net):
    assert [tuple(r) for r in hashtags.most_liked_tags(net).collect()] == [(101, "food"), (102, "art")]


def test_loyalty_counts_old_follows(net):
    got = [tuple(r) for r in engagement.loyalty_ranking(net, AS_OF, 1).collect()]
    assert got == [(1, "ann", 9, 1), (2, "bo", 5, 2), (3, "cy", 4, 3), (4, "di", 1, 4), (5, "ed", 0, 5)]


def test_inactive_users_need_all_three_kinds(net):
    assert rows(activity.inactive_users(net, AS_OF, 3)) == [(2, "bo", OLD)]


def test_inactive_cutoff_is_strict(net):
    assert activity.inactive_users(net, "2024-04-10 00:00:00", 3).count() == 0


def test_tag_engagement_counts_a_post_for_each_tag(net):
    assert [tuple(r) for r in hashtags.tag_engagement(net).collect()] == [("sun", 6), ("food", 5), ("art", 4), ("unused", 0)]


def test_most_active_users_label_the_signup_month(net):
    assert rows(activity.most_active_users(net)) == [(1, "ann", "2023-01", 6)]


def test_relabel_matches_whole_values_ignoring_case_and_accents(net):
    got = [r.engagement_type for r in quality.relabel_interactions(net).orderBy("id").collect()]
    assert got == ["Heart", "Heart", "Comment", "Heart", None, "Liked"]


def test_relabel_is_idempotent(spark, net):
    once = quality.relabel_interactions(net)
    twice = quality.relabel_values(once, "engagement_type", "Like", "Heart")
    assert rows(once) == rows(twice)


def test_clean_network_has_no_null_rows(net):
    for name in ("users", "photos", "likes", "comments", "follows", "tags", "photo_tags"):
        assert quality.null_audit_table(net, name).count() == 0
