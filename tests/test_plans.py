"""Physical plans of the headline jobs: no cartesian products, no Python in the hot path,
filters reach the scans and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedlens import jobs

HEADLINE = [
    "user_activity", "tags_per_post", "creator_ranking", "follow_leaderboard", "engagement_per_post",
    "never_liked", "best_tags_per_user", "tag_reach_ranking", "user_contributions", "recent_engagement_ranking",
    "most_liked_tags", "follow_backs", "loyalty_ranking", "inactive_users", "tag_engagement", "most_active_users",
    "influencer_candidates", "segment_ranking", "ambassador_candidates", "relabel_interactions",
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_cartesian_product_or_python(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_trailing_window_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(jobs.received_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2024-06-01T00:00)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.post_engagement(spark, small_dir))
    assert "image_url" not in plan and "comment_text" not in plan
    assert "ReadSchema: struct<user_id:bigint,photo_id:bigint>" in plan


def test_ranked_results_scan_their_sources_once(spark, small_dir):
    # The scored table is materialised before ranking, so the final plan reads it, not the raw tables.
    plan = plan_of(jobs.loyalty_ranking(spark, small_dir)).split("== Initial Plan ==")[0]
    assert "Scan parquet" not in plan


@pytest.mark.parametrize("name", ["follow_suggestions", "like_recommendations"])
def test_per_account_top_k_is_limited_before_the_shuffle(spark, small_dir, name):
    # A partial group limit below the exchange keeps a very active account's candidates off one task.
    plan = plan_of(getattr(jobs, name)(spark, small_dir)).split("== Initial Plan ==")[-1]
    assert plan.count("WindowGroupLimit") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_heavy_posts_shuffle_summaries_not_posts(spark, small_dir):
    # Python runs once per task over Arrow batches, never row by row.
    plan = plan_of(jobs.approx_top_liked_posts(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_shared_measures_are_read_not_recomputed(spark, small_dir):
    # Questions answered together read per-post engagement from one materialised table.
    from feedlens.plans import engagement, hashtags
    from feedlens.sources import Network

    net = Network.load(spark, small_dir, share_measures=True)
    for df in (engagement.engagement_per_post(net), hashtags.tag_engagement(net), engagement.segment_ranking(net)):
        assert "likes.parquet" not in plan_of(df)
    assert set(net.measures) == {"post_engagement"}
