"""Batch jobs: each reads the network tables stored under ``source`` and returns its result.

Every function takes ``(spark, source)`` and returns a lazy DataFrame; the
caller decides whether to collect it, write it, or explain it. Time-windowed
jobs use the network's reporting date :data:`feedlens.functions.DEFAULT_AS_OF`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions import DEFAULT_AS_OF
from feedlens.operators import scratch_dir
from feedlens.plans import (
    activity,
    approx,
    audience,
    campaigns,
    cleaning,
    cohorts,
    conversation,
    engagement,
    follows,
    forecast,
    hashtags,
    measures,
    quality,
    reach,
    recommend,
    reports,
    segments,
    snapshots,
    spam,
)
from feedlens.sources import Network, load_table
from feedlens.streaming import jobs as streams


def _net(spark: SparkSession, source: str) -> Network:
    return Network.load(spark, source)


# Tables read whole with their declared schemas.


def load_users(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "users")


def load_photos(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "photos")


def load_likes(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "likes")


def load_comments(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "comments")


def load_follows(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "follows")


def load_tags(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "tags")


def load_photo_tags(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "photo_tags")


def load_user_interactions(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "user_interactions")


# Missing-value audits, one per table.


def null_audit_users(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "users")


def null_audit_photos(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "photos")


def null_audit_likes(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "likes")


def null_audit_comments(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "comments")


def null_audit_follows(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "follows")


def null_audit_tags(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "tags")


def null_audit_photo_tags(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_table(_net(spark, source), "photo_tags")


# Other audits and cleaning.


def duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_audit(_net(spark, source))


def orphan_audit(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_audit(_net(spark, source))


def event_time_audit(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.event_time_audit(_net(spark, source), as_of)


def self_engagement_audit(spark: SparkSession, source: str) -> DataFrame:
    return quality.self_engagement_audit(_net(spark, source))


def tag_name_collisions(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_name_collisions(_net(spark, source))


def interaction_type_counts(spark: SparkSession, source: str) -> DataFrame:
    return quality.interaction_type_counts(_net(spark, source))


def relabel_interactions(spark: SparkSession, source: str) -> DataFrame:
    return quality.relabel_interactions(_net(spark, source))


def dedupe_likes(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.dedupe_likes(_net(spark, source))


def dedupe_follows(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.dedupe_follows(_net(spark, source))


def dedupe_interactions(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.dedupe_interactions(_net(spark, source))


def quarantine_likes(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cleaning.quarantine_likes(_net(spark, source), as_of)


# Shared measures.


def post_engagement(spark: SparkSession, source: str) -> DataFrame:
    return measures.post_engagement(_net(spark, source))


def post_audience(spark: SparkSession, source: str) -> DataFrame:
    return measures.post_audience(_net(spark, source))


def received_counts(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return measures.received_counts(_net(spark, source), as_of, 1)


def activity_counts(spark: SparkSession, source: str) -> DataFrame:
    return measures.activity_counts(_net(spark, source))


def follow_degrees(spark: SparkSession, source: str) -> DataFrame:
    return measures.follow_degrees(_net(spark, source))


# Activity.


def user_activity(spark: SparkSession, source: str) -> DataFrame:
    return activity.user_activity(_net(spark, source))


def user_activity_all(spark: SparkSession, source: str) -> DataFrame:
    return activity.user_activity_all(_net(spark, source))


def activity_histogram(spark: SparkSession, source: str) -> DataFrame:
    return activity.activity_histogram(_net(spark, source))


def never_liked(spark: SparkSession, source: str) -> DataFrame:
    return activity.never_liked(_net(spark, source))


def user_contributions(spark: SparkSession, source: str) -> DataFrame:
    return activity.user_contributions(_net(spark, source))


def inactive_users(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return activity.inactive_users(_net(spark, source), as_of, 3)


def last_activity_all(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return activity.last_activity_all(_net(spark, source), as_of)


def most_active_users(spark: SparkSession, source: str) -> DataFrame:
    return activity.most_active_users(_net(spark, source))


def user_profile(spark: SparkSession, source: str) -> DataFrame:
    return activity.user_profile(_net(spark, source))


# Engagement rankings.


def creator_ranking(spark: SparkSession, source: str) -> DataFrame:
    return engagement.creator_ranking(_net(spark, source))


def segment_ranking(spark: SparkSession, source: str) -> DataFrame:
    return engagement.segment_ranking(_net(spark, source))


def engagement_per_post(spark: SparkSession, source: str) -> DataFrame:
    return engagement.engagement_per_post(_net(spark, source))


def recent_engagement_ranking(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return engagement.recent_engagement_ranking(_net(spark, source), as_of, 1)


def recent_engagement_bounded(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return engagement.recent_engagement_bounded(_net(spark, source), as_of, 1)


def loyalty_ranking(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return engagement.loyalty_ranking(_net(spark, source), as_of, 1)


# Hashtags.


def tags_per_post(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tags_per_post(_net(spark, source))


def tags_per_post_all(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tags_per_post_all(_net(spark, source))


def best_tags_per_user(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.best_tags_per_user(_net(spark, source))


def tag_reach_ranking(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_reach_ranking(_net(spark, source))


def most_liked_tags(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.most_liked_tags(_net(spark, source))


def tag_mean_likers(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_mean_likers(_net(spark, source))


def tag_engagement(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_engagement(_net(spark, source))


def tag_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_monthly_trend(_net(spark, source))


def tag_pairs(spark: SparkSession, source: str) -> DataFrame:
    return hashtags.tag_pairs(_net(spark, source))


# Who engages, with what, and how genuinely.


def follower_engagement_share(spark: SparkSession, source: str) -> DataFrame:
    return audience.follower_engagement_share(_net(spark, source))


def engagement_cube(spark: SparkSession, source: str) -> DataFrame:
    return audience.engagement_cube(_net(spark, source))


def coordinated_likes(spark: SparkSession, source: str) -> DataFrame:
    return spam.coordinated_likes(_net(spark, source))


def copied_comments(spark: SparkSession, source: str) -> DataFrame:
    return spam.copied_comments(_net(spark, source))


# Campaigns and forecasts.


def influencer_team(spark: SparkSession, source: str) -> DataFrame:
    return campaigns.influencer_team(_net(spark, source), 5)


def reengagement_digest(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return campaigns.reengagement_digest(_net(spark, source), as_of)


def quiet_accounts_forecast(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The chance that each active account does nothing in the three months after ``as_of``, which may be today."""
    return forecast.quiet_probability(_net(spark, source), as_of)


def churn_forecast(spark: SparkSession, source: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """The same forecast for a past date, beside what happened."""
    return forecast.churn_forecast(_net(spark, source), as_of)


# Follow graph.


def follow_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    return follows.follow_leaderboard(_net(spark, source))


def follow_backs(spark: SparkSession, source: str) -> DataFrame:
    return follows.follow_backs(_net(spark, source))


def influencer_candidates(spark: SparkSession, source: str) -> DataFrame:
    return follows.influencer_candidates(_net(spark, source), 5)


def ambassador_candidates(spark: SparkSession, source: str) -> DataFrame:
    return follows.ambassador_candidates(_net(spark, source), 4)


def mutual_follows(spark: SparkSession, source: str) -> DataFrame:
    return follows.mutual_follows(_net(spark, source))


def follower_growth(spark: SparkSession, source: str) -> DataFrame:
    return follows.follower_growth(_net(spark, source))


def follow_reach(spark: SparkSession, source: str) -> DataFrame:
    return reach.follow_reach(_net(spark, source))


def follow_suggestions(spark: SparkSession, source: str) -> DataFrame:
    return follows.follow_suggestions(_net(spark, source), 10)


def follower_pagerank(spark: SparkSession, source: str) -> DataFrame:
    return follows.follower_pagerank(_net(spark, source))


def mutual_follow_components(spark: SparkSession, source: str) -> DataFrame:
    return follows.mutual_follow_components(_net(spark, source))


# Time and cohorts.


def monthly_active_users(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.monthly_active_users(_net(spark, source))


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.retention_cohorts(_net(spark, source))


def like_latency_profile(spark: SparkSession, source: str) -> DataFrame:
    return engagement.like_latency_profile(_net(spark, source))


def creator_return_rate(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.creator_return_rate(_net(spark, source))


def comment_thread_depth(spark: SparkSession, source: str) -> DataFrame:
    return conversation.comment_thread_depth(_net(spark, source))


def engagement_by_posting_hour(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.engagement_by_posting_hour(_net(spark, source))


def signup_cohort_engagement(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.signup_cohort_engagement(_net(spark, source))


def activity_engagement_correlation(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.activity_engagement_correlation(_net(spark, source))


def user_segments(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.user_segments(_net(spark, source))


def user_segments_kmeans(spark: SparkSession, source: str) -> DataFrame:
    return segments.user_segments_kmeans(_net(spark, source))


def like_recommendations(spark: SparkSession, source: str) -> DataFrame:
    return recommend.like_recommendations(_net(spark, source))


def recommendation_hit_rate(spark: SparkSession, source: str) -> DataFrame:
    return recommend.recommendation_hit_rate(_net(spark, source))


# Approximate answers.


def approx_distinct_likers_per_tag(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_distinct_likers_per_tag(_net(spark, source))


def approx_engagement_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_engagement_quantiles(_net(spark, source))


def approx_top_liked_posts(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_top_liked_posts(_net(spark, source))


# Streams. Each run lands in fresh folders under the session's checkpoint folder.


def stream_hourly_post_likes(spark: SparkSession, source: str) -> DataFrame:
    work = scratch_dir(spark, "hourly-post-likes")
    return streams.run_hourly_post_likes(spark, source, f"{work}/table", f"{work}/checkpoint")


def stream_trending_tags(spark: SparkSession, source: str) -> DataFrame:
    work = scratch_dir(spark, "trending-tags")
    return streams.run_trending_tags(spark, source, f"{work}/table", f"{work}/checkpoint")


def stream_user_sessions(spark: SparkSession, source: str) -> DataFrame:
    work = scratch_dir(spark, "user-sessions")
    return streams.run_user_sessions(spark, source, f"{work}/table", f"{work}/checkpoint")


def stream_dedupe_interactions(spark: SparkSession, source: str) -> DataFrame:
    work = scratch_dir(spark, "dedupe-interactions")
    return streams.run_dedupe_interactions(spark, source, f"{work}/table", f"{work}/checkpoint")


# Jobs that write tables. Each run writes under fresh folders of the session's checkpoint folder.


def daily_engagement_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Build every day, then rebuild the newest day on its own, and read the table back."""
    table = f"{scratch_dir(spark, 'daily-engagement')}/table"
    net = _net(spark, source)
    snapshots.write_daily_snapshot(net, table)
    newest = snapshots.read_daily_snapshot(spark, table).agg({"day": "max"}).first()[0]
    if newest is not None:
        snapshots.write_daily_snapshot(net, table, [newest])
    return snapshots.read_daily_snapshot(spark, table)


def objective_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.objective_report(spark, source, scratch_dir(spark, "objective-report"), DEFAULT_AS_OF)


def subjective_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.subjective_report(spark, source, scratch_dir(spark, "subjective-report"), DEFAULT_AS_OF)


def clean_network(spark: SparkSession, source: str) -> DataFrame:
    work = scratch_dir(spark, "clean-network")
    return cleaning.clean_network(_net(spark, source), f"{work}/clean", f"{work}/held-back")
