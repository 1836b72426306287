"""What accounts do: posts made, likes given, comments written, and when.

All per-account activity comes from one union of the three event tables,
aggregated once by account (see :func:`feedlens.plans.measures.activity_by_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, months_before, ntz, year_month
from feedlens.operators import cut, not_in, rows_at_max
from feedlens.plans.measures import (
    activity_by_id,
    activity_counts,
    audience_received,
    engagement_received,
    follow_degrees,
    received_counts,
)
from feedlens.sources import Network


def user_activity(net: Network) -> DataFrame:
    """Comments written, likes given and posts made, for accounts that did all three."""
    counts = activity_counts(net).where(
        (F.col("posts") > 0) & (F.col("likes_given") > 0) & (F.col("comments_written") > 0)
    )
    return counts.select(
        "user_id",
        F.col("comments_written").alias("total_comments"),
        F.col("likes_given").alias("total_likes"),
        F.col("posts").alias("total_posts"),
    )


def user_activity_all(net: Network) -> DataFrame:
    """Posts, likes given and comments written for every account, with how many kinds are non-zero."""
    counts = activity_counts(net)
    kinds = sum((F.col(c) > 0).cast("bigint") for c in ("posts", "likes_given", "comments_written"))
    return counts.select(
        "user_id",
        F.col("comments_written").alias("total_comments"),
        F.col("likes_given").alias("total_likes"),
        F.col("posts").alias("total_posts"),
        kinds.alias("active_kinds"),
    )


def activity_histogram(net: Network) -> DataFrame:
    """Accounts per band of total actions: 0, 1, 2-3, 4-7, ..., band b covering 2^(b-1)..2^b-1."""
    counts = activity_counts(net)
    actions = F.col("posts") + F.col("likes_given") + F.col("comments_written")
    # Band b >= 1 is the bit length of the action count.
    band = F.when(actions == 0, F.lit(0)).otherwise(F.floor(F.log2(actions)).cast("bigint") + 1)
    per_band = cut(counts.select(band.cast("bigint").alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("users")))
    total = per_band.agg(F.sum("users")).scalar()
    low = F.when(F.col("band") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("band") - 1))
    high = F.when(F.col("band") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("band")) - 1)
    return per_band.select(
        "band",
        low.cast("bigint").alias("low"),
        high.cast("bigint").alias("high"),
        F.col("users").cast("bigint").alias("users"),
        (F.col("users") / total).cast("double").alias("share"),
    )


def never_liked(net: Network) -> DataFrame:
    """Accounts whose id is not among the likers, under SQL ``NOT IN`` NULL rules."""
    return not_in(net.users, "id", net.likes, "user_id").select("id", "username")


def user_contributions(net: Network) -> DataFrame:
    """Comments written, likes given and hashtag links on own posts, for accounts with all three."""
    links_per_post = net.photo_tags.groupBy("photo_id").agg(F.count(F.lit(1)).alias("links"))
    posts = net.photos.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_id"), "user_id")
    links = (
        links_per_post.join(posts, "photo_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("links").cast("bigint").alias("total_photo_tags"))
    )
    counts = activity_counts(net).where((F.col("likes_given") > 0) & (F.col("comments_written") > 0))
    return counts.join(links, "user_id", "inner").select(
        "user_id",
        F.col("comments_written").alias("total_comments"),
        F.col("likes_given").alias("total_likes"),
        "total_photo_tags",
    )


def _latest_three(net: Network) -> DataFrame:
    acts = activity_by_id(net)
    users = net.users.select(F.col("id").alias("user_id"), "username")
    return users.join(acts, "user_id", "left")


def inactive_users(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Accounts that have liked, commented and posted, none of it since ``as_of`` minus ``months``.

    An account missing any of the three kinds (or having only NULL times for
    one) is left out, as is one whose latest act is at or after the cutoff;
    acts stamped after ``as_of`` count as recent.
    """
    last = _latest_three(net).where(
        F.col("last_like").isNotNull() & F.col("last_comment").isNotNull() & F.col("last_post").isNotNull()
    )
    last = last.withColumn("last_activity", F.greatest("last_like", "last_comment", "last_post"))
    return last.where(F.col("last_activity") < months_before(as_of, months)).select(
        F.col("user_id").alias("id"), "username", "last_activity"
    )


def last_activity_all(net: Network, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest like, comment and post time of every account and whole days of silence at ``as_of``."""
    last = _latest_three(net).withColumn("last_activity", F.greatest("last_like", "last_comment", "last_post"))
    micros = F.timestamp_diff("MICROSECOND", F.col("last_activity"), ntz(as_of))
    idle = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return last.select("user_id", "last_like", "last_comment", "last_post", "last_activity", idle.alias("idle_days"))


def most_active_users(net: Network) -> DataFrame:
    """Accounts tied for the most posts + likes given + comments written, with sign-up month."""
    counts = activity_counts(net)
    users = net.users.select(F.col("id").alias("user_id"), "username", "created_at")
    scored = users.join(counts, "user_id", "left").select(
        F.col("user_id").alias("id"),
        "username",
        year_month(F.col("created_at")).alias("account_date"),
        (F.coalesce("posts", F.lit(0)) + F.coalesce("likes_given", F.lit(0)) + F.coalesce("comments_written", F.lit(0)))
        .cast("bigint")
        .alias("engagement"),
    )
    return rows_at_max(scored, "engagement")


def user_profile(net: Network) -> DataFrame:
    """One wide row per account: activity given, engagement received, follow counts, last act."""
    acts = activity_by_id(net)
    received = received_counts(net, months=None)
    engagement = engagement_received(net).select("user_id", F.col("total_engagement").alias("engagement_received"))
    audience = audience_received(net)
    degrees = follow_degrees(net)
    users = net.users.select(F.col("id").alias("user_id"), "username")
    out = (
        users.join(acts, "user_id", "left")
        .join(received, "user_id", "left")
        .join(engagement, "user_id", "left")
        .join(audience, "user_id", "left")
        .join(degrees, "user_id", "left")
    )
    counted = [
        "posts",
        "likes_given",
        "comments_written",
        "likes_received",
        "comments_received",
        "engagement_received",
        "audience_received",
        "followers",
        "followings",
    ]
    return out.select(
        "user_id",
        "username",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counted],
        F.greatest("last_like", "last_comment", "last_post").alias("last_activity"),
    )
