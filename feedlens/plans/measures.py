"""Per-post and per-account measures that the rankings and reports build on.

Each event table is aggregated on its own before any join, so a post with
millions of likes and thousands of comments never forms their product; the
aggregations are two-phase (map-side partial, then final), which also flattens
hot posts and hot accounts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, months_before
from feedlens.operators import cut
from feedlens.sources import Network


def _shared(net: Network, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()``, materialised once per network when it shares measures, lazily otherwise."""
    if not net.share_measures:
        return build()
    if name not in net.measures:
        net.measures[name] = cut(build())
    return net.measures[name]


def _likers_per_post(net: Network) -> DataFrame:
    return (
        net.likes.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count_distinct("user_id").alias("like_count"))
    )


def post_engagement(net: Network) -> DataFrame:
    """Per post: distinct likers plus distinct comments received; 0 for posts without events.

    Comment ids are unique, so counting them per post counts distinct comments.
    """
    return _shared(net, "post_engagement", lambda: _post_engagement(net))


def _post_engagement(net: Network) -> DataFrame:
    comments = (
        net.comments.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count("id").alias("comment_count"))
    )
    posts = net.photos.select(F.col("id").alias("photo_id"), "user_id")
    out = posts.join(_likers_per_post(net), "photo_id", "left").join(comments, "photo_id", "left")
    like_count = F.coalesce("like_count", F.lit(0)).cast("bigint")
    comment_count = F.coalesce("comment_count", F.lit(0)).cast("bigint")
    return out.select(
        "photo_id",
        "user_id",
        like_count.alias("like_count"),
        comment_count.alias("comment_count"),
        (like_count + comment_count).alias("total_engagement"),
    )


def post_audience(net: Network) -> DataFrame:
    """Per post: distinct likers plus distinct commenters; one person doing both counts twice."""
    return _shared(net, "post_audience", lambda: _post_audience(net))


def _post_audience(net: Network) -> DataFrame:
    likers = (
        net.likes.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count_distinct("user_id").alias("likers"))
    )
    commenters = (
        net.comments.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count_distinct("user_id").alias("commenters"))
    )
    posts = net.photos.select(F.col("id").alias("photo_id"), "user_id")
    out = posts.join(likers, "photo_id", "left").join(commenters, "photo_id", "left")
    lk = F.coalesce("likers", F.lit(0)).cast("bigint")
    cm = F.coalesce("commenters", F.lit(0)).cast("bigint")
    return out.select("photo_id", "user_id", lk.alias("likers"), cm.alias("commenters"), (lk + cm).alias("audience"))


def audience_received(net: Network) -> DataFrame:
    """Per non-NULL owner: sum of :func:`post_audience` over the owner's posts."""
    return (
        post_audience(net)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("audience").cast("bigint").alias("audience_received"))
    )


def engagement_received(net: Network) -> DataFrame:
    """Per non-NULL owner: summed likers, comments and engagement, and the post count."""
    return (
        post_engagement(net)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("like_count").cast("bigint").alias("total_likes"),
            F.sum("comment_count").cast("bigint").alias("total_comments"),
            F.sum("total_engagement").cast("bigint").alias("total_engagement"),
            F.count(F.lit(1)).cast("bigint").alias("post_count"),
        )
    )


def _rows_per_post(events: DataFrame, name: str) -> DataFrame:
    return events.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(F.count(F.lit(1)).alias(name))


def received_counts(
    net: Network, as_of: str = DEFAULT_AS_OF, months: int | None = 1, until_as_of: bool = False
) -> DataFrame:
    """Per distinct non-NULL owner: raw like and comment rows received on its posts.

    With ``months`` set, only rows with time at or after ``as_of`` minus that many
    calendar months count; ``until_as_of`` also drops rows stamped at or after
    ``as_of``. Counting per post first keeps a viral post to one row before the
    join that finds its owner.
    """

    def window(events: DataFrame) -> DataFrame:
        if months is None:
            return events
        keep = F.col("created_at") >= months_before(as_of, months)
        if until_as_of:
            keep = keep & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
        return events.where(keep)

    likes = _rows_per_post(window(net.likes), "likes_received")
    comments = _rows_per_post(window(net.comments), "comments_received")
    posts = net.photos.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_id"), "user_id")
    per_post = posts.join(likes, "photo_id", "left").join(comments, "photo_id", "left")
    return per_post.groupBy("user_id").agg(
        F.coalesce(F.sum("likes_received"), F.lit(0)).cast("bigint").alias("likes_received"),
        F.coalesce(F.sum("comments_received"), F.lit(0)).cast("bigint").alias("comments_received"),
    )


def activity_events(net: Network) -> DataFrame:
    """All acts of an account as (user_id, kind, created_at): ``post``, ``like`` or ``comment``."""
    posts = net.photos.select("user_id", F.lit("post").alias("kind"), "created_at")
    likes = net.likes.select("user_id", F.lit("like").alias("kind"), "created_at")
    comments = net.comments.select("user_id", F.lit("comment").alias("kind"), "created_at")
    return posts.unionByName(likes).unionByName(comments)


def activity_by_id(net: Network) -> DataFrame:
    """Per acting id (whether or not it is an account): raw posts, likes and comments, latest times."""
    return _shared(net, "activity_by_id", lambda: _activity_by_id(net))


def _activity_by_id(net: Network) -> DataFrame:
    kind = F.col("kind")
    return (
        activity_events(net)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(kind == "post").cast("bigint").alias("posts"),
            F.count_if(kind == "like").cast("bigint").alias("likes_given"),
            F.count_if(kind == "comment").cast("bigint").alias("comments_written"),
            F.max(F.when(kind == "like", F.col("created_at"))).alias("last_like"),
            F.max(F.when(kind == "comment", F.col("created_at"))).alias("last_comment"),
            F.max(F.when(kind == "post", F.col("created_at"))).alias("last_post"),
        )
    )


def activity_counts(net: Network) -> DataFrame:
    """Per account: all-time posts made, likes given and comments written, raw rows, 0 when none."""
    users = net.users.select(F.col("id").alias("user_id"))
    acts = activity_by_id(net)
    out = users.join(acts, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", "likes_given", "comments_written")],
    )


def follow_degrees_by_id(net: Network, count_null_followers: bool = True) -> DataFrame:
    """Per id on either end of an edge: ``followers`` (in-degree) and ``followings`` (out-degree).

    Raw rows: repeats and self-follows count. With ``count_null_followers``
    false, edges with a NULL follower are left out of the in-degree.
    """
    incoming = net.follows
    if not count_null_followers:
        incoming = incoming.where(F.col("follower_id").isNotNull())
    edges = incoming.select(F.col("followee_id").alias("user_id"), F.lit(True).alias("incoming")).unionByName(
        net.follows.select(F.col("follower_id").alias("user_id"), F.lit(False).alias("incoming"))
    )
    return (
        edges.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if("incoming").cast("bigint").alias("followers"),
            F.count_if(~F.col("incoming")).cast("bigint").alias("followings"),
        )
    )


def follow_degrees(net: Network) -> DataFrame:
    """Per account: all-time follower and following counts from the raw edge rows, 0 when none."""
    users = net.users.select(F.col("id").alias("user_id"))
    out = users.join(follow_degrees_by_id(net), "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
        F.coalesce("followings", F.lit(0)).cast("bigint").alias("followings"),
    )


def follower_counts(net: Network) -> DataFrame:
    """Per account: follows rows pointing at it with a known follower, 0 when none."""
    counts = (
        net.follows.where(F.col("follower_id").isNotNull())
        .groupBy(F.col("followee_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("follower_count"))
    )
    users = net.users.select(F.col("id").alias("user_id"), "username")
    out = users.join(counts, "user_id", "left")
    return out.select("user_id", "username", F.coalesce("follower_count", F.lit(0)).cast("bigint").alias("follower_count"))
