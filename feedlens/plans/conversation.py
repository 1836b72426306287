"""Conversation on posts: how deep the comment threads go, as opposed to how many people they reach.

A post whose commenters come back to comment again, or whose owner answers,
holds a conversation; a post with many one-off comments only has reach.
Comments are counted per (post, author) first, so a viral post's thread is
reduced inside each map task before anything is shuffled by post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import exact_ratio
from feedlens.sources import Network


def comment_thread_depth(net: Network) -> DataFrame:
    """Per post: comments, distinct commenters, commenters who came back, and the owner's replies.

    Columns: photo_id, user_id (the owner), comments (comment rows with a known
    id), commenters (distinct known authors), repeat_commenters (authors with
    two or more comments on the post), owner_comments (comments by the owner on
    its own post) and comments_per_commenter (exact, 2 decimals; NULL without
    commenters). Every post appears, with zeros when it has no comments;
    comments on posts missing from the posts table are left out.
    """
    comments = net.comments.where(F.col("photo_id").isNotNull() & F.col("id").isNotNull())
    per_author = comments.groupBy("photo_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("user_id").isNotNull()
    per_post = per_author.groupBy("photo_id").agg(
        F.sum("n").alias("comments"),
        F.count_if(known).alias("commenters"),
        F.count_if(known & (F.col("n") >= 2)).alias("repeat_commenters"),
    )
    posts = net.photos.where(F.col("id").isNotNull()).select(F.col("id").alias("photo_id"), "user_id")
    # The owner's own (post, author) row, found by the whole pair so a busy post is no hot key.
    by_owner = per_author.join(posts, ["photo_id", "user_id"], "left_semi").select(
        "photo_id", F.col("n").alias("owner_comments")
    )
    out = posts.join(per_post, "photo_id", "left").join(by_owner, "photo_id", "left")
    zero = F.lit(0).cast("bigint")
    comments_col = F.coalesce(F.col("comments").cast("bigint"), zero)
    commenters_col = F.coalesce(F.col("commenters").cast("bigint"), zero)
    return out.select(
        "photo_id",
        "user_id",
        comments_col.alias("comments"),
        commenters_col.alias("commenters"),
        F.coalesce(F.col("repeat_commenters").cast("bigint"), zero).alias("repeat_commenters"),
        F.coalesce(F.col("owner_comments").cast("bigint"), zero).alias("owner_comments"),
        exact_ratio(comments_col, commenters_col, 2).alias("comments_per_commenter"),
    )
