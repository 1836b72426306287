"""Post recommendations learned from the like history: popular posts, boosted by creator affinity.

Every post has a popularity, its distinct likers. An account's affinity to a
creator is the number of distinct posts of that creator it liked. A post p by
creator c is scored for account u as ``likers(p) * (1 + affinity(u, c))``, and
u gets the ``k`` best-scored posts it has not liked and does not own, ties to
the smaller post id.

The exact top ``k`` needs no scoring of every account against every post. A
post of a creator u never liked scores its bare popularity, and every post
scores at least that, so such a post can only make the list if it is among the
``k + liked(u) + own(u)`` most popular posts overall. At least ``k`` of these are
open to u, so the popularity of the last one, u's ``floor``, is a score that
every post on u's list reaches. For a fixed creator c the score rises with
popularity, so the posts of c that can make the list are among c's
``k + affinity(u, c)`` most popular (u liked ``affinity(u, c)`` of them), and c
can be left out for u if even its most popular post scores below the floor.
The candidates are exactly those positions, with no cap.

A candidate brings its creator's affinity along. One found only in the global
order counts without it: either u never liked its creator, or ``k`` better posts
of that creator are candidates too, and it can't make the list anyway.

Positions are asked for by equi-joins on (creator, position) and on the global
position. Every account asks for the first global positions, so the head of
the global order, a fixed number of rows, is broadcast, and only the rest is
shuffled. Positions are numbered with a range-partitioned sort that splits a
creator with a third of all posts over many tasks. The final top ``k`` per
account is a ``row_number`` filter that Spark limits per partition before the
shuffle, so a very active account never brings all its candidates to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import exact_ratio
from feedlens.operators import cut, position_in_group, position_overall, tasks_for
from feedlens.operators.lineage import landed
from feedlens.sources import Network

# Global positions up to this bound are joined by broadcast: each account asks for the first
# positions, so they are the hot keys, and this many rows of three integers is a fixed size.
BROADCAST_HEAD = 4096


def liked_pairs(net: Network) -> DataFrame:
    """Distinct (user_id, photo_id) pairs of the like log with a known post."""
    return net.likes.where(F.col("photo_id").isNotNull()).select("user_id", "photo_id").distinct()


def scored_posts(net: Network, liked: DataFrame) -> DataFrame:
    """Posts with a known owner, their distinct likers, and their place in the owner's and the global order."""
    posts = net.photos.where(F.col("id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id")
    )
    likers = liked.groupBy("photo_id").agg(F.count(F.lit(1)).alias("post_likers"))
    scored = posts.join(likers, "photo_id", "left").select(
        "photo_id",
        "owner_id",
        F.coalesce("post_likers", F.lit(0)).cast("bigint").alias("post_likers"),
    )
    popularity = [("post_likers", True), ("photo_id", False)]
    in_owner = position_in_group(scored, "owner_id", popularity, "owner_rank")
    return position_overall(in_owner, popularity, "global_rank")


def creator_affinity(liked: DataFrame, posts: DataFrame) -> DataFrame:
    """Per account and creator other than itself: distinct posts of the creator it liked."""
    history = liked.join(posts.select("photo_id", "owner_id"), "photo_id")
    return (
        history.where(F.col("owner_id") != F.col("user_id"))
        .groupBy("user_id", "owner_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("creator_likes"))
    )


def _positions(upto: DataFrame, name: str) -> DataFrame:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(upto))).alias(name)


def like_recommendations(net: Network, k: int = 10) -> DataFrame:
    """Up to ``k`` posts per account that has liked a post, best first.

    Columns: user_id, photo_id, owner_id (the creator), creator_likes (the
    account's affinity to the creator, 0 if none), post_likers (the post's
    distinct likers), score and position 1..k.
    """
    liked = landed(liked_pairs(net), "liked-posts")
    posts = landed(scored_posts(net, liked), "scored-posts")
    own = posts.groupBy(F.col("owner_id").alias("user_id")).agg(F.count(F.lit(1)).alias("own_posts"))
    accounts = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked_posts")).join(own, "user_id", "left")
    accounts = landed(accounts.select("user_id", (F.col("liked_posts") + F.coalesce("own_posts", F.lit(0)) + F.lit(k)).alias("upto")), "asked-positions")
    ranked = posts.select("global_rank", "photo_id", "owner_id", "post_likers")
    head = F.broadcast(ranked.where(F.col("global_rank") <= BROADCAST_HEAD))
    tail = ranked.where(F.col("global_rank") > BROADCAST_HEAD)

    def at_positions(asked: DataFrame) -> DataFrame:
        near, far = F.col("global_rank") <= BROADCAST_HEAD, F.col("global_rank") > BROADCAST_HEAD
        return asked.where(near).join(head, "global_rank").unionByName(asked.where(far).join(tail, "global_rank"))

    # An account that asks for more positions than there are posts has no floor.
    floors = at_positions(accounts.withColumnRenamed("upto", "global_rank")).select("user_id", F.col("post_likers").alias("floor"))
    best = posts.where("owner_rank = 1").select("owner_id", F.col("post_likers").alias("best_likers"))
    hopeful = (
        creator_affinity(liked, posts)
        .join(best, "owner_id")
        .join(floors, "user_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(0)))
        .where(F.col("best_likers") * (F.col("creator_likes") + 1) >= F.col("floor"))
    )
    hopeful = landed(hopeful.select("user_id", "owner_id", "creator_likes", "floor"), "creator-affinities")
    by_creator = (
        hopeful.withColumn("upto", F.col("creator_likes") + F.lit(k))
        .select("user_id", "owner_id", "creator_likes", "floor", _positions("upto", "owner_rank"))
        # A few bytes per post on disk are many in a hash table, so the posts are not broadcast.
        .join(posts.select("owner_id", "owner_rank", "photo_id", "post_likers").hint("merge"), ["owner_id", "owner_rank"])
        .where(F.col("post_likers") * (F.col("creator_likes") + 1) >= F.col("floor"))
    )
    overall = at_positions(accounts.select("user_id", _positions("upto", "global_rank"))).withColumn("creator_likes", F.lit(0).cast("bigint"))

    columns = ["user_id", "photo_id", "owner_id", "post_likers", "creator_likes"]
    tasks = tasks_for(liked.sparkSession, accounts.agg(F.sum("upto")).first()[0] or 0)
    candidates = (
        by_creator.select(*columns)
        .unionByName(overall.where(F.col("owner_id") != F.col("user_id")).select(*columns))
        .repartition(tasks, "user_id", "photo_id")
        .groupBy("user_id", "photo_id")
        .agg(*[F.max(c).alias(c) for c in columns[2:]])
        .join(liked, ["user_id", "photo_id"], "left_anti")
        .withColumn("score", F.col("post_likers") * (F.col("creator_likes") + F.lit(1)))
    )
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("photo_id"))
    top = candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return top.select(
        "user_id",
        "photo_id",
        "owner_id",
        "creator_likes",
        "post_likers",
        F.col("score").cast("bigint").alias("score"),
        F.col("position").cast("bigint").alias("position"),
    )


def recommendation_hit_rate(net: Network, k: int = 10) -> DataFrame:
    """Held-out accuracy of :func:`like_recommendations`, next to a most-liked-posts baseline.

    For every account with at least two distinct liked posts (with a known
    time), the post it liked last (first like time, then post id) is held out:
    all its rows for that post are removed, recommendations are made from the
    rest of the log, and a hit is the held-out post among the account's ``k``
    recommendations. The baseline hit is the held-out post among the ``k``
    posts with the most distinct likers in the remaining log (ties to the
    smaller id). One row: accounts evaluated, accounts that got any
    recommendation, hits of each, and both hit rates (exact, 4 decimals).
    """
    timed = net.likes.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
    firsts = timed.groupBy("user_id", "photo_id").agg(F.min("created_at").alias("first_at"))
    latest = firsts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("liked_posts"),
        F.max_by("photo_id", F.struct("first_at", "photo_id")).alias("held_out"),
    )
    # One row per account and k per account: both are read several times below, so they are
    # materialised once instead of being recomputed from the like log for every count.
    held = cut(latest.where(F.col("liked_posts") >= 2).select("user_id", F.col("held_out").alias("photo_id")))
    training = net.likes.join(held, ["user_id", "photo_id"], "left_anti")
    train_net = Network.of(net.spark, likes=training, photos=net.photos)
    recs = cut(like_recommendations(train_net, k).select("user_id", "photo_id"))
    recommended = recs.select("user_id").distinct()
    hits = held.join(recs, ["user_id", "photo_id"], "left_semi")
    popular = (
        liked_pairs(train_net)
        .groupBy("photo_id")
        .agg(F.count(F.lit(1)).alias("likers"))
        .orderBy(F.col("likers").desc(), F.col("photo_id"))
        .limit(k)
    )
    # The baseline list holds exactly k rows, so broadcasting it is bounded.
    popular_hits = held.join(F.broadcast(popular.select("photo_id")), "photo_id", "left_semi")
    evaluated = held.agg(F.count(F.lit(1)).alias("evaluated")).scalar()
    with_recs = held.join(recommended, "user_id", "left_semi").agg(F.count(F.lit(1))).scalar()
    hit_count = hits.agg(F.count(F.lit(1))).scalar()
    popular_count = popular_hits.agg(F.count(F.lit(1))).scalar()
    return net.spark.range(1).select(
        evaluated.cast("bigint").alias("accounts_evaluated"),
        with_recs.cast("bigint").alias("accounts_with_recommendations"),
        hit_count.cast("bigint").alias("hits"),
        popular_count.cast("bigint").alias("popular_hits"),
        exact_ratio(hit_count, evaluated, 4).alias("hit_rate"),
        exact_ratio(popular_count, evaluated, 4).alias("popular_hit_rate"),
    )
