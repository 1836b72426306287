"""Who engages: followers or strangers, and which sign-up months, hashtags and weekdays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import year_month
from feedlens.operators import join_in_parts
from feedlens.operators.lineage import landed
from feedlens.operators.relational import PAIRS_AT_ONCE
from feedlens.sources import Network


def follower_engagement_share(net: Network) -> DataFrame:
    """Per creator, likes and comments received from itself, from followers, from later followers and from others.

    An actor is a follower if any of its follows rows is dated at or before the
    event, a later follower if all are dated after it. ``follower_share`` leaves
    out the creator's own engagement and is NULL without any other.

    Only an actor's first follow of a creator matters, so an event meets at
    most one row. Both sides of that join are read from files, which lets
    adaptive execution split the events of a celebrity's most active fans.
    """
    accounts = net.users.select(F.col("id").alias("owner_id")).distinct()
    posts = net.photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id")).join(accounts, "owner_id", "left_semi")
    events = net.likes.select("user_id", "photo_id", "created_at").unionByName(net.comments.select("user_id", "photo_id", "created_at"))
    events = events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).join(posts, "photo_id")
    # Equal events of an actor count together from here on.
    events = landed(events.groupBy("owner_id", "user_id", "created_at").agg(F.count(F.lit(1)).alias("events")), "events-by-actor")
    follows = net.follows.where(F.col("follower_id").isNotNull() & F.col("created_at").isNotNull())
    first = follows.groupBy(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("owner_id")).agg(F.min("created_at").alias("followed_at"))
    told_apart = events.join(landed(first, "first-follows"), ["user_id", "owner_id"], "left")
    kind = (
        F.when(F.col("user_id") == F.col("owner_id"), "own")
        .when(F.col("followed_at") <= F.col("created_at"), "from_followers")
        .when(F.col("followed_at").isNotNull(), "from_later_followers")
        .otherwise("from_others")
    )
    kinds = ["own", "from_followers", "from_later_followers", "from_others"]
    counts = told_apart.withColumn("kind", kind).groupBy("owner_id").agg(*[F.sum(F.when(F.col("kind") == k, F.col("events"))).alias(k) for k in kinds])
    filled = posts.select("owner_id").distinct().join(counts, "owner_id", "left").na.fill(0, kinds)
    others = F.col("from_followers") + F.col("from_later_followers") + F.col("from_others")
    return filled.select(
        F.col("owner_id").alias("user_id"), *kinds, F.when(others > 0, F.col("from_followers") / others).alias("follower_share")
    )


def _subtotals(people: DataFrame, with_tags: bool) -> DataFrame:
    """Events per subset of sign-up month and weekday (and per tag, with tags) from rows per person.

    Spark first adds up each person's events within every group, so that the
    second step counts distinct likers without keeping sets of them.
    """
    fixed = ["tag_id"] if with_tags else []
    sets = [[*used, *fixed, "user_id"] for used in (["signup_month", "weekday"], ["signup_month"], ["weekday"], [])]
    persons = people.groupingSets([[F.col(c) for c in s] for s in sets], "signup_month", "weekday", *fixed, "user_id").agg(
        (F.grouping("signup_month") == 0).alias("by_month"),
        (F.grouping("weekday") == 0).alias("by_weekday"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
    )
    groups = persons.groupBy("by_month", "by_weekday", "signup_month", "weekday", *fixed).agg(
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("comments").cast("bigint").alias("comments"),
        F.count(F.when(F.col("likes") > 0, F.col("user_id"))).cast("bigint").alias("likers"),
    )
    tag_id = F.col("tag_id") if with_tags else F.lit(None).cast("bigint")
    return groups.select(
        "by_month", F.lit(with_tags).alias("by_tag"), "by_weekday", "signup_month", tag_id.alias("tag_id"), "weekday", "likes", "comments", "likers"
    )


def engagement_cube(net: Network) -> DataFrame:
    """Likes, comments and distinct likers by sign-up month of the actor, hashtag and weekday, with every subtotal.

    ``by_month``, ``by_tag`` and ``by_weekday`` tell which of the three a row is
    grouped by; a NULL under one of those is an unknown month or an untagged
    post. An event with several hashtags is in each of their rows, but counts
    once wherever hashtags aren't told apart. Weekdays run from 1, Monday.
    """
    day = (F.weekday("created_at") + 1).cast("bigint").alias("weekday")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    likes = net.likes.where(F.col("created_at").isNotNull()).select("user_id", "photo_id", day, one.alias("likes"), none.alias("comments"))
    comments = net.comments.where(F.col("created_at").isNotNull()).select("user_id", "photo_id", day, none.alias("likes"), one.alias("comments"))
    months = net.users.select(F.col("id").alias("user_id"), year_month(F.col("created_at")).alias("signup_month"))
    events = likes.unionByName(comments).groupBy("user_id", "photo_id", "weekday").agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    events = landed(events.join(months, "user_id", "left"), "weekday-events")
    links = landed(net.photo_tags.select("photo_id", "tag_id").distinct(), "hashtag-links")
    # Every pair becomes a row in each of four subtotals.
    tagged = join_in_parts(events, links, "photo_id", "left", PAIRS_AT_ONCE // 4)
    return _subtotals(events, with_tags=False).unionByName(_subtotals(tagged, with_tags=True))
