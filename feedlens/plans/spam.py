"""Signs of automated engagement: accounts that like in step, and comments pasted under many posts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.lineage import landed
from feedlens.sources import Network

# White space as Unicode defines it, in the notation of Java's regular expressions.
BLANK, SOLID = r"\p{IsWhite_Space}", r"[^\p{IsWhite_Space}]"


def _meetings(earlier: DataFrame, later: DataFrame, minutes: int) -> DataFrame:
    """Likes of one post by two accounts, the second at most ``minutes`` after the first.

    Both inputs have ``photo_id``, ``user_id``, ``at``, ``slot`` and ``visits``. Likes that
    close lie in the same stretch of ``minutes`` or in two that follow each
    other, so the join has one key per post and stretch, not one per post.
    """
    first = earlier.select("photo_id", F.col("user_id").alias("x"), F.col("at").alias("x_at"), F.col("visits").alias("x_visits"), F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    second = later.select("photo_id", F.col("user_id").alias("y"), F.col("at").alias("y_at"), F.col("visits").alias("y_visits"), "slot")
    wait = F.timestamp_diff("MICROSECOND", F.col("x_at"), F.col("y_at"))
    met = first.join(second, ["photo_id", "slot"]).where((F.col("x") != F.col("y")) & wait.between(0, minutes * 60_000_000))
    return met.select(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"), "photo_id", "x_at", "y_at", F.least("x_visits", "y_visits").alias("visits"))


def _able_to_meet(likes: DataFrame, min_posts: int) -> DataFrame:
    """The likes with another one in their stretch or a neighbouring one, of accounts with ``min_posts`` posts of such likes.

    All others can't be part of a pair. Most accounts go here, before likes are paired.
    """
    near = F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot")
    company = likes.groupBy("photo_id", "slot").agg(F.count(F.lit(1)).alias("n")).select("photo_id", near, "n")
    company = company.groupBy("photo_id", "slot").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    joined = landed(likes.join(company, ["photo_id", "slot"], "left_semi"), "accompanied-likes")
    posts = joined.select("user_id", "photo_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return joined.join(posts.where(F.col("posts") >= min_posts), "user_id", "left_semi")


def _per_pair(met: DataFrame) -> DataFrame:
    # Dealt by pair once, so that neither grouping moves the meetings again.
    per_post = met.repartition("user_a", "user_b").groupBy("user_a", "user_b", "photo_id").agg(
        F.min("x_at").alias("first_at"), F.max("y_at").alias("last_at"), F.max("visits").alias("visits")
    )
    return per_post.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("posts"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.max("visits").alias("visits")
    )


def coordinated_likes(net: Network, minutes: int = 5, min_posts: int = 3) -> DataFrame:
    """Pairs of accounts that liked at least ``min_posts`` of the same posts within ``minutes`` of each other.

    ``posts`` counts those posts; ``first_at`` and ``last_at`` span the likes concerned.

    On a viral post nearly everybody likes close to somebody else. A pair that
    meets on ``min_posts`` posts must meet outside the ``min_posts - 1`` most
    crowded ones too. So pairs are first looked for without those posts. Only
    pairs found there are looked up in them, and only if the crowded posts that
    both liked (``visits``, at most) can make up for what is missing. No pair is lost.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("created_at")) / (minutes * 60_000_000))
    likes = net.likes.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    likes = landed(likes.select("photo_id", "user_id", F.col("created_at").alias("at"), slot.cast("bigint").alias("slot")).distinct(), "timed-likes")
    likes = landed(_able_to_meet(likes, min_posts), "able-likes")
    crowds = likes.groupBy("photo_id", "slot").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("photo_id").agg(F.sum(F.col("n") * F.col("n")).alias("crowd"))
    # At most min_posts - 1 ids reach the driver.
    crowded = [r.photo_id for r in crowds.orderBy(F.desc("crowd"), "photo_id").limit(min_posts - 1).collect()]
    inside = F.col("photo_id").isin(crowded) if crowded else F.lit(False)
    busy = landed(likes.where(inside), "crowded-likes")
    visits = busy.select("user_id", "photo_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    calm = landed(likes.where(~inside).join(visits, "user_id", "left").fillna(0, ["visits"]), "calm-likes")
    found = _per_pair(_meetings(calm, calm, minutes)).where(F.col("posts") + F.col("visits") >= min_posts)
    if crowded:
        found = landed(found, "like-pairs")
        a = busy.select("photo_id", F.col("user_id").alias("user_a"), F.col("at").alias("a_at"))
        b = busy.select("photo_id", F.col("user_id").alias("user_b"), F.col("at").alias("b_at"))
        wait = F.abs(F.timestamp_diff("MICROSECOND", F.col("a_at"), F.col("b_at")))
        met = found.where("visits > 0").select("user_a", "user_b", "visits").join(a, "user_a").join(b, ["photo_id", "user_b"]).where(wait <= minutes * 60_000_000)
        times = F.least("a_at", "b_at").alias("x_at"), F.greatest("a_at", "b_at").alias("y_at")
        found = found.unionByName(_per_pair(met.select("user_a", "user_b", "photo_id", *times, "visits")))
    counted = found.groupBy("user_a", "user_b").agg(
        F.sum("posts").cast("bigint").alias("posts"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return counted.where(F.col("posts") >= min_posts)


def _without_mentions(text: Column) -> Column:
    """``text`` without mentions, with single blanks and none at its ends."""
    bare = F.regexp_replace(text, f"(?<!{SOLID})@{SOLID}+", "")
    return F.trim(F.regexp_replace(bare, f"{BLANK}+", " "))


def _case_folder():
    # Built inside a function so the code ships to Python workers with the UDF,
    # without the package having to be installed there.
    def fold(values: pd.Series) -> pd.Series:
        return values.map(str.casefold)

    return F.pandas_udf(fold, T.StringType())


def copied_comments(net: Network) -> DataFrame:
    """Comment texts found under at least two posts, ignoring case, mentions and extra white space.

    Per reduced ``text``: the ``comments`` with it, their distinct ``authors``
    and ``posts``, and the earliest time. Texts of nothing but mentions and
    white space are ignored. Spark has no full Unicode case folding; Python
    does it, once per distinct text. Folding changes no white space and no @,
    so it may follow the other reductions.
    """
    reduced = net.comments.select(_without_mentions(F.col("comment_text")).alias("raw"), "user_id", "photo_id", "created_at").where("raw <> ''")
    # Counted before the join, so repeats under one post are a row there; files let Spark split a text pasted everywhere.
    facts = landed(reduced.groupBy("raw", "user_id", "photo_id").agg(F.count(F.lit(1)).alias("comments"), F.min("created_at").alias("first_at")), "comment-texts")
    texts = landed(facts.select("raw").distinct().withColumn("text", _case_folder()("raw")), "folded-texts")
    grouped = facts.join(texts, "raw").groupBy("text").agg(
        F.sum("comments").cast("bigint").alias("comments"),
        F.count_distinct("user_id").cast("bigint").alias("authors"),
        F.count_distinct("photo_id").cast("bigint").alias("posts"),
        F.min("first_at").alias("first_at"),
    )
    return grouped.where("posts >= 2")
