"""Rankings of accounts by the engagement their posts receive.

Engagement received by a post is its distinct likers plus its comments; a
creator's is the sum over its posts. The trailing-window rankings count raw
like and comment rows since a calendar cutoff before ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, exact_ratio, months_before
from feedlens.operators import rank_by
from feedlens.plans.measures import engagement_received, received_counts
from feedlens.sources import Network


def _owners(net: Network) -> DataFrame:
    """Per creator with an account: summed engagement of its posts, with the username."""
    names = net.users.select(F.col("id").alias("user_id"), "username")
    return engagement_received(net).join(names, "user_id", "inner")


def creator_ranking(net: Network, rank_col: str = "user_rank") -> DataFrame:
    """Rank post owners by lifetime engagement received; ties share a rank, gaps follow.

    One row per account owning at least one post, highest engagement first.
    """
    ranked = rank_by(_owners(net), "total_engagement", rank_col)
    return ranked.select(
        "user_id", "username", "total_likes", "total_comments", "total_engagement", rank_col
    ).orderBy(F.col("total_engagement").desc(), F.col("user_id"))


def segment_ranking(net: Network) -> DataFrame:
    """The creator ranking with its rank column named ``ranks``."""
    return creator_ranking(net, rank_col="ranks")


def engagement_per_post(net: Network) -> DataFrame:
    """Engagement received per post for each account that has posted, exact to 2 decimals."""
    out = _owners(net).select(
        "user_id",
        "username",
        "total_engagement",
        "post_count",
        exact_ratio(F.col("total_engagement"), F.col("post_count"), 2).alias("average_engagement_per_post"),
    )
    return out.orderBy("user_id")


def recent_engagement_ranking(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Rank every account by like and comment rows received since ``as_of`` minus ``months``.

    The cutoff is inclusive and there is no upper bound: rows stamped after
    ``as_of`` still count. Accounts without such rows score 0.
    """
    users = net.users.select(F.col("id").alias("user_id"), "username")
    received = received_counts(net, as_of, months)
    scored = users.join(received, "user_id", "left").select(
        "user_id",
        "username",
        (F.coalesce("likes_received", F.lit(0)) + F.coalesce("comments_received", F.lit(0)))
        .cast("bigint")
        .alias("total_engagement"),
    )
    ranked = rank_by(scored, "total_engagement", "engagement_rank")
    return ranked.select("user_id", "username", "total_engagement", "engagement_rank").orderBy(
        "engagement_rank", "user_id"
    )


def recent_engagement_bounded(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Like and comment rows received in [``as_of`` minus ``months``, ``as_of``), ranked."""
    users = net.users.select(F.col("id").alias("user_id"))
    received = received_counts(net, as_of, months, until_as_of=True)
    scored = users.join(received, "user_id", "left").select(
        "user_id",
        F.coalesce("likes_received", F.lit(0)).cast("bigint").alias("likes_received"),
        F.coalesce("comments_received", F.lit(0)).cast("bigint").alias("comments_received"),
    )
    scored = scored.withColumn("total_engagement", F.col("likes_received") + F.col("comments_received"))
    return rank_by(scored, "total_engagement", "engagement_rank").select(
        "user_id", "likes_received", "comments_received", "total_engagement", "engagement_rank"
    )


def loyalty_ranking(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Rank every account by an unweighted sum of seven raw row counts.

    Since the cutoff (``as_of`` minus ``months``, inclusive, no upper bound):
    likes given, likes received, comments written, comments received, posts
    made. All time: followers and followings. A self-like counts as given and
    as received. All seven are folded into one aggregation keyed by account.
    """
    cutoff = months_before(as_of, months)

    def recent(df: DataFrame) -> DataFrame:
        return df.where(F.col("created_at") >= cutoff)

    posts = net.photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))

    def received(events: DataFrame) -> DataFrame:
        per_post = recent(events).where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        return per_post.join(posts, "photo_id", "inner").select(F.col("owner").alias("user_id"), "n")

    one = F.lit(1).cast("bigint").alias("n")
    parts = [
        recent(net.likes).select("user_id", one),
        received(net.likes),
        recent(net.comments).select("user_id", one),
        received(net.comments),
        recent(net.photos).select("user_id", one),
        net.follows.select(F.col("followee_id").alias("user_id"), one),
        net.follows.select(F.col("follower_id").alias("user_id"), one),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    totals = union.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("n").alias("score"))
    users = net.users.select(F.col("id").alias("user_id"), "username")
    scored = users.join(totals, "user_id", "left").select(
        "user_id", "username", F.coalesce("score", F.lit(0)).cast("bigint").alias("total_engagement")
    )
    ranked = rank_by(scored, "total_engagement", "engagement_rank")
    return ranked.select("user_id", "username", "total_engagement", "engagement_rank").orderBy(
        "engagement_rank", "user_id"
    )


# Age of a like after its post, as (band, upper bound in hours); the last band has no bound.
LATENCY_BANDS = [
    ("first hour", 1),
    ("first day", 24),
    ("first week", 24 * 7),
    ("first month", 24 * 30),
    ("later", None),
]


def like_latency_profile(net: Network) -> DataFrame:
    """How quickly posts collect their likes: like rows per band of time since the post went up.

    Band 0 holds likes stamped before their post; bands 1.. follow
    :data:`LATENCY_BANDS`, each from the previous bound (inclusive) to its own
    (exclusive). Likes without a time, of unknown posts or of posts without a
    time are left out. share is exact, rounded once to 4 decimals, of all banded
    likes. Every band appears, with 0 when empty. The like log is counted per
    (post, time) before the join that finds the post's time.
    """
    likes = (
        net.likes.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("photo_id", "created_at")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    posts = net.photos.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("created_at").alias("posted_at")
    )
    age = F.timestamp_diff("MICROSECOND", F.col("posted_at"), F.col("created_at"))
    band = F.when(age < 0, F.lit(0))
    for i, (_, hours) in enumerate(LATENCY_BANDS, start=1):
        band = band.when(age < F.lit(hours * 3_600_000_000) if hours else F.lit(True), F.lit(i))
    counted = (
        likes.join(posts, "photo_id")
        .groupBy(band.alias("band_order"))
        .agg(F.sum("rows").alias("like_rows"))
    )
    names = [("before post", 0)] + [(name, i) for i, (name, _) in enumerate(LATENCY_BANDS, start=1)]
    bands = net.spark.createDataFrame(names, "age_band string, band_order int")
    out = bands.join(counted, "band_order", "left").select(
        "age_band", "band_order", F.coalesce("like_rows", F.lit(0)).cast("bigint").alias("like_rows")
    )
    total = F.sum("like_rows").over(Window.partitionBy(F.lit(1)))
    return out.select(
        "age_band",
        F.col("band_order").cast("bigint").alias("band_order"),
        "like_rows",
        exact_ratio(F.col("like_rows"), total, 4).alias("share"),
    )
