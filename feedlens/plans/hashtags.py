"""Hashtag performance: usage, reach, engagement and trends per tag.

Reach counts people, not events, so it is computed from de-duplicated
(post, person) pairs joined to the post-to-tag bridge, never summed over posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import exact_ratio, fold_tag_name, month_start, scaled_round
from feedlens.operators import dense_rank_by, join_in_parts, rows_at_max
from feedlens.operators.lineage import landed
from feedlens.plans.measures import post_engagement
from feedlens.sources import Network


def _bridge(net: Network) -> DataFrame:
    """Distinct (photo_id, tag_id) links; repeated bridge rows collapse."""
    return net.photo_tags.select("photo_id", "tag_id").where(
        F.col("photo_id").isNotNull() & F.col("tag_id").isNotNull()
    ).distinct()


def _people_per_tag(links: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Distinct non-NULL actors per tag over events naming any post linked to the tag."""
    pairs = events.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "photo_id", "user_id"
    ).distinct()
    return (
        join_in_parts(landed(pairs, name), links, "photo_id")
        .select("tag_id", "user_id")
        .distinct()
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def tags_per_post(net: Network) -> DataFrame:
    """Mean distinct tags per tagged post, exact, rounded once to 2 decimals; NULL when untagged."""
    per_post = _bridge(net).groupBy("photo_id").agg(F.count(F.lit(1)).alias("tags"))
    totals = per_post.agg(F.sum("tags").alias("links"), F.count(F.lit(1)).alias("posts"))
    return totals.select(exact_ratio(F.col("links"), F.col("posts"), 2).alias("avg_tags_per_post"))


def tags_per_post_all(net: Network) -> DataFrame:
    """Mean distinct tags over all posts, untagged ones counting 0, with post and tagged counts."""
    per_post = _bridge(net).groupBy("photo_id").agg(F.count(F.lit(1)).alias("tags"))
    posts = net.photos.select(F.col("id").alias("photo_id"))
    joined = posts.join(per_post, "photo_id", "left")
    totals = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.count("tags").cast("bigint").alias("tagged_posts"),
        F.coalesce(F.sum("tags"), F.lit(0)).alias("links"),
    )
    return totals.select(
        "posts", "tagged_posts", exact_ratio(F.col("links"), F.col("posts"), 2).alias("avg_tags_per_post")
    )


def tag_reach_ranking(net: Network) -> DataFrame:
    """Rank tags densely by posts using them, then distinct likers, then fewest distinct commenters."""
    links = landed(_bridge(net), "hashtag-links")
    posts = links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("post_count"))
    likers = _people_per_tag(links, net.likes, "likers")
    commenters = _people_per_tag(links, net.comments, "commenters")
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    counts = (
        tags.join(posts, "tag_id", "left")
        .join(likers, "tag_id", "left")
        .join(commenters, "tag_id", "left")
        .select(
            "tag_id",
            "tag_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("post_count", "likers", "commenters")],
        )
    )
    ranked = dense_rank_by(
        counts, [("post_count", True), ("likers", True), ("commenters", False)], "engagement_rank"
    )
    return ranked.select("tag_id", "tag_name", "post_count", "likers", "commenters", "engagement_rank")


def best_tags_per_user(net: Network) -> DataFrame:
    """Each creator's tags whose posts drew the most distinct likers plus distinct commenters.

    A post counts only if its owner has an account, it carries a tag present in
    the vocabulary, and it has at least one like row and one comment row. All
    tied tags are kept; two tag ids sharing a name give two equal rows.
    """
    owners = net.users.select(F.col("id").alias("user_id"), "username")
    posts = net.photos.select(F.col("id").alias("photo_id"), "user_id").join(owners.select("user_id"), "user_id")
    liked = net.likes.where(F.col("photo_id").isNotNull()).select("photo_id").distinct()
    commented = net.comments.where(F.col("photo_id").isNotNull()).select("photo_id").distinct()
    known = net.tags.select(F.col("id").alias("tag_id")).where(F.col("tag_id").isNotNull()).distinct()
    links = (
        _bridge(net)
        .join(known, "tag_id", "left_semi")
        .join(liked, "photo_id", "left_semi")
        .join(commented, "photo_id", "left_semi")
        .join(posts, "photo_id", "inner")
    )
    links = landed(links.select("photo_id", "user_id", "tag_id"), "creator-tags")
    keys = links.select("user_id", "tag_id").distinct()

    def people(events: DataFrame, name: str) -> DataFrame:
        pairs = events.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull()).select(
            "photo_id", F.col("user_id").alias("person")
        ).distinct()
        return (
            join_in_parts(landed(pairs, name), links, "photo_id")
            .select("user_id", "tag_id", "person")
            .distinct()
            .groupBy("user_id", "tag_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    scored = (
        keys.join(people(net.likes, "likers"), ["user_id", "tag_id"], "left")
        .join(people(net.comments, "commenters"), ["user_id", "tag_id"], "left")
        .withColumn("score", F.coalesce("likers", F.lit(0)) + F.coalesce("commenters", F.lit(0)))
    )
    best = scored.withColumn("top", F.max("score").over(Window.partitionBy("user_id"))).where(
        F.col("score") == F.col("top")
    )
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    return best.join(owners, "user_id").join(tags, "tag_id").select("user_id", "username", "tag_name")


def _likers_per_liked_post(net: Network) -> DataFrame:
    return (
        net.likes.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.count_distinct("user_id").alias("likers"))
    )


def most_liked_tags(net: Network) -> DataFrame:
    """Tags whose liked posts have the highest mean distinct likers, compared at 4 decimals.

    Posts without likes do not lower a tag's mean; all tied tags are kept.
    """
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    per_tag = (
        _bridge(net)
        .join(_likers_per_liked_post(net), "photo_id", "inner")
        .groupBy("tag_id")
        .agg(F.sum("likers").alias("likers"), F.count(F.lit(1)).alias("posts"))
    )
    means = per_tag.join(tags, "tag_id", "inner").withColumn(
        "mean_e4", scaled_round(F.col("likers"), F.col("posts"), 4)
    )
    return rows_at_max(means, "mean_e4").select("tag_id", "tag_name").orderBy("tag_id")


def tag_mean_likers(net: Network) -> DataFrame:
    """Per tag: linked existing posts, how many are liked, and mean distinct likers over all of them."""
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    existing = net.photos.select(F.col("id").alias("photo_id")).where(F.col("photo_id").isNotNull())
    likers = net.likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull()).groupBy("photo_id").agg(
        F.count_distinct("user_id").alias("likers")
    )
    per_tag = (
        _bridge(net)
        .join(existing, "photo_id", "left_semi")
        .join(likers, "photo_id", "left")
        .groupBy("tag_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("likers").alias("liked_posts"),
            F.coalesce(F.sum("likers"), F.lit(0)).alias("likers"),
        )
    )
    out = tags.join(per_tag, "tag_id", "left")
    posts = F.coalesce("posts", F.lit(0)).cast("bigint")
    return out.select(
        "tag_id",
        "tag_name",
        posts.alias("posts"),
        F.coalesce("liked_posts", F.lit(0)).cast("bigint").alias("liked_posts"),
        exact_ratio(F.coalesce("likers", F.lit(0)), posts, 4).alias("mean_likers"),
    )


def tag_engagement(net: Network) -> DataFrame:
    """Summed engagement of the posts carrying each tag, once per bridge row, highest first."""
    scores = post_engagement(net).select("photo_id", "total_engagement")
    per_tag = (
        net.photo_tags.join(scores, "photo_id", "inner")
        .groupBy("tag_id")
        .agg(F.sum("total_engagement").alias("total_engagement"))
    )
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    out = tags.join(per_tag, "tag_id", "left").select(
        "tag_id", "tag_name", F.coalesce("total_engagement", F.lit(0)).cast("bigint").alias("total_engagement")
    )
    return out.orderBy(F.col("total_engagement").desc(), "tag_id").select("tag_name", "total_engagement")


def tag_monthly_trend(net: Network) -> DataFrame:
    """Per tag and calendar month: new tagged posts and the like rows and likers they drew."""
    known = net.tags.select(F.col("id").alias("tag_id")).where(F.col("tag_id").isNotNull()).distinct()
    links = landed(_bridge(net).join(known, "tag_id", "left_semi"), "known-links")
    posts = (
        net.photos.where(F.col("created_at").isNotNull())
        .select(F.col("id").alias("photo_id"), month_start(F.col("created_at")).alias("month"))
        .join(links, "photo_id", "inner")
        .groupBy("tag_id", "month")
        .agg(F.count(F.lit(1)).alias("new_posts"))
    )
    like_rows = (
        net.likes.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .select("photo_id", "user_id", month_start(F.col("created_at")).alias("month"))
        .groupBy("photo_id", "month", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    likes = (
        join_in_parts(landed(like_rows, "monthly-likes"), links, "photo_id")
        .groupBy("tag_id", "month", "user_id")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("tag_id", "month")
        .agg(F.sum("rows").alias("likes"), F.count("user_id").alias("likers"))
    )
    out = posts.join(likes, ["tag_id", "month"], "full")
    return out.select(
        "tag_id",
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_posts", "likes", "likers")],
    )


def tag_name_collisions(net: Network) -> DataFrame:
    """Tag names that coincide once blanks, one leading ``#`` and letter case are ignored."""
    names = net.tags.where(F.col("tag_name").isNotNull() & F.col("id").isNotNull()).select("id", "tag_name")
    distinct_names = names.select("tag_name").distinct().withColumn("normalized_name", fold_tag_name("tag_name"))
    grouped = (
        names.join(distinct_names, "tag_name")
        .groupBy("normalized_name")
        .agg(F.count_distinct("id").alias("tag_count"), F.array_sort(F.collect_set("id")).alias("tag_ids"))
    )
    return grouped.where(F.col("tag_count") >= 2).select(
        "normalized_name", F.col("tag_count").cast("bigint").alias("tag_count"), "tag_ids"
    )


#: Hashtags of one post that a task pairs with its others at a time.
TAGS_AT_ONCE = 64


def tag_pairs(net: Network) -> DataFrame:
    """Hashtags that share posts: how often, compared with chance (``lift``), and the mean engagement of those posts.

    Links to unknown posts and tags are left out. A post with n tags makes n
    squared pairs, so the tags of such a post are dealt into parts of about
    ``TAGS_AT_ONCE``, and every part meets all of the post's tags on its own.
    """
    posts = post_engagement(net).select("photo_id", "total_engagement")
    known = net.tags.select(F.col("id").alias("tag_id")).where(F.col("tag_id").isNotNull()).distinct()
    links = landed(_bridge(net).join(known, "tag_id", "left_semi").join(posts, "photo_id"), "known-links")
    sizes = landed(links.groupBy("photo_id").agg(F.ceil(F.count(F.lit(1)) / TAGS_AT_ONCE).cast("int").alias("parts")), "tags-per-post")
    sized = links.join(sizes, "photo_id")
    left = sized.select("photo_id", F.col("tag_id").alias("tag_a"), "total_engagement", F.pmod(F.xxhash64("tag_id"), "parts").cast("int").alias("part"))
    right = sized.select("photo_id", F.col("tag_id").alias("tag_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    together = (
        left.join(right, ["photo_id", "part"])
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts_together"), F.sum("total_engagement").alias("engagement"))
    )
    per_tag = links.groupBy("tag_id").agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    a = per_tag.select(F.col("tag_id").alias("tag_a"), F.col("posts").alias("posts_a"))
    b = per_tag.select(F.col("tag_id").alias("tag_b"), F.col("posts").alias("posts_b"))
    tagged_posts = sizes.agg(F.count(F.lit(1)).cast("double")).scalar()
    return together.join(a, "tag_a").join(b, "tag_b").select(
        "tag_a",
        "tag_b",
        "posts_a",
        "posts_b",
        F.col("posts_together").cast("bigint").alias("posts_together"),
        (F.col("posts_together") * tagged_posts / (F.col("posts_a").cast("double") * F.col("posts_b"))).alias("lift"),
        (F.col("engagement") / F.col("posts_together")).alias("mean_engagement"),
    )
