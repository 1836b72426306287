"""Engagement over time and across groups of accounts: monthly actives, retention,
sign-up cohorts, posting hours, correlation and rank segments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import exact_ratio, month_start, year_month
from feedlens.operators import cut
from feedlens.plans.engagement import creator_ranking
from feedlens.plans.measures import activity_by_id, activity_events, engagement_received, post_engagement
from feedlens.sources import Network


def monthly_active_users(net: Network) -> DataFrame:
    """Distinct accounts per calendar month that liked, commented, posted, and did any of these."""
    acts = activity_events(net).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    per_user = acts.groupBy(month_start(F.col("created_at")).alias("month"), "user_id").agg(
        F.max((F.col("kind") == "like").cast("int")).alias("liked"),
        F.max((F.col("kind") == "comment").cast("int")).alias("commented"),
        F.max((F.col("kind") == "post").cast("int")).alias("posted"),
    )
    return per_user.groupBy("month").agg(
        F.sum("liked").cast("bigint").alias("likers"),
        F.sum("commented").cast("bigint").alias("commenters"),
        F.sum("posted").cast("bigint").alias("posters"),
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
    )


def retention_cohorts(net: Network) -> DataFrame:
    """Share of each sign-up month's accounts active in each month since, offsets 0 to the data's end.

    Acts stamped before the account's sign-up are ignored. The cohort-by-offset
    grid is at most (months in the data)^2 rows, however many accounts there are.
    """
    users = net.users.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("created_at").alias("signed_up"), month_start(F.col("created_at")).alias("cohort_month")
    )
    acts = activity_events(net).where(F.col("created_at").isNotNull())
    # Latest act of each (id, month), materialised once: both readers below use this small table.
    monthly = cut(
        acts.groupBy("user_id", month_start(F.col("created_at")).alias("month")).agg(F.max("created_at").alias("last_at"))
    )
    last_month = monthly.agg(F.max("month")).scalar()
    cohorts = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # A cohort later than all activity has no months to report.
    grid = cohorts.where(F.col("cohort_month") <= last_month).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))).alias("month_offset"),
    )
    active_months = (
        monthly.where(F.col("user_id").isNotNull())
        .join(users, "user_id", "inner")
        .where(F.col("last_at") >= F.col("signed_up"))
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = grid.join(active_months, ["cohort_month", "month_offset"], "left")
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select(
        "cohort_month",
        F.col("month_offset").cast("bigint").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        active.alias("active"),
        (active / F.col("cohort_size")).cast("double").alias("rate"),
    )


def engagement_by_posting_hour(net: Network) -> DataFrame:
    """Posts and engagement received per weekday (1 = Monday) and hour of posting."""
    posted = net.photos.where(F.col("created_at").isNotNull()).select(F.col("id").alias("photo_id"), "created_at")
    scored = posted.join(post_engagement(net).select("photo_id", "total_engagement"), "photo_id", "inner")
    grouped = scored.groupBy(
        (F.weekday("created_at") + 1).cast("bigint").alias("weekday"), F.hour("created_at").cast("bigint").alias("hour")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("posts"), F.sum("total_engagement").cast("bigint").alias("total_engagement"))
    return grouped.withColumn("mean_engagement", (F.col("total_engagement") / F.col("posts")).cast("double"))


def signup_cohort_engagement(net: Network) -> DataFrame:
    """Per sign-up month: accounts, their raw posts, likes and comments, engagement received."""
    users = net.users.select(F.col("id").alias("user_id"), year_month(F.col("created_at")).alias("signup_month"))
    acts = activity_by_id(net).select("user_id", "posts", "likes_given", "comments_written")
    received = engagement_received(net).select("user_id", "total_engagement")
    joined = users.join(acts, "user_id", "left").join(received, "user_id", "left")
    grouped = joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "likes_given", "comments_written")],
        F.coalesce(F.sum("total_engagement"), F.lit(0)).alias("engagement_received"),
    )
    actions = F.col("posts") + F.col("likes_given") + F.col("comments_written")
    return grouped.select(
        "signup_month",
        *[F.col(c).cast("bigint").alias(c) for c in ("users", "posts", "likes_given", "comments_written", "engagement_received")],
        (actions / F.col("users")).cast("double").alias("mean_actions"),
    )


def activity_engagement_correlation(net: Network) -> DataFrame:
    """Pearson correlation, over accounts that posted, of activity and of post count with engagement."""
    owners = creator_ranking(net).select("user_id", "total_engagement")
    acts = activity_by_id(net).select("user_id", "posts", "likes_given", "comments_written")
    rows = owners.join(acts, "user_id", "left").select(
        (F.coalesce("likes_given", F.lit(0)) + F.coalesce("comments_written", F.lit(0))).cast("double").alias("x"),
        F.col("total_engagement").cast("double").alias("y"),
        F.coalesce("posts", F.lit(0)).cast("double").alias("z"),
    )
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.var_pop("z").alias("vz"),
        F.corr("x", "y").alias("cxy"),
        F.corr("z", "y").alias("czy"),
    )
    defined = (F.col("n") >= 2) & (F.col("vy") > 0)
    return stats.select(
        F.col("n").cast("bigint").alias("users"),
        F.when(defined & (F.col("vx") > 0), F.col("cxy")).cast("double").alias("corr_activity_engagement"),
        F.when(defined & (F.col("vz") > 0), F.col("czy")).cast("double").alias("corr_posts_engagement"),
    )


def user_segments(net: Network) -> DataFrame:
    """Segment every account by its engagement rank among creators: top 1%, high 10%, mid 50%, low.

    Accounts without posts are ``non_poster``. Tied creators share a rank and
    therefore a segment.
    """
    ranked = creator_ranking(net).select("user_id", "total_engagement", "user_rank")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    users = net.users.select(F.col("id").alias("user_id"))
    joined = users.join(ranked, "user_id", "left")
    r = F.col("user_rank")

    def bound(share: str) -> F.Column:
        return F.ceil(n.cast("decimal(38,0)") * F.lit(Decimal(share)))

    segment = (
        F.when(r.isNull(), "non_poster")
        .when(r <= bound("0.01"), "top")
        .when(r <= bound("0.10"), "high")
        .when(r <= bound("0.50"), "mid")
        .otherwise("low")
    )
    return joined.select("user_id", "total_engagement", segment.alias("segment"))


def creator_return_rate(net: Network, days: int = 30) -> DataFrame:
    """Per sign-up month: accounts that posted, those that posted again within ``days`` of a post, and the share.

    An account returns when two of its posts lie at most ``days`` apart. Calendar
    days are cut into ``days``-long buckets per account, and each (account, bucket) keeps
    its post count and first and last time, so an account with a third of all
    posts adds only one row per bucket. Two posts in one bucket are closer than
    ``days``; across a bucket boundary only the last post of a bucket and the
    first of the next one can be that close. Posts without owner or time, and
    owners without an account, are left out; accounts without a sign-up time
    form the NULL month. return_rate is exact, rounded once to 4 decimals.
    """
    day = F.datediff(F.to_date("created_at"), F.lit("1970-01-01").cast("date"))
    posts = net.photos.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    buckets = cut(
        posts.groupBy("user_id", F.floor(day / F.lit(days)).alias("bucket")).agg(
            F.count(F.lit(1)).alias("posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    following = buckets.select(
        "user_id", (F.col("bucket") - 1).alias("bucket"), F.col("first_at").alias("next_first_at")
    )
    close = F.col("next_first_at") <= F.col("last_at") + F.make_dt_interval(F.lit(days))
    returned = (
        buckets.join(following, ["user_id", "bucket"], "left")
        .groupBy("user_id")
        .agg(F.max((F.col("posts") >= 2) | F.coalesce(close, F.lit(False))).alias("returned"))
    )
    accounts = net.users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"), month_start(F.col("created_at")).alias("signup_month")
    )
    per_month = (
        accounts.join(returned, "user_id")
        .groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("creators"), F.count_if("returned").alias("returning_creators"))
    )
    return per_month.select(
        "signup_month",
        F.col("creators").cast("bigint").alias("creators"),
        F.col("returning_creators").cast("bigint").alias("returning_creators"),
        exact_ratio(F.col("returning_creators"), F.col("creators"), 4).alias("return_rate"),
    )
