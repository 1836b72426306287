"""Choosing whom to hire for a campaign, and what to send to accounts that have gone quiet."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, ntz
from feedlens.operators.lineage import landed
from feedlens.plans.activity import inactive_users
from feedlens.plans.follows import unique_edges
from feedlens.plans.measures import post_engagement
from feedlens.sources import Network

#: Accounts whose new followers are counted first in each step of :func:`influencer_team`.
FRONT_RUNNERS = 100


def influencer_team(net: Network, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts, each the one that adds the most followers whom no earlier member has.

    Ties go to the smaller id; the team ends early when nobody adds a follower.
    An account can never add more followers than it has. So the new followers
    of the most followed accounts are counted first, and then only those of
    accounts that have at least as many followers as the best of them adds. The
    members' followers stay in a distributed table throughout.
    """
    spark = net.spark
    names = net.users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), "username").dropDuplicates(["user_id"])
    edges = landed(unique_edges(net).select("follower_id", F.col("followee_id").alias("user_id")), "unique-follows")
    sizes = landed(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("followers")).join(names, "user_id"), "follower-counts")

    def best(candidates: DataFrame, reached: DataFrame | None):
        """The candidate with the most followers outside ``reached``, as (user_id, new_followers)."""
        if reached is None:
            counts = candidates.withColumn("new_followers", F.col("followers"))
        else:
            added = edges.join(candidates.select("user_id"), "user_id", "left_semi").join(reached, "follower_id", "left_anti")
            counts = added.groupBy("user_id").agg(F.count(F.lit(1)).alias("new_followers"))
        return counts.orderBy(F.desc("new_followers"), "user_id").select("user_id", "new_followers").first()

    team: list[tuple[int, int]] = []
    reached = None
    while len(team) < k:
        found = best(sizes.orderBy(F.desc("followers"), "user_id").limit(FRONT_RUNNERS), reached)
        if reached is not None:
            found = best(sizes.where(F.col("followers") >= (found.new_followers if found else 1)), reached)
        if found is None:
            break
        team.append((found.user_id, found.new_followers))
        members = [user_id for user_id, _ in team]
        reached = edges.where(F.col("user_id").isin(members)).select("follower_id").distinct()
    reach, rows = 0, []
    for position, (user_id, new) in enumerate(team, start=1):
        reach += new
        rows.append((position, user_id, new, reach))
    chosen = spark.createDataFrame(rows, "position bigint, user_id bigint, new_followers bigint, team_reach bigint")
    return chosen.join(sizes, "user_id").select("position", "user_id", "username", "followers", "new_followers", "team_reach")


def _best_since(k: int):
    # Built inside a function so the code ships to Python workers with the job,
    # without the package having to be installed there.
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of posts sorted by owner and from new to old, those that fewer than ``k`` newer posts of the owner surpass."""
        owner, best = None, []
        for batch in batches:
            kept = []
            columns = (batch.column(c).to_pylist() for c in ("owner_id", "total_engagement", "photo_id"))
            for owner_id, score, photo_id in zip(*columns):
                if owner_id != owner:
                    owner, best = owner_id, []
                post = (score, -photo_id)
                kept.append(len(best) < k or post > best[0])
                if len(best) < k:
                    heappush(best, post)
                elif kept[-1]:
                    heapreplace(best, post)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return keep


def reengagement_digest(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 3, k: int = 10) -> DataFrame:
    """For each inactive account, the ``k`` most engaging posts of accounts it follows since its last act.

    Recipients are :func:`~feedlens.plans.activity.inactive_users`; ties go to
    the smaller photo id, and accounts that missed nothing are left out.

    Every recipient has a lower time bound of its own. A post can only be among
    anybody's best ``k`` if fewer than ``k`` of its owner's newer posts surpass
    it. All other posts are dropped before the join with the followers, so a
    celebrity's follower gets a few dozen posts instead of all. The posts are
    sorted over many tasks; an owner that spans several keeps somewhat more.
    """
    recipients = inactive_users(net, as_of, months).select(F.col("id").alias("user_id"), "last_activity")
    follows = unique_edges(net, drop_self=False).select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("owner_id"))
    wanted = landed(follows.join(recipients, "user_id"), "digest-recipients")
    oldest = wanted.agg(F.min("last_activity")).first()[0]
    posts = net.photos.where((F.col("created_at") < ntz(as_of)) & (F.col("created_at") > F.lit(oldest).cast("timestamp_ntz")))
    posts = posts.join(wanted.select(F.col("owner_id").alias("user_id")).distinct(), "user_id", "left_semi")
    scores = post_engagement(net).select("photo_id", "total_engagement")
    scored = posts.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"), "created_at").join(scores, "photo_id")
    ordered = scored.orderBy("owner_id", F.desc("created_at"))
    kept = landed(ordered.mapInArrow(_best_since(k), scored.schema), "digest-posts")
    missed = wanted.join(kept, "owner_id").where(F.col("created_at") > F.col("last_activity"))
    order = Window.partitionBy("user_id").orderBy(F.desc("total_engagement"), "photo_id")
    return (
        missed.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("user_id", F.col("position").cast("bigint").alias("position"), "photo_id", "owner_id", "total_engagement")
    )
