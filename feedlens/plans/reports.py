"""The two question sets as single jobs that write every result set and return a manifest.

The factual set covers null audits, activity, tags, rankings and follow-backs
(thirteen questions, nineteen result sets); the judgement set covers loyalty,
inactivity, tag engagement, most active accounts, influencers, segments,
ambassadors and the relabelled interaction log (eight result sets). One
``as_of`` is fixed for the whole run. Each result goes to
``<out>/<result_name>/run=<run id>``. The manifest is written last, and readers
take only runs it names, so a rerun replaces all results at once. Measures several
questions share (engagement and audience per post, activity per account) are
materialised once per run instead of being recomputed from the event logs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF
from feedlens.plans import activity, engagement, follows, hashtags, quality
from feedlens.sources import Network
from feedlens.sources.sinks import new_run_id, record, write_run

Result = Callable[[Network, str], DataFrame]

# Factual questions: (question, result name, how it is computed).
OBJECTIVE: list[tuple[int, str, Result]] = [
    (1, "null_audit_users", lambda net, as_of: quality.null_audit_table(net, "users")),
    (1, "null_audit_photos", lambda net, as_of: quality.null_audit_table(net, "photos")),
    (1, "null_audit_likes", lambda net, as_of: quality.null_audit_table(net, "likes")),
    (1, "null_audit_comments", lambda net, as_of: quality.null_audit_table(net, "comments")),
    (1, "null_audit_follows", lambda net, as_of: quality.null_audit_table(net, "follows")),
    (1, "null_audit_tags", lambda net, as_of: quality.null_audit_table(net, "tags")),
    (1, "null_audit_photo_tags", lambda net, as_of: quality.null_audit_table(net, "photo_tags")),
    (2, "user_activity", lambda net, as_of: activity.user_activity(net)),
    (3, "tags_per_post", lambda net, as_of: hashtags.tags_per_post(net)),
    (4, "creator_ranking", lambda net, as_of: engagement.creator_ranking(net)),
    (5, "follow_leaderboard", lambda net, as_of: follows.follow_leaderboard(net)),
    (6, "engagement_per_post", lambda net, as_of: engagement.engagement_per_post(net)),
    (7, "never_liked", lambda net, as_of: activity.never_liked(net)),
    (8, "best_tags_per_user", lambda net, as_of: hashtags.best_tags_per_user(net)),
    (9, "tag_reach_ranking", lambda net, as_of: hashtags.tag_reach_ranking(net)),
    (10, "user_contributions", lambda net, as_of: activity.user_contributions(net)),
    (11, "recent_engagement_ranking", lambda net, as_of: engagement.recent_engagement_ranking(net, as_of, 1)),
    (12, "most_liked_tags", lambda net, as_of: hashtags.most_liked_tags(net)),
    (13, "follow_backs", lambda net, as_of: follows.follow_backs(net)),
]

# Judgement questions; there is no question 7 or 9.
SUBJECTIVE: list[tuple[int, str, Result]] = [
    (1, "loyalty_ranking", lambda net, as_of: engagement.loyalty_ranking(net, as_of, 1)),
    (2, "inactive_users", lambda net, as_of: activity.inactive_users(net, as_of, 3)),
    (3, "tag_engagement", lambda net, as_of: hashtags.tag_engagement(net)),
    (4, "most_active_users", lambda net, as_of: activity.most_active_users(net)),
    (5, "influencer_candidates", lambda net, as_of: follows.influencer_candidates(net, 5)),
    (6, "segment_ranking", lambda net, as_of: engagement.segment_ranking(net)),
    (8, "ambassador_candidates", lambda net, as_of: follows.ambassador_candidates(net, 4)),
    (10, "relabel_interactions", lambda net, as_of: quality.relabel_interactions(net)),
]


def run_report(
    spark: SparkSession,
    source: str,
    out: str,
    questions: list[tuple[int, str, Result]],
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute and write each result set, then return (question, result_name, row_count) of what was written."""
    net = Network.load(spark, source, share_measures=True)
    run = new_run_id()
    written = []
    for question, name, compute in questions:
        path = write_run(compute(net, as_of), f"{out.rstrip('/')}/{name}", run)
        written.append((question, name, path))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(question).cast("bigint").alias("question"), F.lit(name).alias("result_name"), F.col("row_count").cast("bigint")
        )
        for question, name, path in written
    ]
    manifest = f"{out.rstrip('/')}/manifest"
    record(reduce(DataFrame.unionByName, counts).withColumn("run", F.lit(run)), manifest)
    return spark.read.parquet(manifest).where(F.col("run") == run).drop("run")


def objective_report(spark: SparkSession, source: str, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Answer the thirteen factual questions in one run; return the manifest of nineteen result sets."""
    return run_report(spark, source, out, OBJECTIVE, as_of)


def subjective_report(spark: SparkSession, source: str, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Answer the eight judgement questions in one run, the relabelled log included; return the manifest."""
    return run_report(spark, source, out, SUBJECTIVE, as_of)


def read_result(spark: SparkSession, out: str, result_name: str) -> DataFrame:
    """A result set as of the newest finished report that holds it."""
    root = out.rstrip("/")
    run = spark.read.parquet(f"{root}/manifest").where(F.col("result_name") == result_name).agg(F.max("run")).first()[0]
    if run is None:
        raise FileNotFoundError(f"no finished report under {out} holds {result_name}")
    return spark.read.parquet(f"{root}/{result_name}/run={run}")
