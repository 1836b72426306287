"""Approximate answers with bounded error, for when exact ones would cost too much.

Distinct likers per tag use mergeable HyperLogLog sketches: one sketch per
post (built map-side, so a viral post is one row before any join), unioned per
tag. Quantiles use Spark's Greenwald-Khanna summary. Heavy posts come from
mergeable Misra-Gries summaries, at most a few thousand counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import heavy_hitters
from feedlens.plans.engagement import creator_ranking
from feedlens.sources import Network

# log2 of the HyperLogLog register count; 2^14 registers give about 0.8% relative error.
SKETCH_LG_K = 14


def approx_distinct_likers_per_tag(net: Network, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct likers of posts carrying each tag; exactly 0 when there are none."""
    sketches = (
        net.likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    links = net.photo_tags.select("photo_id", "tag_id").distinct()
    per_tag = (
        links.join(sketches, "photo_id", "inner")
        .groupBy("tag_id")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("tag_id", F.hll_sketch_estimate("sketch").alias("estimate"))
    )
    tags = net.tags.select(F.col("id").alias("tag_id"), "tag_name")
    return tags.join(per_tag, "tag_id", "left").select(
        "tag_id", "tag_name", F.coalesce("estimate", F.lit(0)).cast("double").alias("likers_estimate")
    )


# Probabilities reported by the engagement quantiles.
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_engagement_quantiles(
    net: Network, probabilities: list[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of lifetime engagement received across creators, rank error about 1 / ``accuracy``."""
    owners = creator_ranking(net).select("total_engagement")
    values = owners.agg(F.percentile_approx("total_engagement", probabilities, accuracy).alias("v"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    pairs = values.select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("v").alias("value"))).alias("q"))
    return pairs.select(
        F.col("q.quantile").cast("double").alias("quantile"), F.col("q.value").cast("bigint").alias("value")
    )


def approx_top_liked_posts(net: Network, share: float = 0.001) -> DataFrame:
    """Posts holding at least ``share`` of all like rows with a known post, with estimated row counts.

    The summary undercounts by at most ``share / 2`` of the rows, and posts
    estimated at ``share / 2`` or more are kept. So every post at ``share`` or
    above is listed, no post below ``share / 2`` is, and each estimate lies
    between its true count minus ``share / 2`` of the rows and the true count.
    """
    estimates, total = heavy_hitters(net.likes, "photo_id", share / 2)
    return estimates.where(F.col("count") >= total * F.lit(share / 2)).select(
        F.col("key").alias("photo_id"), F.col("count").cast("bigint").alias("like_rows_estimate")
    )
