"""Behavioural segments of accounts by k-means over their activity and engagement profile.

Counts are heavy-tailed, so each feature is log1p-scaled and then
standardised before clustering. Spark ML's k-means runs each iteration as a
distributed assignment plus a grouped mean, so it scales with the number of
accounts; only the k centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import cut
from feedlens.operators.graph import NotConverged
from feedlens.plans.activity import user_profile
from feedlens.sources import Network

# Profile columns the segments are learned from.
FEATURES = [
    "posts",
    "likes_given",
    "comments_written",
    "likes_received",
    "comments_received",
    "engagement_received",
    "followers",
    "followings",
]


def user_segments_kmeans(net: Network, k: int = 5, seed: int = 7, max_iter: int = 300) -> DataFrame:
    """Every account with a segment number 0..k-1, its distance to the centre, and its profile counts."""
    # Scaling, clustering and the result each read the profile, so it is computed once.
    profile = cut(user_profile(net).select("user_id", *FEATURES))
    logged = profile.select("user_id", *FEATURES, *[F.log1p(F.col(c)).alias(f"log_{c}") for c in FEATURES])
    assembled = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="raw").transform(logged)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise NotConverged(f"segments still change after {max_iter} iterations")
    assigned = model.transform(scaled)
    centres = model.clusterCenters()
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    point = vector_to_array("features")
    centre = F.element_at(centre_of, F.col("segment") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return assigned.select("user_id", F.col("segment").cast("bigint").alias("segment"), distance.alias("distance"), *FEATURES)
