"""Frequent-item summaries: every estimate within its stated bound of the exact count."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.operators import heavy_hitters
from feedlens.sources import load_table


def _check_bounds(estimates: dict[int, int], exact: Counter, n: int, error: float) -> None:
    for key, c in exact.items():
        if c > error * n:
            assert key in estimates, f"frequent key {key} ({c} of {n}) is missing"
    for key, est in estimates.items():
        assert exact[key] - error * n <= est <= exact[key], (key, est, exact[key])


@pytest.mark.parametrize("partitions", [1, 5])
def test_summary_bounds_with_many_more_keys_than_counters(spark, partitions):
    rng = random.Random(5)
    # Three hot keys, one holding a third of the rows, in a long tail of distinct keys and NULLs.
    values = [1] * 3000 + [2] * 900 + [3] * 500
    values += [rng.randrange(10, 4000) for _ in range(4600)] + [None] * 50
    values += [2**62 + 7] * 300  # a 64-bit id must come back exactly
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(partitions)
    error = 0.02
    merged, total = heavy_hitters(df, "k", error)
    estimates = {r.key: r["count"] for r in merged.collect()}
    n = spark.range(1).select(total).first()[0]
    exact = Counter(v for v in values if v is not None)
    assert n == sum(exact.values())
    _check_bounds(estimates, exact, n, error)
    assert len(estimates) <= partitions * (int(1 / error) - 1)


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_top_liked_posts_meet_the_stated_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    likes = load_table(spark, folder, "likes").where(F.col("photo_id").isNotNull())
    exact = Counter(r.photo_id for r in likes.select("photo_id").collect())
    n = sum(exact.values())
    got = {r.photo_id: r.like_rows_estimate for r in jobs.approx_top_liked_posts(spark, folder).collect()}
    for post, c in exact.items():
        if c >= 0.001 * n:
            assert post in got
    for post, est in got.items():
        assert exact[post] >= 0.0005 * n
        assert exact[post] - 0.0005 * n <= est <= exact[post]
    viral = max(exact, key=exact.get)
    assert viral in got
