"""Joins in which a few keys make most of the pairs give the same rows, spread over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.operators import join_in_parts, relational
from feedlens.streaming.jobs import trending_partials
from tests.test_reference_sql import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pairs_of_one_key_are_dealt_over_tasks(spark, how):
    # Made-up rows: key 0 has 600 of them, and some have no key or one that the other table lacks.
    left = spark.createDataFrame([(0 if i < 600 else None if i < 650 else i % 20, i) for i in range(900)], "k bigint, a bigint")
    right = spark.createDataFrame([(0, i) for i in range(30)] + [(i, i) for i in range(1, 15)] + [(None, 1)], "k bigint, b bigint")
    found = join_in_parts(left, right, "k", how, pairs=1000)
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in left.join(right, "k", how).collect()])
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 4000


@pytest.mark.parametrize("name", ["follow_suggestions", "tag_monthly_trend", "engagement_cube", "best_tags_per_user", "tag_reach_ranking"])
def test_results_do_not_depend_on_the_parts(spark, small_dir, monkeypatch, name):
    whole = [tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()]
    monkeypatch.setattr(relational, "PAIRS_AT_ONCE", 500)
    assert_same_rows([tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()], whole)


def test_a_streamed_like_is_stored_once_per_hashtag(spark):
    likes = spark.sql("SELECT 1L AS photo_id, 7L AS user_id, TIMESTAMP_NTZ '2024-01-01 10:05:00' AS created_at")
    assert trending_partials(likes, spark.createDataFrame([(1, 3), (1, 4)], "photo_id bigint, tag_id bigint")).count() == 2
