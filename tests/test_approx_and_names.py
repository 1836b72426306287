"""Approximate answers within their stated error of the exact ones, and tag-name folding by brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from feedlens import jobs
from feedlens.plans.hashtags import tag_name_collisions
from feedlens.sources import Network, load_table


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_distinct_likers_per_tag_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = {r.tag_id: r.likers for r in jobs.tag_reach_ranking(spark, folder).collect()}
    got = {r.tag_id: r.likers_estimate for r in jobs.approx_distinct_likers_per_tag(spark, folder).collect()}
    assert set(got) == set(exact)
    for tag, value in exact.items():
        if value == 0:
            assert got[tag] == 0
        else:
            assert abs(got[tag] - value) <= 0.05 * value, (tag, got[tag], value)


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_engagement_quantiles_bracket_their_ranks(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    values = sorted(r.total_engagement for r in jobs.creator_ranking(spark, folder).collect())
    n = len(values)
    rows = sorted((r.quantile, r.value) for r in jobs.approx_engagement_quantiles(spark, folder).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99, 0.999]
    assert [v for _, v in rows] == sorted(v for _, v in rows)
    for p, value in rows:
        assert value in values
        at_most = sum(v <= value for v in values) / n
        below = sum(v < value for v in values) / n
        assert below - 0.01 <= p <= at_most + 0.01, (p, value, below, at_most)


def _fold(name: str) -> str:
    name = name.strip()
    if name.startswith("#"):
        name = name[1:]
    return name.strip().casefold()


def _brute_force(rows: list[tuple]) -> set[tuple]:
    ids = defaultdict(set)
    for tag_id, name in rows:
        if tag_id is not None and name is not None:
            ids[_fold(name)].add(tag_id)
    return {(k, len(v), tuple(sorted(v))) for k, v in ids.items() if len(v) >= 2}


def test_tag_name_collisions_on_built_names(spark):
    # Made-up tag names: blanks, tabs, a leading '#', case, sharp s, accents and an empty name.
    rows = [
        (1, "Travel"), (2, " #travel\t"), (3, "TRAVEL"), (4, "##travel"),
        (5, "Straße"), (6, "STRASSE"), (7, "café"), (8, "cafe"),
        (9, " # "), (10, ""), (11, None), (12, "Travel"),
    ]
    tags = spark.createDataFrame(
        [(i, n, dt.datetime(2023, 1, 1)) for i, n in rows], "id bigint, tag_name string, created_at timestamp_ntz"
    )
    got = {(r.normalized_name, r.tag_count, tuple(r.tag_ids)) for r in tag_name_collisions(Network.of(spark, tags=tags)).collect()}
    assert got == _brute_force(rows)
    assert ("travel", 4, (1, 2, 3, 12)) in got and ("strasse", 2, (5, 6)) in got


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_tag_name_collisions_on_stored_tags(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = [(r.id, r.tag_name) for r in load_table(spark, folder, "tags").collect()]
    got = {(r.normalized_name, r.tag_count, tuple(r.tag_ids)) for r in jobs.tag_name_collisions(spark, folder).collect()}
    assert got == _brute_force(rows)
