"""Cases that once went wrong: unfinished loops, late cohorts, extra columns, reporting time and command output."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.cli import main
from feedlens.operators import graph
from feedlens.plans import cohorts, measures, quality
from feedlens.sources import Network
from feedlens.sources.tables import TABLES, struct_type, table_path

MAY, JUNE = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 3)


def _network(spark, **rows) -> Network:
    return Network.of(spark, **{name: spark.createDataFrame(rows.get(name, []), struct_type(name)) for name in TABLES})


def test_a_loop_that_is_not_done_raises(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "src bigint, dst bigint")
    with pytest.raises(graph.NotConverged):
        graph.connected_components(path, max_rounds=1)
    nodes = spark.range(41).withColumnRenamed("id", "node")
    with pytest.raises(graph.NotConverged):
        graph.pagerank(nodes, path, tolerance=1e-12, max_rounds=1, steps_per_round=1)


def test_a_cohort_later_than_all_activity_has_no_rows(spark):
    net = _network(spark, users=[(1, "a", MAY), (2, "b", JUNE)], likes=[(1, 5, MAY)])
    assert {r.cohort_month for r in cohorts.retention_cohorts(net).collect()} == {dt.date(2024, 5, 1)} or {
        r.cohort_month for r in cohorts.retention_cohorts(net).collect()
    } == {dt.datetime(2024, 5, 1)}
    assert cohorts.retention_cohorts(_network(spark, users=[(1, "a", MAY)])).count() == 0


def test_rows_that_differ_in_an_extra_column_are_no_repeats(spark):
    net = _network(spark)
    likes = spark.createDataFrame([(1, 5, MAY), (1, 5, MAY)], struct_type("likes")).withColumn("extra", F.monotonically_increasing_id())
    frames = {name: net.table(name) for name in TABLES} | {"likes": likes}
    audit = quality.duplicate_audit(Network.of(spark, **frames)).where("table_name = 'likes'").first()
    assert (audit.row_count, audit.repeated_rows) == (2, 0)


def test_received_counts_by_window(spark):
    old = dt.datetime(2024, 1, 1)
    net = _network(spark, photos=[(5, "u", 1, old)], likes=[(2, 5, old), (2, 5, JUNE), (3, 5, JUNE)], comments=[(1, "c", 2, 5, JUNE)])
    got = measures.received_counts(net, "2024-07-01 00:00:00", 1).first().asDict()
    assert sorted(v for k, v in got.items() if k != "user_id") == [1, 2]


@pytest.fixture
def stored(spark, tmp_path):
    likes = [(1, 5, MAY), (1, 5, MAY), (None, 5, MAY), (1, 5, JUNE)]
    log = [(1, 1, MAY, "like"), (2, 1, MAY, "Share")]
    net = _network(spark, users=[(1, "a", MAY)], photos=[(5, "u", 1, MAY)], likes=likes, user_interactions=log)
    for name in TABLES:
        net.table(name).write.parquet(str(tmp_path / name))
    return tmp_path


def test_tables_stored_as_folders_are_found_by_any_address(spark, stored):
    assert table_path(spark, f"file://{stored}", "likes") == f"file://{stored}/likes"


def test_clean_likes_writes_both_tables_and_tells_the_counts(spark, stored, capsys):
    out, held = str(stored / "clean"), str(stored / "held")
    main(["clean-likes", "--source", str(stored), "--out", out, "--quarantine", held, "--as-of", "2024-06-01 00:00:00"])
    assert spark.read.parquet(out).count() == 1
    assert sorted(r.reason for r in spark.read.parquet(held).collect()) == ["future", "null_user", "repeat"]
    assert "null_user" in capsys.readouterr().out


def test_relabel_tells_the_changed_rows(spark, stored, capsys):
    main(["relabel", "--source", str(stored), "--out", str(stored / "log")])
    assert "changed 1 rows" in capsys.readouterr().out
