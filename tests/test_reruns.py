"""Daily snapshots, reports and streams that are rerun, stopped half-way or started again with new rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.cli import main
from feedlens.functions import DEFAULT_AS_OF
from feedlens.plans import quality, reports, snapshots
from feedlens.sources import Network
from feedlens.sources.tables import TABLES, struct_type
from feedlens.streaming import jobs as streams
from feedlens.streaming import ledger

MONDAY, TUESDAY = dt.datetime(2024, 6, 3, 9), dt.datetime(2024, 6, 4, 9)


def _network(spark, likes) -> Network:
    rows = {"photos": [(5, "u", 1, MONDAY)], "likes": likes}
    return Network.of(spark, **{name: spark.createDataFrame(rows.get(name, []), struct_type(name)) for name in TABLES})


def _likes_by_day(spark, table) -> dict[int, int]:
    return {r.day.day: r.likes_received for r in snapshots.read_daily_snapshot(spark, table).collect()}


def test_a_rebuilt_day_takes_late_rows_and_can_become_empty(spark, tmp_path):
    table = str(tmp_path / "daily")
    snapshots.write_daily_snapshot(_network(spark, [(2, 5, MONDAY), (2, 5, TUESDAY)]), table)
    assert _likes_by_day(spark, table) == {3: 1, 4: 1}
    late = _network(spark, [(2, 5, MONDAY), (3, 5, MONDAY), (2, 5, TUESDAY), (3, 5, TUESDAY)])
    snapshots.write_daily_snapshot(late, table, [MONDAY.date()])
    assert _likes_by_day(spark, table) == {3: 2, 4: 1}
    snapshots.write_daily_snapshot(_network(spark, [(2, 5, TUESDAY)]), table, [MONDAY.date()])
    assert _likes_by_day(spark, table) == {4: 1}
    snapshots.write_daily_snapshot(_network(spark, []), table)
    assert _likes_by_day(spark, table) == {}


def test_a_snapshot_that_stopped_before_it_was_recorded_is_not_read(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "daily")
    snapshots.write_daily_snapshot(_network(spark, [(2, 5, MONDAY)]), table)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(snapshots, "record", stop)
    with pytest.raises(KeyboardInterrupt):
        snapshots.write_daily_snapshot(_network(spark, [(2, 5, MONDAY), (3, 5, MONDAY)]), table)
    assert _likes_by_day(spark, table) == {3: 1}


def test_results_of_a_report_that_stopped_half_way_are_not_read(spark, tmp_path):
    out = str(tmp_path)
    questions = [(10, "relabelled", lambda net, as_of: quality.relabel_interactions(net)), (1, "likes", lambda net, as_of: net.likes)]
    for likes in ([(2, 5, MONDAY)], [(2, 5, MONDAY), (3, 5, MONDAY)]):
        source = str(tmp_path / f"source-{len(likes)}")
        net = _network(spark, likes)
        for name in TABLES:
            net.table(name).write.parquet(f"{source}/{name}")
        if len(likes) == 1:
            reports.run_report(spark, source, out, questions, DEFAULT_AS_OF)
        else:
            # The second report writes the likes and then fails.
            broken = [questions[1], (2, "broken", lambda net, as_of: net.table("missing"))]
            with pytest.raises(KeyError):
                reports.run_report(spark, source, out, broken, DEFAULT_AS_OF)
    assert reports.read_result(spark, out, "likes").count() == 1
    with pytest.raises(FileNotFoundError):
        reports.read_result(spark, out, "broken")


@pytest.mark.parametrize("name", sorted(streams.STREAMS))
def test_a_stopped_stream_goes_on_with_the_rows_that_came_since(spark, small_dir, tmp_path, name):
    tables = ["likes", "comments", "photo_tags", "tags", "user_interactions"]
    source, run = str(tmp_path / "source"), streams.STREAMS[name]
    for table in tables:
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        part = df if table in ("tags", "photo_tags") else df.where(F.pmod(F.hash("user_id", "created_at"), F.lit(2)) == 0)
        part.write.parquet(f"{source}/{table}")
    folders = ["--table", str(tmp_path / "table"), "--checkpoint", str(tmp_path / "checkpoint")]
    main(["stream", name, "--source", source, *folders])
    for table in ["likes", "comments", "user_interactions"]:
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        df.where(F.pmod(F.hash("user_id", "created_at"), F.lit(2)) == 1).write.mode("append").parquet(f"{source}/{table}")
    both = run(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    once = run(spark, small_dir, str(tmp_path / "table-once"), str(tmp_path / "checkpoint-once"))
    assert both.count() == once.count() > 0
    assert both.exceptAll(once).isEmpty()


def test_merged_batches_count_once(spark, tmp_path):
    root, schema = str(tmp_path), struct_type("photo_tags")

    def combine(parts):
        return parts.groupBy("photo_id").agg(F.sum("tag_id").alias("tag_id"))

    for batch in range(9):
        ledger.write_batch_once(spark.createDataFrame([(1, 1), (2, batch)], schema), root, batch)
        ledger.merge_batches(spark, root, batch, schema, combine, every=2)
    assert [p.rsplit("/", 1)[1].split("-")[:2] for p in ledger.committed_parts(spark, root)[:1]] == [["merged=0", "7"]]
    assert len(ledger.committed_parts(spark, root)) == 2
    sums = {r.photo_id: r.tag_id for r in combine(ledger.read_committed(spark, root, schema)).collect()}
    assert sums == {1: 9, 2: sum(range(9))}
