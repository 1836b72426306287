"""Report jobs: every result set written, counts equal each job's own, reruns replace."""

from __future__ import annotations

import tempfile

from feedlens import jobs
from feedlens.functions import DEFAULT_AS_OF
from feedlens.plans import reports, snapshots
from feedlens.sources import Network


def test_objective_manifest_matches_each_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="feedlens-report-")
    manifest = {r.result_name: (r.question, r.row_count) for r in reports.objective_report(spark, small_dir, out).collect()}
    assert len(manifest) == 19
    for question, name, _ in reports.OBJECTIVE:
        assert manifest[name] == (question, getattr(jobs, name)(spark, small_dir).count())


def test_subjective_rerun_replaces_results(spark, small_dir):
    out = tempfile.mkdtemp(prefix="feedlens-report-")
    reports.subjective_report(spark, small_dir, out, DEFAULT_AS_OF)
    again = {r.result_name: r.row_count for r in reports.subjective_report(spark, small_dir, out, DEFAULT_AS_OF).collect()}
    assert set(again) == {name for _, name, _ in reports.SUBJECTIVE}
    for name, count in again.items():
        assert reports.read_result(spark, out, name).count() == count


def test_rebuilding_a_day_replaces_only_that_day(spark, small_dir):
    table = f"{tempfile.mkdtemp(prefix='feedlens-daily-')}/table"
    net = Network.load(spark, small_dir)
    snapshots.write_daily_snapshot(net, table)
    before = sorted(tuple(r) for r in snapshots.read_daily_snapshot(spark, table).collect())
    day = before[len(before) // 2][0]
    snapshots.write_daily_snapshot(net, table, [day])
    after = sorted(tuple(r) for r in snapshots.read_daily_snapshot(spark, table).collect())
    assert after == before
