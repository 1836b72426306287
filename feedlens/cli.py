"""Command line: ``python -m feedlens <command> ...`` or the same module under ``spark-submit``.

Commands:
  run NAME --source DIR [--out PATH] [--as-of TS]
                                           run one job; write its result to PATH (which must not exist)
  clean-likes --source DIR --out PATH --quarantine PATH [--as-of TS]
                                           write valid and held-back likes; print rows per reason
  clean-network --source DIR --out DIR --held-back DIR
                                           write usable and held-back rows of all tables; print rows per status
  relabel --source DIR --out PATH          write the relabelled interaction log; print the changed rows
  report objective|subjective --source DIR --out DIR [--as-of TS]
                                           answer a question set in one job and print the manifest
  snapshot --source DIR --table PATH [--day YYYY-MM-DD ...]
                                           (re)build days of the daily engagement table
  stream NAME --source DIR --table PATH --checkpoint PATH
                                           add the rows that arrived since the last call with these folders
"""

from __future__ import annotations

import argparse
import datetime as dt
from inspect import signature

from pyspark.sql import SparkSession

from feedlens import jobs
from feedlens.plans import cleaning, quality, reports, snapshots
from feedlens.sources import Network
from feedlens.sources.sinks import write_new
from feedlens.streaming.jobs import STREAMS


def _session() -> SparkSession:
    return SparkSession.builder.appName("feedlens").config("spark.sql.session.timeZone", "UTC").getOrCreate()


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description="Engagement analytics over a photo-sharing network.")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("--source", required=True)
    run.add_argument("--out")
    run.add_argument("--as-of", help="reporting time; the current time if left out")

    clean = sub.add_parser("clean-likes", help="split likes into valid and held-back rows")
    clean.add_argument("--source", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--quarantine", required=True)
    clean.add_argument("--as-of", help="reporting time; the current time if left out")

    whole = sub.add_parser("clean-network", help="drop broken references and repeated rows from all tables")
    whole.add_argument("--source", required=True)
    whole.add_argument("--out", required=True)
    whole.add_argument("--held-back", required=True)

    relabel = sub.add_parser("relabel", help="rename the engagement type Like to Heart")
    relabel.add_argument("--source", required=True)
    relabel.add_argument("--out", required=True)

    report = sub.add_parser("report", help="answer a question set and write every result")
    report.add_argument("which", choices=["objective", "subjective"])
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--as-of", help="reporting time; the current time if left out")

    snap = sub.add_parser("snapshot", help="(re)build days of the daily engagement table")
    snap.add_argument("--source", required=True)
    snap.add_argument("--table", required=True)
    snap.add_argument("--day", action="append", type=dt.date.fromisoformat)

    stream = sub.add_parser("stream", help="take in the rows that arrived since the last call")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "run":
        job = getattr(jobs, args.name)
        timed = {"as_of": args.as_of or _now()} if "as_of" in signature(job).parameters else {}
        df = job(spark, args.source, **timed)
        if args.out:
            write_new(df, args.out)
            print(f"wrote {args.name} to {args.out}")
        else:
            df.show(20, truncate=False)
    elif args.command == "clean-likes":
        net = Network.load(spark, args.source)
        cleaning.write_clean_likes(net, args.out, args.quarantine, args.as_of or _now()).show(truncate=False)
    elif args.command == "clean-network":
        cleaning.clean_network(Network.load(spark, args.source), args.out, args.held_back).show(truncate=False)
    elif args.command == "relabel":
        net = Network.load(spark, args.source)
        write_new(quality.relabel_interactions(net), args.out)
        print(f"changed {quality.relabelled_rows(net).first()[0]} rows")
    elif args.command == "report":
        build = reports.objective_report if args.which == "objective" else reports.subjective_report
        build(spark, args.source, args.out, args.as_of or _now()).show(50, truncate=False)
    elif args.command == "stream":
        STREAMS[args.name](spark, args.source, args.table, args.checkpoint).show(20, truncate=False)
    else:
        run_id = snapshots.write_daily_snapshot(Network.load(spark, args.source), args.table, args.day)
        print(f"wrote run {run_id} to {args.table}")
    return 0
