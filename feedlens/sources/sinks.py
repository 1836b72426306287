"""Writing results without ever overwriting or removing earlier files.

Every write lands in a new folder named by a run id that sorts by time
(``run=<utc timestamp>-<random>``). Once all its files are there, a run is
recorded in a small log table, and readers take the newest recorded run. A
rerun therefore replaces what readers see while the earlier files stay
untouched, and a run that stopped half-way is simply never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    """A run id that sorts after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (left ``_SUCCESS``)."""
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS"))


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_run(df: DataFrame, root: str, run_id: str) -> str:
    """Write ``df`` as run ``run_id`` under ``root``; returns the run's folder."""
    return write_new(df, f"{root.rstrip('/')}/run={run_id}")


def record(df: DataFrame, log: str) -> None:
    """Append the few rows of ``df`` to the table ``log`` as one file, which appears whole or not at all."""
    df.coalesce(1).write.mode("append").parquet(log)
