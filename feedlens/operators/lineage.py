"""Where iterative and incremental jobs keep intermediate results.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage that survives
the loss of an executor. Jobs that need a scratch location of their own take
a fresh sub-folder there, so nothing a run did not create is ever touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """The session names no ``spark.checkpoint.dir``."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return it with a fresh, short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for a job's own outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/feedlens/{name}-{uuid.uuid4().hex}"


def landed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint folder and read back.

    Unlike a checkpoint, the files have no partitioning that a later join could
    rely on, so adaptive execution may split the join's hot keys.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files as soon as the query is done."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


class Rounds:
    """The table that a loop works on: a round's result replaces that of the round before.

    Only the newest table stays on disk, without the shuffle files of its
    making, so a loop takes no more space the longer it runs.
    """

    def __init__(self, name: str) -> None:
        self.name = name
        self._path: str | None = None

    def landed(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back as :func:`landed` does; the previous table can't be read any more."""
        spark = df.sparkSession
        path = scratch_dir(spark, self.name)
        with _shuffles_removed(spark):
            df.write.parquet(path)
        if self._path:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self._path = path
        return spark.read.schema(df.schema).parquet(path)
