"""Declared schemas of the network tables and their loaders.

Every table is read whole with its declared column types. A declared column
that is missing from the files is an error; columns beyond the declared ones
pass through unchanged, after the declared ones. The posts table stores its
time column as ``created_dat``; loaders expose it as ``created_at`` so that
every table uses the same name.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of each table, as (column, Spark type) in stored order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "users": [("id", "bigint"), ("username", "string"), ("created_at", "timestamp_ntz")],
    "photos": [
        ("id", "bigint"),
        ("image_url", "string"),
        ("user_id", "bigint"),
        ("created_at", "timestamp_ntz"),
    ],
    "likes": [("user_id", "bigint"), ("photo_id", "bigint"), ("created_at", "timestamp_ntz")],
    "comments": [
        ("id", "bigint"),
        ("comment_text", "string"),
        ("user_id", "bigint"),
        ("photo_id", "bigint"),
        ("created_at", "timestamp_ntz"),
    ],
    "follows": [
        ("follower_id", "bigint"),
        ("followee_id", "bigint"),
        ("created_at", "timestamp_ntz"),
    ],
    "tags": [("id", "bigint"), ("tag_name", "string"), ("created_at", "timestamp_ntz")],
    "photo_tags": [("photo_id", "bigint"), ("tag_id", "bigint")],
    "user_interactions": [
        ("id", "bigint"),
        ("user_id", "bigint"),
        ("created_at", "timestamp_ntz"),
        ("engagement_type", "string"),
    ],
}

# Stored names that a table may use instead of the declared one.
ALIASES: dict[str, dict[str, str]] = {"photos": {"created_dat": "created_at"}}

TABLES = tuple(SCHEMAS)


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires."""


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}


def struct_type(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a ``StructType``; every field is nullable."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in SCHEMAS[name]])


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Location of table ``name`` under ``source``: ``name.parquet`` or a ``name`` folder, on any file system Spark reads."""
    base = source.rstrip("/")
    candidate, folder = f"{base}/{name}.parquet", f"{base}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return folder if not files.exists(path(candidate)) and files.exists(path(folder)) else candidate


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename stored aliases, check and cast the declared columns, keep extras last."""
    aliases = ALIASES.get(name, {})
    present = set(df.columns)
    for stored, declared in aliases.items():
        if stored in present and declared not in present:
            df = df.withColumnRenamed(stored, declared)
    columns = set(df.columns)
    declared = SCHEMAS[name]
    missing = [c for c, _ in declared if c not in columns]
    if missing:
        raise MissingColumnError(f"table {name} lacks declared column(s): {', '.join(missing)}")
    kinds = dict(df.dtypes)
    selected = [
        F.col(c) if kinds[c] == t else F.col(c).cast(t).alias(c) for c, t in declared
    ]
    names = {c for c, _ in declared}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*selected, *extras)


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``source`` whole, with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name}")
    return conform(spark.read.parquet(table_path(spark, source, name)), name)


@dataclass
class Network:
    """The eight tables of a photo-sharing network, each read on first use.

    Build one with :meth:`load` over a folder of Parquet tables, or with
    :meth:`of` from DataFrames already in hand (each is conformed the same way).
    With ``share_measures`` set, jobs that run many analyses over one network
    materialise each shared per-post and per-account measure once, in
    ``measures``, and every analysis reads it from there.
    """

    spark: SparkSession
    source: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    share_measures: bool = False
    measures: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, source: str, share_measures: bool = False) -> "Network":
        return cls(spark, source, share_measures=share_measures)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Network":
        return cls(spark, None, {k: conform(v, k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.source is None:
                raise KeyError(f"network has no table {name}")
            self.frames[name] = load_table(self.spark, self.source, name)
        return self.frames[name]

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def photos(self) -> DataFrame:
        return self.table("photos")

    @cached_property
    def likes(self) -> DataFrame:
        return self.table("likes")

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("comments")

    @cached_property
    def follows(self) -> DataFrame:
        return self.table("follows")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @cached_property
    def photo_tags(self) -> DataFrame:
        return self.table("photo_tags")

    @cached_property
    def user_interactions(self) -> DataFrame:
        return self.table("user_interactions")
