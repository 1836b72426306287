"""Exact duplicates by progressive refinement.

Texts are equal when they are identical without white space. They are grouped
by length first, then by a hash of their beginning, and only texts that still
share a group are hashed whole. Each step drops the rows that can no longer
have a copy, so unique texts never reach a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import land, sized, without_dropped

WHITE_SPACE = " \t\n\v\f\r"
#: Characters of a text that the second step hashes.
HEAD = 256


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes the empty text."""
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_copies(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Find the copies among ``docs`` (``doc_id``, ``text``); returns one row per input row.

    - ``doc_id``, and ``text_hash``, which tells rows with a repeated doc_id apart;
    - ``keep_id``: the doc_id of the row of its group that stays, which is the longest original
      text and among those the smallest doc_id;
    - ``group_size``: rows with an equal text, this one included;
    - ``kept``: whether this row stays;
    - ``text_sha256``: digest of the text without white space, null for texts that
      were told apart before a full hash was needed, unless ``hash_all``.

    A null text equals an empty or blank one. A null doc_id comes after all
    others. Repeated rows count as copies, and all of them are marked like the
    one that stays. Other columns of ``docs`` are ignored.
    """
    plain = without_spaces(F.col("text"))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    lengths = land(docs.groupBy(F.length(plain).alias("size")).count().where("count > 1").select("size"), "lengths")
    keyed = docs.select("*", plain.alias("plain"), F.length(plain).alias("size"))
    headed = keyed.join(sized(lengths), "size", "left_semi").select("size", F.xxhash64(F.substring("plain", 1, HEAD)).alias("head"))
    heads = land(headed.groupBy("size", "head").count().where("count > 1").select("size", "head", F.lit(True).alias("shared")), "heads")
    full = F.when(F.lit(hash_all) | F.col("shared"), F.sha2("plain", 256))
    rows = (
        keyed.withColumn("head", F.xxhash64(F.substring("plain", 1, HEAD)))
        .join(sized(heads), ["size", "head"], "left")
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
            F.coalesce("shared", F.lit(False)).alias("shared"),
            full.alias("text_sha256"),
        )
    )
    rows = land(rows, "hashed")
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    copies = rows.where("shared").groupBy("text_sha256").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("size"))
    copies = land(copies.where("size > 1").select("text_sha256", "first.id", "first.hash", "size"), "groups")
    alone = F.col("size").isNull()
    return rows.join(sized(copies), "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as by :func:`exact_copies`."""
    rows = land(exact_copies(docs), "decisions")
    return without_dropped(docs, rows.withColumn("grouped", F.col("group_size") > 1))
