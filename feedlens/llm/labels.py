"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import land, sized


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column | None, most: int, longest: int) -> pa.Table:
    """Up to ``most`` labelled documents as columns ``text`` and ``label`` (0 or 1).

    Only rows where ``learn`` holds are used (a condition on ``doc_id``), and
    only texts of at most ``longest`` characters, which bounds what the driver
    receives. The choice is random but the same on every run. Ids labelled
    differently twice are left out, and so are rows without an id, text or label.
    """
    known = labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    known = known if learn is None else known.where(learn)
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    # Spare ids make up for those without a text or with a very long one.
    chosen = known.select("doc_id", "label", F.xxhash64("doc_id").alias("turn")).orderBy("turn", "doc_id").limit(most + most // 2)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where(F.length("text") <= longest)
    found = texts.join(sized(land(chosen, "labelled")), "doc_id").dropDuplicates(["doc_id"])
    return land(found.orderBy("turn", "doc_id").limit(most).select("text", "label"), "sample").toArrow()
