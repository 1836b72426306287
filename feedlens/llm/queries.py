"""The corpus operators over the stored tables, as functions of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.alignment import align
from feedlens.llm.exact_copies import exact_copies
from feedlens.llm.jaccard_join import jaccard_join
from feedlens.llm.language_model import text_probabilities
from feedlens.llm.mixing import mix
from feedlens.llm.packing import pack, token_pieces
from feedlens.llm.quality import quality_scores
from feedlens.llm.sharding import place
from feedlens.llm.toxicity import toxicity_scores
from feedlens.llm.warc import archived_pages
from feedlens.llm.whitening import whiten

SHARDS = [f"shard-{i:04d}" for i in range(256)]


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The part of ``folds`` that a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    """Scores with the documents marked that the classifier did not learn from."""
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's class of near-duplicates and number of links, at a similarity of 0.8 on five words in a row."""
    return jaccard_join(_table(spark, source, "documents"))


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document; one part in five is held out from learning."""
    held_out = _fold(5) == 0
    return _judged(toxicity_scores(_table(spark, source, "documents"), _table(spark, source, "labels"), ~held_out), held_out)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes from every document."""
    return mix(_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where every document's tokens lie in packed training sequences of 4096, without the tokens."""
    return pack(token_pieces(_table(spark, source, "documents")))


def log_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Log-probability of every document under a recurrent language model; one part in seven is held out."""
    held_out = _fold(7) == 2
    return text_probabilities(_table(spark, source, "documents"), F.coalesce(~held_out, F.lit(True))).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )


def shard_placement(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document among 256, with the slot that decided it."""
    return place(_table(spark, source, "documents"), SHARDS).select("doc_id", "source", "slot", "shard")


def quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document; one part in three is held out from learning."""
    held_out = _fold(3) == 1
    return _judged(quality_scores(_table(spark, source, "documents"), _table(spark, source, "labels"), ~held_out), held_out)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of equal texts, the one that stays, and the digest of the text without white space."""
    return exact_copies(_table(spark, source, "documents"), hash_all=True)


def web_archive(spark: SparkSession, source: str) -> DataFrame:
    """Every page as read back from a content-addressed archive: a response, or a revisit of an equal payload."""
    return archived_pages(_table(spark, source, "pages"))


def token_alignment(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    return align(_table(spark, source, "documents")).documents


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The coordinates of every embedding along the first 16 principal components, each with unit variance."""
    return whiten(_table(spark, source, "embeddings"))
