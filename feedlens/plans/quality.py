"""Data-quality audits over the network tables, and relabelling of interaction types.

Audits report; they never change the input. Each count is one grouped or
global aggregation, so every audit is a single pass (plus a join where a
reference must be resolved).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, equals_ignoring_case_accents, normalize_label, ntz
from feedlens.sources import SCHEMAS, Network

# Natural key of each table, as audited for repeats.
NATURAL_KEYS: dict[str, list[str]] = {
    "users": ["id"],
    "photos": ["id"],
    "likes": ["user_id", "photo_id"],
    "comments": ["id"],
    "follows": ["follower_id", "followee_id"],
    "tags": ["id"],
    "photo_tags": ["photo_id", "tag_id"],
    "user_interactions": ["id"],
}


def null_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` with a NULL in any of ``columns``, with those columns as stored."""
    return df.where(reduce(or_, [F.col(c).isNull() for c in columns])).select(*columns)


def null_audit_table(net: Network, name: str) -> DataFrame:
    """Rows of table ``name`` that miss any of their declared values."""
    columns = [c for c, _ in SCHEMAS[name]]
    return null_audit(net.table(name), columns)


def duplicate_audit(net: Network) -> DataFrame:
    """Per table: stored rows, rows repeating another in every stored column, and natural keys held by several rows.

    One chain per table: count identical rows, roll those counts up to the
    natural key, then total; each table is scanned once.
    """
    parts = []
    for name, key in NATURAL_KEYS.items():
        df = net.table(name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = copies.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats"))
        totals = per_key.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeated_rows"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Referring columns and the table whose id they name.
REFERENCES: list[tuple[str, str, str]] = [
    ("photos", "user_id", "users"),
    ("likes", "user_id", "users"),
    ("likes", "photo_id", "photos"),
    ("comments", "user_id", "users"),
    ("comments", "photo_id", "photos"),
    ("follows", "follower_id", "users"),
    ("follows", "followee_id", "users"),
    ("photo_tags", "photo_id", "photos"),
    ("photo_tags", "tag_id", "tags"),
    ("user_interactions", "user_id", "users"),
]


def orphan_audit(net: Network) -> DataFrame:
    """Per referring column: NULL references, dangling references and distinct dangling values.

    Rows are first counted per distinct value; only those distinct values are
    matched against the target ids, and one aggregate totals them.
    """
    parts = []
    for table, column, target in REFERENCES:
        values = net.table(table).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        ids = net.table(target).select(F.col("id").alias("v")).where(F.col("v").isNotNull()).distinct()
        matched = values.join(ids.withColumn("hit", F.lit(True)), "v", "left")
        lost = F.col("v").isNotNull() & F.col("hit").isNull()
        parts.append(
            matched.agg(
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
                F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("dangling_refs"),
                F.count_if(lost).alias("dangling_values"),
            ).select(
                F.lit(f"{table}.{column}").alias("reference"),
                *[F.col(c).cast("bigint").alias(c) for c in ("null_refs", "dangling_refs", "dangling_values")],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def event_time_audit(net: Network, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per event table: rows, rows before their post, after ``as_of``, and with no time; one pass each."""
    posts = net.photos.select(F.col("id").alias("photo_id"), F.col("created_at").alias("posted_at")).where(
        F.col("photo_id").isNotNull()
    )
    parts = []
    for name in ("likes", "comments"):
        events = net.table(name).select("photo_id", "created_at").join(posts, "photo_id", "left")
        t = F.col("created_at")
        parts.append(
            events.agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(t < F.col("posted_at")).alias("before_post"),
                F.count_if(t > ntz(as_of)).alias("after_as_of"),
                F.count_if(t.isNull()).alias("null_time"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.col(c).cast("bigint").alias(c) for c in ("events", "before_post", "after_as_of", "null_time")],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def self_engagement_audit(net: Network) -> DataFrame:
    """Self-likes, self-comments and self-follows: rows, distinct accounts, share of the table."""
    owners = net.photos.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
    parts = []
    for kind, name in (("self_like", "likes"), ("self_comment", "comments")):
        per_pair = net.table(name).groupBy("photo_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        own = per_pair.join(owners, "photo_id", "left").withColumn(
            "self", F.col("user_id").isNotNull() & (F.col("user_id") == F.col("owner"))
        )
        parts.append((kind, own))
    edges = net.follows.groupBy("follower_id", "followee_id").agg(F.count(F.lit(1)).alias("n"))
    parts.append(
        (
            "self_follow",
            edges.select(
                F.col("follower_id").alias("user_id"),
                "n",
                (F.col("follower_id").isNotNull() & (F.col("follower_id") == F.col("followee_id"))).alias("self"),
            ),
        )
    )
    rows = []
    for kind, table in parts:
        stats = table.agg(
            F.coalesce(F.sum(F.when(F.col("self"), F.col("n"))), F.lit(0)).alias("rows"),
            F.count_distinct(F.when(F.col("self"), F.col("user_id"))).alias("users"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        )
        rows.append(
            stats.select(
                F.lit(kind).alias("kind"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("users").cast("bigint").alias("users"),
                F.when(F.col("total") > 0, F.col("rows") / F.col("total")).cast("double").alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def interaction_type_counts(net: Network) -> DataFrame:
    """Events per stored engagement type, and per type once case, accents and blanks are ignored.

    The stored values are counted first; only the distinct values go through
    the text normaliser.
    """
    per_value = net.user_interactions.groupBy("engagement_type").agg(F.count(F.lit(1)).alias("events"))
    labelled = per_value.withColumn("normalized", normalize_label("engagement_type"))
    per_form = labelled.groupBy(F.col("normalized").alias("form")).agg(F.sum("events").alias("normalized_events"))
    joined = labelled.join(per_form, F.col("normalized").eqNullSafe(F.col("form")), "inner")
    return joined.select(
        "engagement_type",
        F.col("events").cast("bigint").alias("events"),
        "normalized",
        F.col("normalized_events").cast("bigint").alias("normalized_events"),
    )


def relabel_values(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """``df`` with every whole value of ``column`` equal to ``old`` (ignoring case and accents) set to ``new``.

    Other values, blanks around a value included, and NULLs are left as they are.
    """
    match = equals_ignoring_case_accents(F.col(column), old)
    return df.withColumn(column, F.when(match, F.lit(new)).otherwise(F.col(column)))


def relabel_interactions(net: Network) -> DataFrame:
    """The interaction log with engagement type ``Like`` renamed to ``Heart``, every row kept."""
    return relabel_values(net.user_interactions, "engagement_type", "Like", "Heart")


def relabelled_rows(net: Network) -> DataFrame:
    """One row: how many interaction rows the relabelling changes."""
    match = equals_ignoring_case_accents(F.col("engagement_type"), "Like")
    return net.user_interactions.agg(F.count_if(match).cast("bigint").alias("changed_rows"))
