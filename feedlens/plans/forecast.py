"""Which active accounts will fall silent: a model learned from the quarter before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, months_before, ntz
from feedlens.operators.lineage import landed
from feedlens.plans.measures import activity_events
from feedlens.sources import Network

FEATURES = ["recent", "latest_month", "earlier", "likes", "comments", "posts", "days_silent", "days_known"]


def _log_count(condition: Column) -> Column:
    return F.log1p(F.count_if(condition).cast("double"))


def _active_accounts(events: DataFrame, as_of: Column, months: int) -> DataFrame:
    """Features of every account with an act in the ``months`` before ``as_of``, from acts before ``as_of`` alone."""
    at, kind = F.col("created_at"), F.col("kind")
    recent = at >= as_of - F.make_ym_interval(F.lit(0), F.lit(months))

    def days(first: Column) -> Column:
        return F.log1p(F.timestamp_diff("HOUR", first, as_of) / F.lit(24.0))

    return (
        events.where(at < as_of)
        .groupBy("user_id")
        .agg(
            F.count_if(recent).alias("acts"),
            _log_count(recent).alias("recent"),
            _log_count(at >= as_of - F.make_ym_interval(F.lit(0), F.lit(1))).alias("latest_month"),
            _log_count(~recent).alias("earlier"),
            _log_count(recent & (kind == "like")).alias("likes"),
            _log_count(recent & (kind == "comment")).alias("comments"),
            _log_count(recent & (kind == "post")).alias("posts"),
            days(F.max(at)).alias("days_silent"),
            days(F.min(at)).alias("days_known"),
        )
        .where("acts > 0")
    )


def _acting_from(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Accounts with an act from ``start`` up to but not including ``end``."""
    return events.where((F.col("created_at") >= start) & (F.col("created_at") < end)).select("user_id").distinct()


def quiet_probability(net: Network, as_of: str = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """For each account active in the ``months`` before ``as_of``, the predicted chance that it does nothing in as many months after.

    A logistic regression on how much, how lately and in what way accounts
    acted, learned at ``as_of`` minus ``months``, when the outcome was known by
    ``as_of``. Only acts stamped before ``as_of`` are read, so the date may be
    today. Accounts are rows of ``users``. Without earlier activity to learn
    from, or if all accounts shared one outcome, the chance is that of the
    accounts learned from, or one half if there were none.
    """
    users = net.users.select(F.col("id").alias("user_id")).distinct()
    events = activity_events(net).where(F.col("user_id").isNotNull() & (F.col("created_at") < ntz(as_of)))
    then = months_before(as_of, months)
    quiet = ~F.coalesce("acted", F.lit(False))
    later = _acting_from(events, then, ntz(as_of)).withColumn("acted", F.lit(True))
    known = _active_accounts(events, then, months).join(users, "user_id", "left_semi").join(later, "user_id", "left")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = landed(vectors.transform(known.withColumn("quiet", quiet.cast("double"))).select("features", "quiet"), "quiet-accounts")
    active = _active_accounts(events, ntz(as_of), months).join(users, "user_id", "left_semi")
    share = learned.agg(F.avg("quiet")).first()[0]
    if share is None or share in (0.0, 1.0):
        return active.select("user_id", F.lit(0.5 if share is None else share).alias("quiet_probability"))
    model = LogisticRegression(labelCol="quiet", regParam=1e-4, maxIter=50).fit(learned)
    scored = model.transform(vectors.transform(active))
    return scored.select("user_id", vector_to_array("probability")[1].alias("quiet_probability"))


def churn_forecast(net: Network, as_of: str, months: int = 3) -> DataFrame:
    """:func:`quiet_probability` at a past ``as_of``, beside what happened in the ``months`` after it (``went_quiet``)."""
    end = ntz(as_of) + F.make_ym_interval(F.lit(0), F.lit(months))
    acted = _acting_from(activity_events(net), ntz(as_of), end).withColumn("acted", F.lit(True))
    return quiet_probability(net, as_of, months).join(acted, "user_id", "left").select(
        "user_id", "quiet_probability", F.col("acted").isNull().alias("went_quiet")
    )
