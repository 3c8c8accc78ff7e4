"""Which active users are about to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.sinks.storage import materialize
from feedpulse.sources import tables

DEFAULT_AS_OF = "2025-03-16 00:00:00"
FEATURES = ["silence", "squared_silence", "days_3", "days_7", "days_15", "rows_15", "likes_15", "age_days", "pace"]


def _activity(feed: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """What is known at ``as_of`` of each user with a feed row in the ``days`` before."""
    ago = (F.lit(as_of.timestamp()) - F.unix_micros("time") / 1e6) / 86400
    recent = {n: ago <= n for n in (3, 7, 15)}
    users = feed.where(C.time_before(as_of) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("time").alias("last_seen"),
        F.min(ago).alias("silence"),
        F.max(ago).alias("age_days"),
        *(F.count_distinct(F.when(condition, C.day())).cast("double").alias(f"days_{n}") for n, condition in recent.items()),
        F.log1p(F.count_if(recent[15]).cast("double")).alias("rows_15"),
        F.log1p(F.count_if(recent[15] & C.is_like()).cast("double")).alias("likes_15"),
    )
    users = users.where(F.col("silence") <= days)
    return users.withColumns(
        {
            "silence": F.log1p("silence"),
            "squared_silence": F.log1p("silence") ** 2,
            "age_days": F.log1p("age_days"),
            "pace": F.col("days_15") / F.least(F.col("age_days") + 1, F.lit(15.0)),
        }
    )


def churn_prediction(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 15, cohorts: int = 3) -> DataFrame:
    """How likely each recently active user is to stay away for ``days`` days: ``user_id, last_seen, churn_probability``.

    A logistic regression learns from earlier moments, at which the outcome is
    known by ``as_of``: the latest such moment and those three days before each
    other. Nothing from ``as_of`` on is read. Where no outcome is known yet, or all
    are the same, everyone gets the share of leavers seen so far, or one half.
    """
    as_of = C.as_timestamp(as_of).replace(tzinfo=dt.timezone.utc)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of))
    known = []
    for step in range(cohorts):
        moment = as_of - dt.timedelta(days=days + 3 * step)
        later = feed.where((F.col("time") >= C.ts_lit(moment)) & (F.col("time") < C.ts_lit(moment + dt.timedelta(days=days))))
        back = later.select("user_id").distinct().withColumn("left", F.lit(0.0))
        known.append(_activity(feed, moment, days).join(back, "user_id", "left").fillna(1.0, ["left"]))
    training = known[0]
    for cohort in known[1:]:
        training = training.unionByName(cohort)
    training = materialize(training)
    share = training.agg(F.avg("left")).first()[0]
    users = _activity(feed, as_of, days)
    if share in (None, 0.0, 1.0):
        return users.select("user_id", "last_seen", F.lit(0.5 if share is None else share).alias("churn_probability"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="left", regParam=1e-3).fit(assembler.transform(training))
    scored = model.transform(assembler.transform(users))
    return scored.select("user_id", "last_seen", vector_to_array("probability")[1].alias("churn_probability"))
