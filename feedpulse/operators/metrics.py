"""Daily feed and messenger metrics: the base tables behind reports and charts.

Every function takes the raw logs as DataFrames and returns an aggregated
DataFrame. Distinct user counts are exact (Spark plans them as a two-level
aggregate: first by ``(day, user_id)``, then by day, both with map-side partial
aggregation), so a hot user or hot post never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.functions.tasks import deal_out


def calendar(spark: SparkSession, first_day, last_day, name: str = "date") -> DataFrame:
    """One row per day in ``[first_day, last_day]``; its size is the day count."""
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    return spark.range(1).select(
        F.explode(F.sequence(C.date_lit(lo), C.date_lit(hi), F.expr("interval 1 day"))).alias(name)
    )


def daily_kpis(feed: DataFrame, first_day, last_day) -> DataFrame:
    """``(date, dau, views, likes, ctr)`` per UTC day with feed rows.

    views and likes need a non-null post_id; ctr is a fraction.
    """
    return (
        feed.where(C.time_between_days(first_day, last_day))
        .groupBy(C.day().alias("date"))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            C.views().alias("views"),
            C.likes().alias("likes"),
        )
        .withColumn("ctr", C.ratio("likes", "views"))
        .orderBy("date")
    )


def post_daily_stats(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Views, likes, distinct users and CTR per ``(date, post_id)``."""
    rows = feed.where(C.time_between_days(first_day, last_day) & F.col("post_id").isNotNull())
    return (
        deal_out(rows.select(C.day().alias("date"), "post_id", "user_id", "action"), "date", "post_id", "user_id")
        .groupBy("date", "post_id")
        .agg(
            C.views(False).alias("views"),
            C.likes(False).alias("likes"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("ctr", C.ratio("likes", "views"))
    )


def top_posts_per_day(feed: DataFrame, first_day, last_day, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts of each day, ranked by views then post_id.

    The rank filter lets Spark keep only ``k`` rows per day on the map side
    (a group limit before the shuffle), so hot days stay cheap.
    """
    per_post = (
        feed.where(C.time_between_days(first_day, last_day) & F.col("post_id").isNotNull())
        .groupBy(C.day().alias("date"), "post_id")
        .agg(C.likes(False).alias("likes"), C.views(False).alias("views"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("views"), F.asc("post_id"))
    return (
        per_post.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "post_id", "likes", "views")
    )


def top_post(feed: DataFrame, report_day) -> DataFrame:
    """The most viewed post of one day (ties to the lowest post_id)."""
    d = C.as_date(report_day)
    return (
        feed.where(C.time_between_days(d, d) & F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(C.likes(False).alias("likes"), C.views(False).alias("views"))
        .orderBy(F.desc("views"), F.asc("post_id"))
        .limit(1)
        .select(C.date_lit(d).alias("date"), "post_id", "likes", "views")
    )


def first_last_seen(feed: DataFrame, as_of) -> DataFrame:
    """Per user: first and last UTC day with feed rows before ``as_of``, and active days."""
    return (
        feed.where(C.time_before(as_of))
        .groupBy("user_id")
        .agg(
            F.min(C.day()).alias("first_day"),
            F.max(C.day()).alias("last_day"),
            F.count_distinct(C.day()).alias("active_days"),
        )
    )


def daily_users(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct feed users per day with rows."""
    return (
        feed.where(C.time_between_days(first_day, last_day))
        .groupBy(C.day().alias("date"))
        .agg(F.count_distinct("user_id").alias("dau"))
    )


def lifecycle(
    feed: DataFrame,
    first_day,
    last_day,
    history_end,
    churn_days: int = 15,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Per day in ``[first_day, last_day]``: dau, new_users and left_users.

    A user's first and last days come from all feed rows before ``history_end``,
    or from ``seen``, a stored table of them (``user_id, first_day, last_day``).
    New users are first seen on the day; left users were last seen
    ``churn_days`` days earlier (a user who came back is not churned). Every
    calendar day appears, with zeros where nothing matches.
    """
    spark = feed.sparkSession
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    if seen is None:
        seen = (
            feed.where(C.time_before(history_end))
            .groupBy("user_id")
            .agg(F.min(C.day()).alias("first_day"), F.max(C.day()).alias("last_day"))
        )
    new_users = (
        seen.where(F.col("first_day").between(C.date_lit(lo), C.date_lit(hi)))
        .groupBy(F.col("first_day").alias("date"))
        .agg(F.count("*").alias("new_users"))
    )
    churn_lo = lo - dt.timedelta(days=churn_days)
    churn_hi = hi - dt.timedelta(days=churn_days)
    left_users = (
        seen.where(F.col("last_day").between(C.date_lit(churn_lo), C.date_lit(churn_hi)))
        .groupBy(F.date_add("last_day", churn_days).alias("date"))
        .agg(F.count("*").alias("left_users"))
    )
    dau = daily_users(feed.where(C.time_before(history_end)), lo, hi)
    return (
        calendar(spark, lo, hi)
        .join(dau, "date", "left")
        .join(new_users, "date", "left")
        .join(left_users, "date", "left")
        .select(
            "date",
            F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
            F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
            F.coalesce("left_users", F.lit(0)).cast("long").alias("left_users"),
        )
    )


def daily_feed_engagement(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Per day with feed rows: likes and views (any post_id) and distinct users."""
    return (
        feed.where(C.time_between_days(first_day, last_day))
        .groupBy(C.day().alias("date"))
        .agg(
            C.likes(False).alias("likes"),
            C.views(False).alias("views"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_messages(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Per day: message rows with a non-null receiver."""
    return (
        messages.where(
            C.time_between_days(first_day, last_day) & F.col("receiver_id").isNotNull()
        )
        .groupBy(C.day().alias("date"))
        .agg(F.count("*").alias("messages"))
    )


def daily_engagement(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Likes, views, CTR in percent and per-user engagement per day with feed rows."""
    eng = daily_feed_engagement(feed, first_day, last_day)
    msg = daily_messages(messages, first_day, last_day)
    return (
        eng.join(msg, "date", "left")
        .withColumn("messages", F.coalesce("messages", F.lit(0)).cast("long"))
        .select(
            "date",
            "likes",
            "views",
            "users",
            C.pct("likes", "views").alias("ctr_pct"),
            C.ratio("likes", "users").alias("likes_per_user"),
            C.ratio("views", "users").alias("views_per_user"),
            "messages",
            C.ratio("messages", "users").alias("messages_per_user"),
        )
    )


def rolling_distinct_users(feed: DataFrame, first_day, last_day, window_days: int) -> DataFrame:
    """Exact distinct feed users over the ``window_days`` days ending on each day
    of ``[first_day, last_day]`` (every day present, 0 when none).

    A user active on day ``a`` is counted for the window ends ``a .. a+W-1``.
    Per user, consecutive active days closer than ``W + 1`` days give one
    unbroken run of covered ends, so each run adds +1 at its first day and -1
    ``W`` days after its last; a running sum of these deltas over the calendar
    is the distinct count. The work is one pass over distinct (user, day)
    pairs plus windows over one user's days, instead of copying every pair
    into ``W`` windows.
    """
    spark = feed.sparkSession
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    w = int(window_days)
    pairs = (
        feed.where(C.time_between_days(lo - dt.timedelta(days=w - 1), hi))
        .select("user_id", C.day().alias("day"))
        .distinct()
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    runs = pairs.select(
        "day",
        F.lag("day").over(by_user).alias("_prev"),
        F.lead("day").over(by_user).alias("_next"),
    )
    starts = runs.where(F.col("_prev").isNull() | (F.datediff("day", "_prev") > w)).select(
        F.col("day").alias("date"), F.lit(1).alias("delta")
    )
    ends = runs.where(F.col("_next").isNull() | (F.datediff("_next", "day") > w)).select(
        F.date_add("day", w).alias("date"), F.lit(-1).alias("delta")
    )
    deltas = starts.unionByName(ends).groupBy("date").agg(F.sum("delta").alias("delta"))
    # One row per calendar day: the running sum is a window over the span's days.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar(spark, lo - dt.timedelta(days=w), hi)
        .join(deltas, "date", "left")
        .select("date", F.sum(F.coalesce("delta", F.lit(0))).over(upto).alias("users"))
        .where(F.col("date").between(C.date_lit(lo), C.date_lit(hi)))
        .select("date", F.col("users").cast("long").alias("users"))
    )


def weekly_users(feed: DataFrame, first_day, last_day, baseline_days: int = 8) -> DataFrame:
    """Rolling seven-day user volume per day of ``[first_day, last_day]``.

    ``user_days_7d`` sums daily distinct users over ``d-6..d`` and
    ``baseline_user_days`` over the ``baseline_days`` days starting at
    ``d-13``: by default the eight days ``d-13..d-6``, which overlap the
    current week by one day (a flat series then shows -12.5%); use 7 for the
    previous calendar week ``d-13..d-7``. ``weekly_users`` is the exact number
    of distinct users in ``d-6..d``.
    """
    spark = feed.sparkSession
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    span_lo = lo - dt.timedelta(days=13)
    dau = daily_users(feed, span_lo, hi)
    cal = calendar(spark, span_lo, hi).join(dau, "date", "left").fillna(0, ["dau"])
    # The calendar has one row per day, so an unpartitioned window over it is small.
    w = Window.orderBy("date")
    rolled = cal.select(
        "date",
        F.sum("dau").over(w.rowsBetween(-6, 0)).alias("user_days_7d"),
        F.sum("dau").over(w.rowsBetween(-13, -14 + int(baseline_days))).alias("baseline_user_days"),
    )
    distinct7 = rolling_distinct_users(feed, lo, hi, 7).withColumnRenamed("users", "weekly_users")
    return (
        rolled.where(F.col("date").between(C.date_lit(lo), C.date_lit(hi)))
        .join(distinct7, "date", "left")
        .select(
            "date",
            F.col("user_days_7d").cast("long").alias("user_days_7d"),
            F.col("baseline_user_days").cast("long").alias("baseline_user_days"),
            C.pct_change("user_days_7d", "baseline_user_days").alias("wtw_change_pct"),
            F.coalesce("weekly_users", F.lit(0)).cast("long").alias("weekly_users"),
        )
    )


def stickiness(feed: DataFrame, first_day, last_day, window_days: int = 28) -> DataFrame:
    """Per day: daily users, distinct users of the trailing ``window_days`` days
    and their ratio (how many of the month's users come on a given day)."""
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    dau = daily_users(feed, lo, hi)
    monthly = rolling_distinct_users(feed, lo, hi, window_days)
    return monthly.join(dau, "date", "left").select(
        "date",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.col("users").alias("mau"),
        C.ratio(F.coalesce("dau", F.lit(0)), "users").alias("stickiness"),
    )


def retention_cohorts(feed: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Weekly cohorts by first feed week (weeks start on Monday, UTC): cohort
    size and users active in each of the following ``weeks`` weeks."""
    history = feed.where(C.time_before(as_of))
    pairs = history.select("user_id", F.to_date(F.date_trunc("week", "time")).alias("week")).distinct()
    first = pairs.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (
        pairs.join(first, "user_id")
        .select("cohort_week", offset.alias("week_offset"))
        .where(F.col("week_offset") <= weeks)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_users"))
    )
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        C.pct("active_users", "cohort_users").alias("retention_pct"),
    )


def digest_days(
    feed: DataFrame, messages: DataFrame, first_day, last_day, churn_days: int = 15, seen: DataFrame | None = None
) -> DataFrame:
    """Per day in ``[first_day, last_day]`` with feed rows: dau, likes and views
    (any post_id), new and churned users (first and last days over all feed
    history up to ``last_day``, or from the stored table ``seen``) and messages with a receiver."""
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    history = feed.where(C.time_before(hi + dt.timedelta(days=1)))
    eng = daily_feed_engagement(history, lo, hi).withColumnRenamed("users", "dau")
    if seen is None:
        seen = history.groupBy("user_id").agg(F.min(C.day()).alias("first_day"), F.max(C.day()).alias("last_day"))
    new_users = (
        seen.where(F.col("first_day").between(C.date_lit(lo), C.date_lit(hi)))
        .groupBy(F.col("first_day").alias("date"))
        .agg(F.count("*").alias("new_users"))
    )
    left_users = (
        seen.where(
            F.col("last_day").between(
                C.date_lit(lo - dt.timedelta(days=churn_days)), C.date_lit(hi - dt.timedelta(days=churn_days))
            )
        )
        .groupBy(F.date_add("last_day", churn_days).alias("date"))
        .agg(F.count("*").alias("left_users"))
    )
    msg = daily_messages(messages, lo, hi)
    return (
        eng.join(new_users, "date", "left")
        .join(left_users, "date", "left")
        .join(msg, "date", "left")
        .select(
            "date",
            "dau",
            "likes",
            "views",
            F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
            F.coalesce("left_users", F.lit(0)).cast("long").alias("left_users"),
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        )
    )


DIGEST_METRICS = [
    "dau",
    "new_users",
    "left_users",
    "ctr_pct",
    "likes_per_user",
    "views_per_user",
    "messages_per_user",
]


def digest_values(days: DataFrame) -> DataFrame:
    """The seven digest metrics per day from :func:`digest_days` rows."""
    return days.select(
        "date",
        F.col("dau").cast("double").alias("dau"),
        F.col("new_users").cast("double").alias("new_users"),
        F.col("left_users").cast("double").alias("left_users"),
        C.pct("likes", "views").alias("ctr_pct"),
        C.ratio("likes", "dau").alias("likes_per_user"),
        C.ratio("views", "dau").alias("views_per_user"),
        C.ratio("messages", "dau").alias("messages_per_user"),
    )
