"""Scheduled report jobs that end in a message: the weekly KPI report, the
daily digest with day-over-day changes, and the week-over-week chart data.

Texts are posted to the outbox keyed by report and day, so a rerun of the same
day sends nothing new.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import metrics as M
from feedpulse.sinks import outbox, storage
from feedpulse.sources import tables

DEFAULT_AS_OF = "2025-03-31 00:00:00"


def _outbox_path(spark, tables_dir, output):
    return os.path.join(storage.output_root(spark, output), "outbox", storage.source_key(tables_dir))


def daily_metric_changes(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None
) -> DataFrame:
    """Day-over-day change of the seven digest metrics for every day, in long form."""
    feed = tables.feed_actions(spark, tables_dir)
    lo, hi = map(C.as_date, tables.day_span(feed, first_day, last_day))
    msgs = tables.message_actions(spark, tables_dir)
    values = M.digest_values(M.digest_days(feed, msgs, lo - dt.timedelta(days=1), hi))
    long = values.unpivot("date", M.DIGEST_METRICS, "metric", "value")
    prev = long.select(
        F.date_add("date", 1).alias("date"), "metric", F.col("value").alias("previous_value")
    )
    return (
        long.where(F.col("date") >= C.date_lit(lo))
        .join(prev, ["date", "metric"], "left")
        .select("date", "metric", "value", "previous_value",
                C.pct_change("value", "previous_value").alias("change_pct"))
    )


DAILY_METRIC_CHANGES_SQL = """
WITH hist AS (SELECT * FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) <= DATE '2025-03-30'),
seen AS (
  SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS first_day, max(CAST(timezone('UTC', time) AS DATE)) AS last_day
  FROM hist GROUP BY 1
), d AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM hist WHERE CAST(timezone('UTC', time) AS DATE) >= DATE '2025-02-02' GROUP BY 1
), m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS messages FROM message_actions
  WHERE receiver_id IS NOT NULL GROUP BY 1
), v AS (
  SELECT d.date,
         CAST(dau AS DOUBLE) AS dau,
         CAST((SELECT count(*) FROM seen WHERE first_day = d.date) AS DOUBLE) AS new_users,
         CAST((SELECT count(*) FROM seen WHERE last_day + INTERVAL 15 DAY = d.date) AS DOUBLE) AS left_users,
         100.0 * likes / NULLIF(views, 0) AS ctr_pct,
         CAST(likes AS DOUBLE) / dau AS likes_per_user,
         CAST(views AS DOUBLE) / dau AS views_per_user,
         CAST(coalesce(m.messages, 0) AS DOUBLE) / dau AS messages_per_user
  FROM d LEFT JOIN m USING (date)
), long AS (
  SELECT date, metric, value FROM v UNPIVOT INCLUDE NULLS (value FOR metric IN
    (dau, new_users, left_users, ctr_pct, likes_per_user, views_per_user, messages_per_user))
)
SELECT cur.date, cur.metric, cur.value, prev.value AS previous_value,
       100.0 * (cur.value / NULLIF(prev.value, 0) - 1) AS change_pct
FROM long cur LEFT JOIN long prev ON prev.metric = cur.metric AND prev.date + INTERVAL 1 DAY = cur.date
WHERE cur.date >= DATE '2025-02-03'
"""


def daily_digest(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    output: str | None = None,
    round_first: bool = True,
    history: DataFrame | None = None,
) -> DataFrame:
    """One-row digest of the day before ``as_of``: seven metrics with their
    day-over-day change, weekly volume and the top post; the text is posted
    to the outbox once per day.

    Ratio metrics are shown rounded to two places, and by default their
    change is computed from the rounded value of the day (as the digest
    has always been read); ``round_first=False`` uses the unrounded value.
    With the stored ``history`` of users up to that day, only two weeks of the
    logs are read.
    """
    d = C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of))
    msgs = tables.message_actions(spark, tables_dir).where(C.time_before(as_of))
    days = M.digest_days(feed, msgs, d - dt.timedelta(days=13), d, seen=history)
    vals = M.digest_values(days)
    on_d = F.col("date") == C.date_lit(d)
    on_prev = F.col("date") == C.date_lit(d - dt.timedelta(days=1))
    in_week = F.col("date") >= C.date_lit(d - dt.timedelta(days=6))
    in_base = F.col("date") <= C.date_lit(d - dt.timedelta(days=6))
    aggs = [F.sum(F.when(in_week, F.col("dau"))).alias("wau"), F.sum(F.when(in_base, F.col("dau"))).alias("wau_base")]
    for m in M.DIGEST_METRICS:
        aggs += [F.max(F.when(on_d, F.col(m))).alias(m), F.max(F.when(on_prev, F.col(m))).alias(f"_{m}_prev")]
    one = vals.agg(*aggs)
    counts = {"dau", "new_users", "left_users"}
    cols = [C.date_lit(d).alias("date")]
    for m in ["dau"]:
        cols += [F.col(m).cast("long").alias(m), C.round2(C.pct_change(m, f"_{m}_prev")).alias(f"{m}_dtd_pct")]
    cols += [F.col("wau").cast("long").alias("wau"), C.round2(C.pct_change("wau", "wau_base")).alias("wau_wtw_pct")]
    for m in M.DIGEST_METRICS[1:]:
        if m in counts:
            cols += [F.col(m).cast("long").alias(m), C.round2(C.pct_change(m, f"_{m}_prev")).alias(f"{m}_dtd_pct")]
        else:
            current = C.round2(m) if round_first else F.col(m)
            change = "ctr_dtd_pct" if m == "ctr_pct" else f"{m}_dtd_pct"
            cols += [C.round2(m).alias(m), C.round2(C.pct_change(current, f"_{m}_prev")).alias(change)]
    top = M.top_post(feed, d).select(
        F.col("post_id").alias("top_post_id"), F.col("likes").alias("top_post_likes"), F.col("views").alias("top_post_views")
    )
    digest = one.select(*cols).join(top.withColumn("date", C.date_lit(d)), "date", "left")
    text = F.format_string(
        "Digest for %s: DAU %d (%+.2f%%), WAU %d (%+.2f%%), new %d, left %d, CTR %.2f%%, "
        "likes/user %.2f, views/user %.2f, messages/user %.2f, top post %s (%s views)",
        F.date_format("date", "dd/MM/yy"), F.col("dau"), F.coalesce("dau_dtd_pct", F.lit(0.0)),
        F.col("wau"), F.coalesce("wau_wtw_pct", F.lit(0.0)), F.col("new_users"), F.col("left_users"),
        F.coalesce("ctr_pct", F.lit(0.0)), F.coalesce("likes_per_user", F.lit(0.0)),
        F.coalesce("views_per_user", F.lit(0.0)), F.coalesce("messages_per_user", F.lit(0.0)),
        F.coalesce(F.col("top_post_id").cast("string"), F.lit("none")),
        F.coalesce(F.col("top_post_views").cast("string"), F.lit("0")),
    )
    result = storage.materialize(digest.withColumn("digest_text", text))
    outbox.post(
        result.select(F.lit("daily_digest").alias("kind"), F.lit("all").alias("subject"),
                      F.col("date").cast("string").alias("period"), F.col("digest_text").alias("text")),
        _outbox_path(spark, tables_dir, output),
    )
    return result


def week_comparison(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: DataFrame | None = None
) -> DataFrame:
    """Last week's daily users, new users, churned users and CTR beside this week's.

    With the stored ``history`` of users up to the day before ``as_of``, only two
    weeks of the log are read.
    """
    lo, hi = C.day_offset(as_of, -14), C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir)
    life = M.lifecycle(feed, lo, hi, as_of, seen=history)
    eng = M.daily_feed_engagement(feed.where(C.time_before(as_of)), lo, hi).select(
        "date", C.pct("likes", "views").alias("ctr_pct")
    )
    boundary = C.date_lit(lo + dt.timedelta(days=7))
    previous = F.col("date") < boundary
    return life.join(eng, "date", "left").select(
        "date",
        F.when(previous, F.date_add("date", 7)).otherwise(F.col("date")).alias("chart_date"),
        F.when(previous, "previous week").otherwise("current week").alias("week"),
        "dau",
        "new_users",
        "left_users",
        "ctr_pct",
    )


def weekly_kpi_report(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """The last seven days in thousands and percent, with yesterday's summary in the outbox."""
    d = C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of))
    k = M.daily_kpis(feed, d - dt.timedelta(days=6), d)
    text = F.format_string(
        "Feed report for %s: DAU %.2fk, likes %.2fk, views %.2fk, CTR %.2f%%",
        F.date_format("date", "dd/MM/yy"),
        C.round2("dau_k"), C.round2("likes_k"), C.round2("views_k"), F.coalesce(C.round2("ctr_pct"), F.lit(0.0)),
    )
    rows = k.select(
        "date",
        F.date_format("date", "MM-dd").alias("day_label"),
        (F.col("dau") / 1000.0).alias("dau_k"),
        (F.col("likes") / 1000.0).alias("likes_k"),
        (F.col("views") / 1000.0).alias("views_k"),
        C.pct("likes", "views").alias("ctr_pct"),
    )
    result = storage.materialize(rows.withColumn("report_text", F.when(F.col("date") == C.date_lit(d), text)))
    outbox.post(
        result.where(F.col("report_text").isNotNull()).select(
            F.lit("weekly_kpi_report").alias("kind"), F.lit("feed").alias("subject"),
            F.col("date").cast("string").alias("period"), F.col("report_text").alias("text"),
        ),
        _outbox_path(spark, tables_dir, output),
    )
    return result.orderBy("date")


WEEK_COMPARISON_SQL = """
WITH seen AS (
  SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS first_day, max(CAST(timezone('UTC', time) AS DATE)) AS last_day
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1
), cal AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-03-17', DATE '2025-03-30', INTERVAL 1 DAY) t(d)
), f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS dau,
         100.0 * count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr_pct
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1
)
SELECT cal.date,
       CASE WHEN cal.date < DATE '2025-03-24' THEN CAST(cal.date + INTERVAL 7 DAY AS DATE) ELSE cal.date END AS chart_date,
       CASE WHEN cal.date < DATE '2025-03-24' THEN 'previous week' ELSE 'current week' END AS week,
       coalesce(f.dau, 0) AS dau,
       (SELECT count(*) FROM seen WHERE first_day = cal.date) AS new_users,
       (SELECT count(*) FROM seen WHERE last_day + INTERVAL 15 DAY = cal.date) AS left_users,
       f.ctr_pct
FROM cal LEFT JOIN f USING (date)
"""
