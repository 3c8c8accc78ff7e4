"""Daily report jobs over a folder of tables: KPI series, lifecycle, engagement,
top posts and weekly volume.

Each job takes ``(spark, tables_dir, ...parameters)`` and returns a DataFrame.
Dates are UTC days; ``as_of`` is the exclusive end of the data a run may see,
so reruns of a past day give the same answer as the run on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import metrics
from feedpulse.sources import tables

DATA_FIRST_DAY = "2025-02-03"
DATA_LAST_DAY = "2025-03-30"
DEFAULT_AS_OF = "2025-03-31 00:00:00"


def daily_kpis(
    spark: SparkSession, tables_dir: str, first_day=DATA_FIRST_DAY, last_day=DATA_LAST_DAY
) -> DataFrame:
    """Daily active users, views, likes and CTR (a fraction) per UTC day."""
    return metrics.daily_kpis(tables.feed_actions(spark, tables_dir), first_day, last_day)


DAILY_KPIS_SQL = """
SELECT date, dau, views, likes, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date,
         count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-30'
  GROUP BY 1
) ORDER BY date
"""


def post_daily_stats(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None
) -> DataFrame:
    """Views, likes, distinct users and CTR per post and day."""
    return metrics.post_daily_stats(tables.feed_actions(spark, tables_dir), first_day, last_day)


POST_DAILY_STATS_SQL = """
SELECT date, post_id, views, likes, users, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) AS users
  FROM feed_actions
  WHERE post_id IS NOT NULL
    AND CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-30'
  GROUP BY 1, 2
)
"""


def top_posts_per_day(
    spark: SparkSession,
    tables_dir: str,
    first_day=None,
    last_day=None,
    k: int = 10,
) -> DataFrame:
    """The k most viewed posts of every day, for trending-content reports."""
    return metrics.top_posts_per_day(tables.feed_actions(spark, tables_dir), first_day, last_day, k)


TOP_POSTS_PER_DAY_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, post_id, likes, views FROM (
  SELECT date, post_id, likes, views,
         row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id ASC) AS rank
  FROM (
    SELECT CAST(timezone('UTC', time) AS DATE) AS date, post_id,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views
    FROM feed_actions
    WHERE post_id IS NOT NULL
      AND CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-30'
    GROUP BY 1, 2
  )
) WHERE rank <= 10
"""


def top_post(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The most viewed post of the day before ``as_of``."""
    report_day = C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of))
    return metrics.top_post(feed, report_day)


TOP_POST_SQL = """
SELECT DATE '2025-03-30' AS date, post_id, likes, views FROM (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE post_id IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
  GROUP BY 1
) ORDER BY views DESC, post_id ASC LIMIT 1
"""


def user_first_last_seen(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: first and last day of feed activity and number of active days."""
    return metrics.first_last_seen(tables.feed_actions(spark, tables_dir), as_of)


USER_FIRST_LAST_SEEN_SQL = """
SELECT user_id,
       min(CAST(timezone('UTC', time) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', time) AS DATE)) AS last_day,
       count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days
FROM feed_actions
WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY user_id
"""


def user_lifecycle(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, churn_days: int = 15, history: DataFrame | None = None
) -> DataFrame:
    """Daily active, new and churned users over the 14 days before ``as_of``.

    With the stored ``history`` of users up to the day before ``as_of``, only
    these days of the log are read.
    """
    feed = tables.feed_actions(spark, tables_dir)
    return metrics.lifecycle(
        feed, C.day_offset(as_of, -14), C.day_offset(as_of, -1), as_of, churn_days, history
    )


USER_LIFECYCLE_SQL = """
WITH seen AS (
  SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS first_day,
         max(CAST(timezone('UTC', time) AS DATE)) AS last_day
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY user_id
), cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2025-03-17', DATE '2025-03-30', INTERVAL 1 DAY) t(d)
), dau AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS dau
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1
)
SELECT cal.date,
       coalesce(dau.dau, 0) AS dau,
       (SELECT count(*) FROM seen WHERE first_day = cal.date) AS new_users,
       (SELECT count(*) FROM seen WHERE last_day + INTERVAL 15 DAY = cal.date) AS left_users
FROM cal LEFT JOIN dau USING (date)
"""


def daily_engagement(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likes, views, CTR in percent and per-user engagement over the last 14 days."""
    return metrics.daily_engagement(
        tables.feed_actions(spark, tables_dir),
        tables.message_actions(spark, tables_dir),
        C.day_offset(as_of, -14),
        C.day_offset(as_of, -1),
    )


DAILY_ENGAGEMENT_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(DISTINCT user_id) AS users
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-17' AND DATE '2025-03-30'
  GROUP BY 1
), m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS messages
  FROM message_actions
  WHERE receiver_id IS NOT NULL
    AND CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-17' AND DATE '2025-03-30'
  GROUP BY 1
)
SELECT f.date, likes, views, users,
       100.0 * likes / NULLIF(views, 0) AS ctr_pct,
       CAST(likes AS DOUBLE) / users AS likes_per_user,
       CAST(views AS DOUBLE) / users AS views_per_user,
       coalesce(m.messages, 0) AS messages,
       CAST(coalesce(m.messages, 0) AS DOUBLE) / users AS messages_per_user
FROM f LEFT JOIN m USING (date)
"""


def weekly_users(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None, baseline_days: int = 8
) -> DataFrame:
    """Rolling seven-day user volume, its weekly change, and distinct weekly users."""
    feed = tables.feed_actions(spark, tables_dir)
    return metrics.weekly_users(feed, *tables.day_span(feed, first_day, last_day), baseline_days)


WEEKLY_USERS_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2025-01-21', DATE '2025-03-30', INTERVAL 1 DAY) t(d)
), dau AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS dau
  FROM feed_actions GROUP BY 1
), filled AS (
  SELECT cal.date, coalesce(dau.dau, 0) AS dau FROM cal LEFT JOIN dau USING (date)
), rolled AS (
  SELECT date,
         CAST(sum(dau) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS user_days_7d,
         CAST(sum(dau) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS BIGINT) AS baseline_user_days
  FROM filled
)
SELECT r.date, user_days_7d, baseline_user_days,
       100.0 * (CAST(user_days_7d AS DOUBLE) / NULLIF(baseline_user_days, 0) - 1) AS wtw_change_pct,
       (SELECT count(DISTINCT user_id) FROM feed_actions
         WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN r.date - INTERVAL 6 DAY AND r.date) AS weekly_users
FROM rolled r
WHERE r.date BETWEEN DATE '2025-02-03' AND DATE '2025-03-30'
"""


def dau_mau_stickiness(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None, window_days: int = 28
) -> DataFrame:
    """Daily users against distinct users of the trailing 28 days, per day."""
    feed = tables.feed_actions(spark, tables_dir)
    return metrics.stickiness(feed, *tables.day_span(feed, first_day, last_day), window_days)


DAU_MAU_STICKINESS_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-02-03', DATE '2025-03-30', INTERVAL 1 DAY) t(d)
), pairs AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
), dau AS (SELECT day AS date, count(*) AS dau FROM pairs GROUP BY 1)
SELECT cal.date, coalesce(dau.dau, 0) AS dau,
       (SELECT count(DISTINCT user_id) FROM pairs WHERE day BETWEEN cal.date - INTERVAL 27 DAY AND cal.date) AS mau,
       CAST(coalesce(dau.dau, 0) AS DOUBLE) / NULLIF((SELECT count(DISTINCT user_id) FROM pairs
         WHERE day BETWEEN cal.date - INTERVAL 27 DAY AND cal.date), 0) AS stickiness
FROM cal LEFT JOIN dau USING (date)
"""


def retention_cohorts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Weekly first-seen cohorts and the share of each still active in later weeks."""
    return metrics.retention_cohorts(tables.feed_actions(spark, tables_dir), as_of, weeks)


RETENTION_COHORTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
), first AS (SELECT user_id, min(week) AS cohort_week FROM pairs GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY 1),
active AS (
  SELECT f.cohort_week, CAST((p.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
  FROM pairs p JOIN first f USING (user_id)
  WHERE (p.week - f.cohort_week) / 7 <= 8
  GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, s.cohort_users, a.active_users,
       100.0 * a.active_users / s.cohort_users AS retention_pct
FROM active a JOIN sizes s USING (cohort_week)
"""
