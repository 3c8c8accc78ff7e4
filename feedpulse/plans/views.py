"""Row-level views of the logs: validated scans, date and arm filters, metric
series in long form and the per-user daily activity table.

These are the inputs that the report, ETL and experiment jobs build on,
exposed as jobs of their own for inspection and for downstream users.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import alerting as A
from feedpulse.operators import dimensions as D
from feedpulse.operators import metrics as M
from feedpulse.plans import digests
from feedpulse.sinks import outbox, storage
from feedpulse.sources import tables

DEFAULT_AS_OF = "2025-03-31 00:00:00"


def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log with its declared schema."""
    return tables.feed_actions(spark, tables_dir)


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with its declared schema."""
    return tables.message_actions(spark, tables_dir)


SCAN_FEED_SQL = """
SELECT user_id, post_id, action, timezone('UTC', time) AS time, age, gender, os, exp_group, country, city, source
FROM feed_actions
"""

SCAN_MESSAGES_SQL = "SELECT user_id, receiver_id, timezone('UTC', time) AS time FROM message_actions"


def feed_between(spark: SparkSession, tables_dir: str, first_day="2025-02-17", last_day="2025-02-23") -> DataFrame:
    """Feed rows whose UTC day lies in ``[first_day, last_day]`` (both ends included)."""
    return tables.feed_actions(spark, tables_dir).where(C.time_between_days(first_day, last_day))


FEED_BETWEEN_SQL = SCAN_FEED_SQL + """
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-02-23'
"""


def feed_last_days(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Feed rows of the ``days`` full UTC days before ``as_of``."""
    d = C.day_offset(as_of, -1)
    return tables.feed_actions(spark, tables_dir).where(
        C.time_between_days(d - dt.timedelta(days=days - 1), d) & C.time_before(as_of)
    )


FEED_LAST_DAYS_SQL = SCAN_FEED_SQL + """
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
"""


def feed_closed_buckets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rows from the start of the UTC day before ``as_of`` up to the open 15-minute bucket."""
    start, end = A.alert_window(as_of)
    return A.time_window(tables.feed_actions(spark, tables_dir), start, end)


FEED_CLOSED_BUCKETS_SQL = SCAN_FEED_SQL + """
WHERE timezone('UTC', time) >= TIMESTAMP '2025-03-30 00:00:00' AND timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
"""


def feed_in_arms(spark: SparkSession, tables_dir: str, arms=(1, 2)) -> DataFrame:
    """Feed rows of the chosen experiment arms."""
    return tables.feed_actions(spark, tables_dir).where(F.col("exp_group").isin([int(a) for a in arms]))


FEED_IN_ARMS_SQL = SCAN_FEED_SQL + " WHERE exp_group IN (1, 2)\n"


def series_before(
    spark: SparkSession, tables_dir: str, metric: str = "dau", cutoff="2025-03-10",
    first_day="2025-02-03", last_day="2025-03-30",
) -> DataFrame:
    """One daily metric (dau, views, likes or ctr) up to, not including, ``cutoff``."""
    daily = M.daily_kpis(tables.feed_actions(spark, tables_dir), first_day, last_day)
    return daily.where(F.col("date") < C.date_lit(cutoff)).select(
        "date", F.col(metric).cast("double").alias("value")
    )


SERIES_BEFORE_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(count(DISTINCT user_id) AS DOUBLE) AS value
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-09'
GROUP BY 1
"""


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six 15-minute metrics in long form ``(metric, ts, value)``, one series per metric."""
    buckets = A.bucket_metrics(tables.feed_actions(spark, tables_dir), tables.message_actions(spark, tables_dir))
    return A.to_series(buckets).select("metric", "ts", "value")


def user_daily_activity(spark: SparkSession, tables_dir: str, day="2025-03-30") -> DataFrame:
    """Feed groups and messenger counts of one day joined per user (full outer):
    feed-only users have zero messages, messenger-only users have NULL
    attributes and zero likes and views."""
    feed = D.user_daily_feed(tables.feed_actions(spark, tables_dir), day, day)
    msgs = D.user_daily_messages_same_day(tables.message_actions(spark, tables_dir), day, day)
    return feed.join(msgs, ["event_date", "user_id"], "full").select(
        "event_date", "user_id", "age", "gender", "os",
        *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in D.MEASURES],
    )


def preview_units(spark: SparkSession, tables_dir: str, experiment_id: int = 21, rows: int = 5) -> DataFrame:
    """The first ``rows`` unit rows of an experiment, ordered by arm and user: a quick look."""
    from feedpulse.plans.experiments import exp_user_metrics

    return exp_user_metrics(spark, tables_dir, experiment_id).orderBy("exp_group", "user_id").limit(rows)


PREVIEW_UNITS_SQL = """
SELECT * FROM (
  SELECT e.experiment_id, f.exp_group, f.user_id,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions f JOIN experiments e
    ON f.exp_group IN (e.control_group, e.treatment_group)
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date
  WHERE e.experiment_id = 21
  GROUP BY 1, 2, 3
) ORDER BY exp_group, user_id LIMIT 5
"""


def outbox_messages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Post the weekly report and the daily digest for ``as_of`` and return the outbox.

    Each message is keyed by report and day, so repeated runs leave one copy.
    """
    digests.weekly_kpi_report(spark, tables_dir, as_of, output).count()
    digests.daily_digest(spark, tables_dir, as_of, output).count()
    path = os.path.join(storage.output_root(spark, output), "outbox", storage.source_key(tables_dir))
    day = C.day_offset(as_of, -1).isoformat()
    return (
        outbox.read(spark, path)
        .where(F.col("kind").isin("weekly_kpi_report", "daily_digest") & (F.col("period") == day))
        .select("kind", "subject", "period", "text")
    )

