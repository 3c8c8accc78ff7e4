"""15-minute monitoring jobs: bucket metrics, alert bands, backtests and the
live alert run that posts to the outbox.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import alerting as A
from feedpulse.sinks import outbox, storage
from feedpulse.sources import tables

FILLED_START = "2025-02-03 00:00:00"
FILLED_END = "2025-03-31 00:00:00"
DEFAULT_ALERT_AS_OF = "2025-03-31 00:00:00"


def bucket_metrics(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Six feed and messenger metrics per 15-minute bucket with feed rows."""
    return A.bucket_metrics(
        tables.feed_actions(spark, tables_dir), tables.message_actions(spark, tables_dir), start, end
    )


BUCKET_METRICS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS active_users_feed,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS active_users_messages, count(*) AS messages
  FROM message_actions GROUP BY 1
)
SELECT f.ts, CAST(f.ts AS DATE) AS date, strftime(f.ts, '%H:%M') AS hm,
       active_users_feed, likes, views, 100.0 * likes / NULLIF(views, 0) AS ctr,
       coalesce(active_users_messages, 0) AS active_users_messages, coalesce(messages, 0) AS messages
FROM f LEFT JOIN m USING (ts)
"""


def bucket_metrics_filled(
    spark: SparkSession, tables_dir: str, start=FILLED_START, end=FILLED_END
) -> DataFrame:
    """The bucket metrics with every bucket of the range present (zeros when empty)."""
    return A.bucket_metrics_filled(
        tables.feed_actions(spark, tables_dir), tables.message_actions(spark, tables_dir), start, end
    )


BUCKET_METRICS_FILLED_SQL = """
WITH cal AS (
  SELECT ts FROM generate_series(TIMESTAMP '2025-02-03 00:00:00', TIMESTAMP '2025-03-30 23:45:00', INTERVAL 15 MINUTE) t(ts)
), f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS active_users_feed,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM feed_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '2025-02-03 00:00:00' AND timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS active_users_messages, count(*) AS messages
  FROM message_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '2025-02-03 00:00:00' AND timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY 1
)
SELECT cal.ts, CAST(cal.ts AS DATE) AS date, strftime(cal.ts, '%H:%M') AS hm,
       coalesce(active_users_feed, 0) AS active_users_feed, coalesce(likes, 0) AS likes,
       coalesce(views, 0) AS views, 100.0 * likes / NULLIF(views, 0) AS ctr,
       coalesce(active_users_messages, 0) AS active_users_messages, coalesce(messages, 0) AS messages
FROM cal LEFT JOIN f USING (ts) LEFT JOIN m USING (ts)
"""


def _banded(spark, tables_dir, buckets: DataFrame, centered: bool) -> DataFrame:
    rules = tables.alert_rules(spark, tables_dir)
    return A.bands(A.to_series(buckets), rules, centered)


def iqr_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling interquartile bands per alert metric, smoothed by a centred mean (chart data)."""
    b = _banded(spark, tables_dir, bucket_metrics(spark, tables_dir), centered=True)
    return b.select("metric", "ts", "value", "q25", "q75", "down", "up")


BACKTEST_COLUMNS = ["metric", "ts", "value", "down", "up", "deviation_pct", "jump", "is_alert"]


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the alert rule over every bucket, as a live run at that moment saw it."""
    b = _banded(spark, tables_dir, bucket_metrics(spark, tables_dir), centered=False)
    return A.apply_rule(b).select(*BACKTEST_COLUMNS)


def alert_backtest_filled(
    spark: SparkSession, tables_dir: str, start=FILLED_START, end=FILLED_END
) -> DataFrame:
    """Replay the alert rule over a gap-free series, so outages raise alerts."""
    buckets = bucket_metrics_filled(spark, tables_dir, start, end)
    b = _banded(spark, tables_dir, buckets, centered=False)
    return A.apply_rule(b).select(*BACKTEST_COLUMNS)


def anomaly_alerts(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_ALERT_AS_OF, output: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """The live alert run at ``as_of``: check the latest closed bucket of each
    metric and post one outbox message per offending metric.

    The band series counts only buckets with feed rows; ``fill_gaps=True``
    includes every bucket of the window with zeros, so an ingestion outage
    raises alerts. The band series of the run is stored as chart data.
    """
    start, end = A.alert_window(as_of)
    if fill_gaps:
        buckets = bucket_metrics_filled(spark, tables_dir, start, end)
    else:
        buckets = bucket_metrics(spark, tables_dir, start, end)
    checked = A.apply_rule(_banded(spark, tables_dir, buckets, centered=False))
    root = storage.job_dir(spark, "anomaly_alerts", tables_dir, output)
    stamp = C.as_timestamp(as_of).strftime("%Y%m%dT%H%M%S")
    chart = storage.run_dir(os.path.join(root, "bands", f"as_of={stamp}"))
    checked.select("metric", "ts", "value", "q25", "q75", "down", "up", "deviation_pct", "jump", "is_alert") \
        .write.parquet(chart)
    stored = spark.read.parquet(chart).join(tables.alert_rules(spark, tables_dir), "metric")
    alerts = A.latest_alerts(stored).select(
        "metric",
        "ts",
        C.hm("ts").alias("hm"),
        "value",
        "down",
        "up",
        "deviation_pct",
        "jump",
        A.alert_text().alias("alert_text"),
    )
    outbox.post(
        A.alert_messages(alerts),
        os.path.join(storage.output_root(spark, output), "outbox", storage.source_key(tables_dir)),
    )
    return alerts


def _band_series_sql(buckets_sql: str, centered: bool) -> str:
    """DuckDB statement of the band series over a bucket query, for window sizes 5, 7 and 11."""

    def quartile(p):
        cases = " ".join(
            f"WHEN window_n = {n} AND count(value) OVER (PARTITION BY metric ORDER BY ts "
            f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
            f"THEN quantile_cont(value, {p}) OVER (PARTITION BY metric ORDER BY ts "
            f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
            for n in (5, 7, 11)
        )
        return f"CASE {cases} END"

    def smooth(c):
        cases = " ".join(
            f"WHEN window_n = {n} THEN avg({c}) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN "
            f"{n // 2} PRECEDING AND {str(n // 2) + ' FOLLOWING' if centered else 'CURRENT ROW'})"
            for n in (5, 7, 11)
        )
        return f"CASE {cases} END"

    return f"""
WITH b AS ({buckets_sql}),
series AS (
  SELECT metric, ts, value FROM (
    SELECT ts, CAST(active_users_feed AS DOUBLE) AS active_users_feed, CAST(likes AS DOUBLE) AS likes,
           CAST(views AS DOUBLE) AS views, ctr, CAST(active_users_messages AS DOUBLE) AS active_users_messages,
           CAST(messages AS DOUBLE) AS messages FROM b
  ) UNPIVOT INCLUDE NULLS (value FOR metric IN (active_users_feed, likes, views, ctr, active_users_messages, messages))
), q AS (
  SELECT s.*, r.window_n, r.multiplier, r.jump_threshold, {quartile(0.25)} AS q25, {quartile(0.75)} AS q75
  FROM series s JOIN alert_rules r USING (metric)
), raw AS (
  SELECT *, q75 + multiplier * (q75 - q25) AS raw_up, q25 - multiplier * (q75 - q25) AS raw_down FROM q
), banded AS (
  SELECT *, {smooth('raw_up')} AS up, {smooth('raw_down')} AS down,
         lag(value, 2) OVER (PARTITION BY metric ORDER BY ts) AS two_back
  FROM raw
)"""


_FLAGGED_SELECT = """
SELECT metric, ts, value, down, up,
       100.0 * (value / NULLIF((up + down) / 2, 0) - 1) AS deviation_pct,
       abs(value / NULLIF((value + two_back) / 2, 0) - 1) AS jump,
       coalesce(value < down, false) OR coalesce(value > up, false)
         OR coalesce(abs(value / NULLIF((value + two_back) / 2, 0) - 1) > jump_threshold, false) AS is_alert
FROM banded
"""

IQR_BANDS_SQL = _band_series_sql(BUCKET_METRICS_SQL, True) + "\nSELECT metric, ts, value, q25, q75, down, up FROM banded\n"
ALERT_BACKTEST_SQL = _band_series_sql(BUCKET_METRICS_SQL, False) + _FLAGGED_SELECT
ALERT_BACKTEST_FILLED_SQL = _band_series_sql(BUCKET_METRICS_FILLED_SQL, False) + _FLAGGED_SELECT
