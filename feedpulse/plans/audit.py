"""What is wrong with the raw logs, day by day, before anyone trusts figures made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators.metrics import calendar
from feedpulse.sources import tables

BUCKETS = 96  # quarters of an hour in a day


def _row_identity(log: DataFrame) -> list[Column]:
    """Two hashes of all columns; together they tell rows apart as the columns themselves would.

    A hash passes over nulls, so which columns are null is a part of it.
    """
    nulls = sum(F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(log.columns))
    return [F.xxhash64(F.lit(seed), nulls, *log.columns).alias(f"h{seed}") for seed in (1, 2)]


def _audit(log: DataFrame, source: str, checks: dict[str, Column], arm: str | None = None) -> DataFrame:
    spark = log.sparkSession
    log = log.where("time is not null")
    first, last = log.agg(F.to_date(F.min("time")), F.to_date(F.max("time"))).first()
    if first is None:
        first, last = "1970-01-02", "1970-01-01"
    day = C.day().alias("date")
    buckets = log.groupBy(day, C.bucket_start().alias("bucket")).agg(
        F.count("*").alias("rows"), *(F.count_if(failed).alias(name) for name, failed in checks.items())
    )
    days = buckets.groupBy("date").agg(F.count("*").alias("filled"), F.sum("rows").alias("rows"), *(F.sum(c).alias(c) for c in checks))
    repeats = log.groupBy(day, *_row_identity(log)).agg((F.count("*") - 1).alias("more"))
    days = days.join(repeats.groupBy("date").agg(F.sum("more").alias("repeated_rows")), "date", "left")
    if arm:
        users = log.groupBy(day, "user_id").agg((F.min(arm) != F.max(arm)).alias("mixed"))
        users = users.groupBy("date").agg(F.count("user_id").alias("users"), F.count_if("mixed").alias("mixed_arms"))
        days = days.join(users, "date", "left")
    days = calendar(spark, first, last).join(days, "date", "left").fillna(0)

    def row(name: str, affected: Column, total: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), total.cast("long").alias("total"), affected.cast("long").alias("affected"))

    rows = [row(name, F.col(name), F.col("rows")) for name in ("repeated_rows", *checks)]
    rows.append(row("silent_buckets", BUCKETS - F.col("filled"), F.lit(BUCKETS)))
    if arm:
        rows.append(row("mixed_arms", F.col("mixed_arms"), F.col("users")))
    return days.select(F.lit(source).alias("source"), "date", F.inline(F.array(*rows))).withColumn("share_pct", C.pct("affected", "total"))


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of both logs for every day: ``source, date, check_name, total, affected, share_pct``.

    Checks are repeated rows, missing values, actions and systems spelled in
    unknown ways, quarters of an hour without any row, and users in two arms.
    Days without rows are included.
    """
    feed = tables.feed_actions(spark, tables_dir)
    missing = {f"null_{c}": F.col(c).isNull() for c in ("post_id", "age", "os", "city")}
    unknown = {
        "unknown_action": ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False)),
        "unknown_os": ~F.col("os").isin("Android", "iOS"),
    }
    messages = tables.message_actions(spark, tables_dir)
    return _audit(feed, "feed", missing | unknown, arm="exp_group").unionByName(
        _audit(messages, "messages", {"null_receiver_id": F.col("receiver_id").isNull()})
    )


_DAYS_SQL = """
  SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', time) AS DATE)), max(CAST(timezone('UTC', time) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
"""

LOG_QUALITY_SQL = f"""
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions),
m AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM message_actions),
fd AS ({_DAYS_SQL} FROM feed_actions), md AS ({_DAYS_SQL} FROM message_actions),
fc AS (
  SELECT fd.date, count(f.date) AS total,
         count(f.date) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f g WHERE g.date = fd.date)) AS repeated_rows,
         count(f.date) FILTER (WHERE post_id IS NULL) AS null_post_id, count(f.date) FILTER (WHERE age IS NULL) AS null_age,
         count(f.date) FILTER (WHERE os IS NULL) AS null_os, count(f.date) FILTER (WHERE city IS NULL) AS null_city,
         count(f.date) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS unknown_action,
         count(f.date) FILTER (WHERE os NOT IN ('Android', 'iOS')) AS unknown_os,
         96 - count(DISTINCT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS silent_buckets
  FROM fd LEFT JOIN f USING (date) GROUP BY fd.date
), mc AS (
  SELECT md.date, count(m.date) AS total,
         count(m.date) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m g WHERE g.date = md.date)) AS repeated_rows,
         count(m.date) FILTER (WHERE receiver_id IS NULL) AS null_receiver_id,
         96 - count(DISTINCT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS silent_buckets
  FROM md LEFT JOIN m USING (date) GROUP BY md.date
), arms AS (
  SELECT date, count(arms) AS total, count(*) FILTER (WHERE arms > 1) AS affected
  FROM fd LEFT JOIN (SELECT date, user_id, count(DISTINCT exp_group) AS arms FROM f GROUP BY 1, 2) USING (date) GROUP BY 1
), long AS (
  SELECT 'feed' AS source, date, check_name, CASE check_name WHEN 'silent_buckets' THEN 96 ELSE total END AS total, affected
  FROM fc UNPIVOT (affected FOR check_name IN
    (repeated_rows, null_post_id, null_age, null_os, null_city, unknown_action, unknown_os, silent_buckets))
  UNION ALL SELECT 'feed', date, 'mixed_arms', total, affected FROM arms
  UNION ALL
  SELECT 'messages', date, check_name, CASE check_name WHEN 'silent_buckets' THEN 96 ELSE total END, affected
  FROM mc UNPIVOT (affected FOR check_name IN (repeated_rows, null_receiver_id, silent_buckets))
)
SELECT *, 100.0 * affected / nullif(total, 0) AS share_pct FROM long
"""
