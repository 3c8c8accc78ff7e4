"""Daily ETL jobs: validated ingest of the raw logs, per-user daily tables and
the dimension report stored as one partition per day.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions import core as C
from feedpulse.operators import dimensions as D
from feedpulse.sinks import partitions, storage
from feedpulse.sinks.day_table import DayTable
from feedpulse.sources import ingest, schemas, tables

DEFAULT_AS_OF = "2025-03-31 00:00:00"
DEFAULT_DAY = "2025-03-30"
DATA_FIRST_DAY = "2025-02-03"
DATA_LAST_DAY = "2025-03-30"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        *[T.StructField(m, T.LongType()) for m in D.MEASURES],
        T.StructField("event_date", T.DateType()),
    ]
)


# --- ingest ---------------------------------------------------------------------------


LOGS = {
    "feed": ("feed_actions", schemas.FEED_ACTIONS, ingest.feed_rules),
    "messages": ("message_actions", schemas.MESSAGE_ACTIONS, ingest.message_rules),
}


def _ingest(spark, tables_dir, source, output, first_day, last_day) -> tuple[DataFrame, DataFrame]:
    """Load one log and return the accepted and the rejected rows of the days loaded, as stored."""
    name, schema, rules = LOGS[source]
    tables.use_utc(spark)
    raw = spark.read.schema(schema).parquet(tables.table_path(tables_dir, name))
    stores = ingest.stores(spark, storage.job_dir(spark, f"{name}_ingest", tables_dir, output), schema)
    first_day, last_day = first_day or last_day, last_day or first_day
    ingest.load(raw, rules(), *stores, first_day, last_day)
    accepted, rejected = (store.read(first_day, last_day) for store in stores)
    return accepted, rejected


def feed_ingest(spark: SparkSession, tables_dir: str, output: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Load raw feed files, quarantine invalid rows, store accepted rows by event day.

    Loads the days given, or all of them, and returns their accepted rows as stored.
    """
    return _ingest(spark, tables_dir, "feed", output, first_day, last_day)[0]


def message_ingest(spark: SparkSession, tables_dir: str, output: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Load raw message files, quarantine rows without sender or time, store by event day."""
    return _ingest(spark, tables_dir, "messages", output, first_day, last_day)[0]


def daily_log_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, output: str | None = None) -> DataFrame:
    """The nightly load: ``day`` of both logs into the stored tables, and a count of what came.

    ``source, status, rows, users``, always four rows. Other stored days stay as they are.
    """
    counts = []
    for source in LOGS:
        for status, rows in zip(("accepted", "rejected"), _ingest(spark, tables_dir, source, output, day, day), strict=True):
            counted = rows.agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"))
            counts.append(counted.select(F.lit(source).alias("source"), F.lit(status).alias("status"), "rows", "users"))
    return reduce(DataFrame.unionByName, counts)


DAILY_LOG_LOAD_SQL = """
WITH logs AS (
  SELECT 'feed' AS source, user_id, user_id IS NOT NULL AND coalesce(action IN ('view', 'like'), false) AS valid
  FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
  UNION ALL
  SELECT 'messages', user_id, user_id IS NOT NULL
  FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
), kinds AS (
  SELECT * FROM (VALUES ('feed'), ('messages')) s(source), (VALUES ('accepted', true), ('rejected', false)) t(status, valid)
)
SELECT source, status, count(l.valid) AS rows, count(DISTINCT user_id) AS users
FROM kinds LEFT JOIN logs l USING (source, valid) GROUP BY ALL
"""

FEED_INGEST_SQL = """
SELECT user_id, post_id, action, timezone('UTC', time) AS time, age, gender, os, exp_group, country, city, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
"""

MESSAGE_INGEST_SQL = """
SELECT user_id, receiver_id, timezone('UTC', time) AS time, CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
"""


# --- per-user daily tables ----------------------------------------------------------------


def user_daily_feed(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Likes and views of one day per user and attribute set."""
    feed = tables.feed_actions(spark, tables_dir)
    return D.user_daily_feed(feed, day, day).select(
        "event_date", "user_id", "age", "gender", "os", "likes", "views"
    )


USER_DAILY_FEED_SQL = """
SELECT DATE '2025-03-30' AS event_date, user_id, age, gender, os,
       count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
       count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
GROUP BY user_id, age, gender, os
"""


def user_daily_messages(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: DataFrame | None = None
) -> DataFrame:
    """Senders of the day before ``as_of`` who ever received a message, with
    that day's sent counts and all-history received counts.

    With the stored ``history`` of users up to that day, only the day is read.
    """
    d = C.day_offset(as_of, -1)
    msgs = tables.message_actions(spark, tables_dir)
    return D.user_daily_messages(msgs, d, d, as_of, history=history).select(
        "event_date", "user_id", "messages_sent", "users_sent", "messages_received", "users_received"
    )


USER_DAILY_MESSAGES_SQL = """
WITH m AS (SELECT * FROM message_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'),
s AS (
  SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM m WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30' GROUP BY 1
), r AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY 1
)
SELECT DATE '2025-03-30' AS event_date, user_id, messages_sent, users_sent, messages_received, users_received
FROM s JOIN r USING (user_id)
"""


def user_daily_messages_same_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Senders and receivers of one day, with both sides counted on that day."""
    msgs = tables.message_actions(spark, tables_dir)
    return D.user_daily_messages_same_day(msgs, day, day)


USER_DAILY_MESSAGES_SAME_DAY_SQL = """
WITH m AS (SELECT * FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'),
s AS (SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1),
r AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY 1
)
SELECT DATE '2025-03-30' AS event_date, user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM s FULL JOIN r USING (user_id)
"""


# --- dimension report -------------------------------------------------------------------------


def _report_table(spark, tables_dir, output) -> DayTable:
    return DayTable(spark, os.path.join(storage.job_dir(spark, "dimension_report", tables_dir, output), "report"), REPORT_SCHEMA)


def dimension_report_etl(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    output: str | None = None,
    received: str = "history",
    keep_unknown: bool = False,
    append: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Daily job: the report of the day before ``as_of``, stored as that day's
    partition of the report table.

    By default a rerun replaces the day's partition. ``append=True`` adds the
    rows instead, for tables fed by several writers (a retried append can
    then duplicate a day). ``received`` and ``keep_unknown`` choose how the
    messenger side is counted (see :func:`feedpulse.operators.dimensions.report`).
    With the stored ``history`` of users up to the report day, only that day is
    read from the logs.
    """
    d = C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of))
    msgs = tables.message_actions(spark, tables_dir).where(C.time_before(as_of))
    rows = D.report(feed, msgs, d, d, received=received, keep_unknown=keep_unknown, history_end=as_of, history=history)
    table = _report_table(spark, tables_dir, output)
    if append:
        table.append(rows)
    else:
        table.replace(rows, d, d)
    return table.read(d, d).select(*D.REPORT_COLUMNS)


DIMENSION_REPORT_SQL = """
WITH f AS (
  SELECT user_id, age, gender, os,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
  GROUP BY 1, 2, 3, 4
), mu AS (
""" + USER_DAILY_MESSAGES_SQL + """
), j AS (
  SELECT f.*, coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received,
         coalesce(users_sent, 0) AS users_sent, coalesce(users_received, 0) AS users_received
  FROM f LEFT JOIN mu USING (user_id)
), slices AS (
  SELECT 'os' AS dimension, os AS dimension_value, * EXCLUDE (os, age, gender, user_id) FROM j
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), * EXCLUDE (os, age, gender, user_id) FROM j
  UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), * EXCLUDE (os, age, gender, user_id) FROM j
)
SELECT DATE '2025-03-30' AS event_date, dimension, dimension_value,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent, CAST(sum(users_received) AS BIGINT) AS users_received
FROM slices WHERE dimension_value IS NOT NULL
GROUP BY dimension, dimension_value
"""


def dimension_report_same_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Report variant: received counts on the day only, messenger-only users kept as 'unknown'."""
    feed = tables.feed_actions(spark, tables_dir)
    msgs = tables.message_actions(spark, tables_dir)
    return D.report(feed, msgs, day, day, received="day", keep_unknown=True).select(*D.REPORT_COLUMNS)


DIMENSION_REPORT_SAME_DAY_SQL = """
WITH f AS (
  SELECT user_id, age, gender, os,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-30'
  GROUP BY 1, 2, 3, 4
), mu AS (
""" + USER_DAILY_MESSAGES_SAME_DAY_SQL + """
), j AS (
  SELECT f.age, f.gender, f.os, coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
         coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received,
         coalesce(users_sent, 0) AS users_sent, coalesce(users_received, 0) AS users_received
  FROM f FULL JOIN mu USING (user_id)
), slices AS (
  SELECT 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value, * EXCLUDE (os, age, gender) FROM j
  UNION ALL SELECT 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * EXCLUDE (os, age, gender) FROM j
  UNION ALL SELECT 'gender', coalesce(CAST(gender AS VARCHAR), 'unknown'), * EXCLUDE (os, age, gender) FROM j
)
SELECT DATE '2025-03-30' AS event_date, dimension, dimension_value,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent, CAST(sum(users_received) AS BIGINT) AS users_received
FROM slices GROUP BY dimension, dimension_value
"""


def dimension_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day=DATA_FIRST_DAY,
    last_day=DATA_LAST_DAY,
    output: str | None = None,
    days_per_job: int = 7,
) -> DataFrame:
    """Rebuild the report for a range of days, replacing each day's partition.

    Days are processed in chunks of ``days_per_job``; each chunk is one
    distributed job whose commit replaces exactly its days' partitions, and a
    progress marker per day records it. A restart after a stop skips the days
    already marked, so it redoes only unfinished ones; once the range is
    finished, the next call rebuilds all of it. Each day's rows equal the daily job run
    with ``as_of`` at the following midnight. The all-history received counts
    of every day come from one received ledger built for the whole range, so
    the message history is read once, not once per chunk.
    """
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    table = _report_table(spark, tables_dir, output)
    progress = os.path.join(table.path, "progress", f"{lo.isoformat()}_{hi.isoformat()}")
    finished = sum(n.startswith("finished-") for n in partitions.list_names(spark, progress))
    markers = os.path.join(progress, f"run-{finished}")
    done = set(partitions.list_names(spark, markers))
    feed = tables.feed_actions(spark, tables_dir)
    msgs = tables.message_actions(spark, tables_dir)
    events = None
    day = lo
    while day <= hi:
        chunk_end = min(hi, day + dt.timedelta(days=days_per_job - 1))
        todo = [
            day + dt.timedelta(days=i)
            for i in range((chunk_end - day).days + 1)
            if (day + dt.timedelta(days=i)).isoformat() not in done
        ]
        if todo:
            if events is None:
                # One pass over the message history serves every chunk: the
                # received ledger up to the end of the range, stored once.
                end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
                events = storage.materialize(D.received_events(msgs, end))
            # A chunk is finished from its start, so what is left of it has no gaps.
            table.replace(D.report(feed, msgs, min(todo), max(todo), events=events), min(todo), max(todo))
            for d in todo:
                partitions.touch(spark, os.path.join(markers, d.isoformat()))
        day = chunk_end + dt.timedelta(days=1)
    partitions.touch(spark, os.path.join(progress, f"finished-{finished}"))
    return table.read(lo, hi).select(*D.REPORT_COLUMNS)
