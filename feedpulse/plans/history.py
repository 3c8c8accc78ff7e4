"""The stored history of every user, updated by one day of both logs.

Daily reports that need first and last days or all messages ever received can
read it instead of the whole logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions import core as C
from feedpulse.operators import history as H
from feedpulse.sinks import storage
from feedpulse.sinks.day_table import DayTable
from feedpulse.sources import tables

DEFAULT_DAY = "2025-03-30"


def user_history_update(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, output: str | None = None) -> DataFrame:
    """Add ``day`` to the stored history and return the history up to its end.

    The history is built on first use. Later runs read only the days after the
    latest one stored before ``day``: just ``day`` itself in a nightly run.
    Running a day again starts from the day before it, so it replaces what the
    day had added; stored later days, which rest on it, are dropped. One row per
    user of either log: first, last and number of feed days, likes, views, and
    messages and distinct partners in both directions.
    """
    day = C.as_date(day)
    root = storage.job_dir(spark, "user_history", tables_dir, output)
    users = DayTable(spark, f"{root}/users", T.StructType([*H.HISTORY_SCHEMA.fields, T.StructField("event_date", T.DateType())]))
    contacts = DayTable(spark, f"{root}/contacts", H.CONTACTS_SCHEMA)
    eve = day - dt.timedelta(days=1)
    known = [d for d in users.days() if d < day.isoformat()]
    if not known or known[-1] < eve.isoformat():
        _extend(spark, tables_dir, users, contacts, known[-1] if known else None, eve)
    _extend(spark, tables_dir, users, contacts, eve, day)
    return users.read(day, day).select(*H.HISTORY_SCHEMA.fieldNames())


def _extend(spark, tables_dir, users: DayTable, contacts: DayTable, since, until: dt.date) -> None:
    """Store the history up to ``until``, given that up to ``since`` (None: there is none yet)."""
    first = C.as_date(since) + dt.timedelta(days=1) if since is not None else None
    span = C.time_between_days(first, until) if first else C.time_before(dt.datetime.combine(until + dt.timedelta(days=1), dt.time()))
    feed, messages = (load(spark, tables_dir).where(span) for load in (tables.feed_actions, tables.message_actions))
    before = contacts.read(None, since) if since is not None else spark.createDataFrame([], H.CONTACTS_SCHEMA)
    contacts.replace(H.new_contacts(messages, before), first or dt.date.min)
    history = users.read(since, since) if since is not None else spark.createDataFrame([], users.schema)
    new = H.add_days(history.drop("event_date"), feed, messages, contacts.read(first or dt.date.min, until))
    users.replace(new.withColumn("event_date", C.date_lit(until)), first or dt.date.min)


USER_HISTORY_SQL = """
WITH f AS (
  SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS first_day, max(CAST(timezone('UTC', time) AS DATE)) AS last_day,
         count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1
), m AS (
  SELECT * FROM message_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31 00:00:00'
), s AS (
  SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1
), r AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY 1
)
SELECT user_id, first_day, last_day, coalesce(active_days, 0) AS active_days, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM f FULL JOIN s USING (user_id) FULL JOIN r USING (user_id) WHERE user_id IS NOT NULL
"""
