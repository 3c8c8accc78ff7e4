"""What is known about every user up to a day, kept current one day at a time.

A history holds one row per user: first and last feed day, active days, likes,
views, and messages and distinct partners in both directions. All of these add
up over days, except that a partner counts only once. So a second table keeps
every (sender, receiver) pair with the day of its first message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions import core as C

COUNTS = ["active_days", "likes", "views", "messages_sent", "users_sent", "messages_received", "users_received"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
)
CONTACTS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("receiver_id", T.LongType()), T.StructField("event_date", T.DateType())]
)


def new_contacts(messages: DataFrame, known: DataFrame) -> DataFrame:
    """``user_id, receiver_id, event_date`` of the first message of each pair that isn't in ``known``."""
    pairs = messages.where(F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull()).groupBy("user_id", "receiver_id")
    return pairs.agg(F.min(C.day()).alias("event_date")).join(known, ["user_id", "receiver_id"], "left_anti")


def add_days(history: DataFrame, feed: DataFrame, messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """``history`` after the rows of ``feed`` and ``messages``, which lie on days it doesn't cover yet.

    ``contacts`` are the new ones of these days. All parts are brought to the same columns
    and summed per user, with partial sums before the one shuffle.
    """
    days = feed.groupBy("user_id", C.day().alias("day")).agg(C.likes().alias("likes"), C.views().alias("views"))
    parts = [days.select("user_id", F.col("day").alias("first_day"), F.col("day").alias("last_day"), F.lit(1).alias("active_days"), "likes", "views")]
    parts.append(messages.groupBy("user_id").agg(F.count("receiver_id").alias("messages_sent")))
    received = messages.where(F.col("receiver_id").isNotNull()).groupBy(F.col("receiver_id").alias("user_id"))
    parts.append(received.agg(F.count("*").alias("messages_received")))
    parts.append(contacts.groupBy("user_id").agg(F.count("*").alias("users_sent")))
    parts.append(contacts.groupBy(F.col("receiver_id").alias("user_id")).agg(F.count("*").alias("users_received")))
    for part in parts:
        history = history.unionByName(part.where(F.col("user_id").isNotNull()), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return history.groupBy("user_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), *sums)
