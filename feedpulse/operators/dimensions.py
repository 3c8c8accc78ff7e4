"""The daily dimension report: feed and messenger totals sliced by os, age and gender.

Per report day the job builds a feed table (one row per user and attribute
set) and a messenger table (one row per user), joins them on ``(day, user)``
and sums six measures with one grouping-sets aggregate, which Spark runs as a
single Expand + partial aggregation instead of three passes.

Received-message counts in the default mode cover all history up to the end of
the report day. For many days at once (a backfill) they are computed as an
as-of running sum: per receiver, daily received counts and first-contact days
of each sender are unioned with the (user, day) points that need an answer,
and a running sum ordered by day answers every point. Each window partition is
one user's days, so it is bounded by the number of days, never by traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C

DIMENSIONS = ["os", "age", "gender"]
MEASURES = ["likes", "views", "messages_sent", "messages_received", "users_sent", "users_received"]
REPORT_COLUMNS = ["event_date", "dimension", "dimension_value", *MEASURES]


def user_daily_feed(feed: DataFrame, first_day, last_day) -> DataFrame:
    """``(event_date, user_id, age, gender, os, likes, views)``; NULL attributes
    are values of their own and os is kept as stored."""
    return (
        feed.where(C.time_between_days(first_day, last_day))
        .groupBy(C.day().alias("event_date"), "user_id", "age", "gender", "os")
        .agg(C.likes().alias("likes"), C.views().alias("views"))
    )


def daily_senders(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Per (day, sender): messages with a receiver and distinct receivers."""
    return (
        messages.where(C.time_between_days(first_day, last_day))
        .groupBy(C.day().alias("event_date"), "user_id")
        .agg(
            F.count("receiver_id").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )


def daily_receivers(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Per (day, receiver): messages received and distinct senders that day."""
    return (
        messages.where(C.time_between_days(first_day, last_day) & F.col("receiver_id").isNotNull())
        .groupBy(C.day().alias("event_date"), F.col("receiver_id").alias("user_id"))
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct(F.col("user_id")).alias("users_received"),
        )
    )


def received_events(messages: DataFrame, history_end) -> DataFrame:
    """Per receiver and day before ``history_end``: messages received (``n``) and
    senders writing to that receiver for the first time (``new_senders``).

    A running sum of these over a receiver's days gives all-history received
    counts as of any day; the table is small next to the log (one row per
    receiver and active day), so a backfill builds it once for all its days.
    """
    m = messages.where(C.time_before(history_end) & F.col("receiver_id").isNotNull()).select(
        F.col("receiver_id").alias("user_id"), F.col("user_id").alias("sender"), C.day().alias("day")
    )
    per_day = m.groupBy("user_id", "day").agg(F.count("*").alias("n"))
    first_contact = (
        m.groupBy("user_id", "sender").agg(F.min("day").alias("day"))
        .groupBy("user_id", "day")
        .agg(F.count("*").alias("new_senders"))
    )
    return per_day.join(first_contact, ["user_id", "day"], "full").select(
        "user_id",
        "day",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("new_senders", F.lit(0)).alias("new_senders"),
    )


def received_asof(events: DataFrame, points: DataFrame) -> DataFrame:
    """For each ``(event_date, user_id, lookup_day)`` of ``points``: received
    messages and distinct senders summed over the user's event days up to
    ``lookup_day``. Users who never received anything get no row."""
    evts = events.select(
        "user_id", "day", F.lit(0).alias("_kind"), "n", "new_senders", F.lit(None).cast("date").alias("event_date")
    )
    asks = points.select(
        "user_id", F.col("lookup_day").alias("day"), F.lit(1).alias("_kind"),
        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("new_senders"),
        "event_date",
    )
    upto = Window.partitionBy("user_id").orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        evts.unionByName(asks)
        .select(
            "user_id",
            "event_date",
            "_kind",
            F.sum("n").over(upto).alias("messages_received"),
            F.sum("new_senders").over(upto).alias("users_received"),
        )
        .where((F.col("_kind") == 1) & (F.col("messages_received") > 0))
        .select("event_date", "user_id", "messages_received", "users_received")
    )


def received_history(messages: DataFrame, points: DataFrame, history_end) -> DataFrame:
    """For each ``(event_date, user_id, lookup_day)`` of ``points``: messages
    received and distinct senders over all rows up to the end of
    ``lookup_day`` and before ``history_end``. Users who never received
    anything get no row."""
    return received_asof(received_events(messages, history_end), points)


def user_daily_messages(
    messages: DataFrame,
    first_day,
    last_day,
    history_end=None,
    events: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Senders of each day who ever received a message, with sent counts for
    the day and received counts over all history up to the end of that day.

    ``history_end`` (default: the end of ``last_day``) lets a daily run that
    starts later than midnight count, for its report day, every received row
    before the run's ``as_of``. For a single day, a stored ``history`` of all
    users up to its end can give the received counts instead of the log.
    """
    if history is not None:
        received = history.where("messages_received > 0").select("user_id", "messages_received", "users_received")
        return daily_senders(messages, first_day, last_day).join(received, "user_id")
    last = C.as_date(last_day)
    hi = C.as_timestamp(history_end) if history_end is not None else dt.datetime.combine(
        last + dt.timedelta(days=1), dt.time()
    )
    last_lookup = (hi - dt.timedelta(microseconds=1)).date()
    senders = daily_senders(messages.where(C.time_before(hi)), first_day, last_day)
    points = senders.select(
        "event_date",
        "user_id",
        F.when(F.col("event_date") == C.date_lit(last), C.date_lit(last_lookup))
        .otherwise(F.col("event_date"))
        .alias("lookup_day"),
    )
    if events is None:
        asked = points.select(F.col("user_id").alias("receiver_id")).distinct()
        events = received_events(messages.join(asked, "receiver_id", "left_semi"), hi)
    received = received_asof(events, points)
    return senders.join(received, ["event_date", "user_id"])


def user_daily_messages_same_day(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Everyone who sent or received on a day, with both sides counted that day."""
    sent = daily_senders(messages, first_day, last_day)
    recv = daily_receivers(messages, first_day, last_day)
    return sent.join(recv, ["event_date", "user_id"], "full").select(
        "event_date",
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ["messages_sent", "users_sent", "messages_received", "users_received"]],
    )


def report(
    feed: DataFrame,
    messages: DataFrame,
    first_day,
    last_day,
    received: str = "history",
    keep_unknown: bool = False,
    history_end=None,
    events: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Long-form report rows for every day in ``[first_day, last_day]``.

    ``received='history'`` keeps only senders who ever received a message and
    counts received messages over all history; ``'day'`` counts both sides on
    the day and includes pure receivers. Messenger users without feed rows
    are dropped unless ``keep_unknown``, which keeps them (and NULL
    attributes) under the value ``unknown``. ``events`` may carry a prebuilt
    :func:`received_events` table covering every day of the range, and
    ``history`` the stored user history up to the end of a single day.
    """
    fu = user_daily_feed(feed, first_day, last_day)
    if received == "history":
        mu = user_daily_messages(messages, first_day, last_day, history_end, events, history)
    elif received == "day":
        mu = user_daily_messages_same_day(messages, first_day, last_day)
    else:
        raise ValueError("received must be 'history' or 'day'")
    how = "full" if keep_unknown else "left"
    joined = fu.join(mu, ["event_date", "user_id"], how).select(
        "event_date", *DIMENSIONS, *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES]
    )
    if keep_unknown:
        # Before grouping, so that a stored "unknown" and a missing value are one group.
        joined = joined.withColumns({d: F.coalesce(F.col(d).cast("string"), F.lit("unknown")) for d in DIMENSIONS})
    sets = [["event_date", d] for d in DIMENSIONS]
    agg = joined.groupingSets(sets, "event_date", *DIMENSIONS).agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        *[F.grouping(d).alias(f"_g_{d}") for d in DIMENSIONS],
    )
    dimension = F.when(F.col("_g_os") == 0, "os").when(F.col("_g_age") == 0, "age").otherwise("gender")
    value = (
        F.when(F.col("_g_os") == 0, F.col("os"))
        .when(F.col("_g_age") == 0, F.col("age").cast("string"))
        .otherwise(F.col("gender").cast("string"))
    )
    out = agg.select("event_date", dimension.alias("dimension"), value.alias("dimension_value"), *MEASURES)
    if not keep_unknown:
        out = out.where(F.col("dimension_value").isNotNull())
    return out
