"""15-minute metric series, rolling interquartile bands and the alert rule.

Bucket metrics aggregate the raw logs by 15-minute UTC bucket (feed and
messenger separately, then a join on the bucket), so the series has one row
per bucket however many events there are. Bands are window functions
partitioned by metric over that series: a series is bounded by the time span,
not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.functions.tasks import deal_out

METRICS = ["active_users_feed", "likes", "views", "ctr", "active_users_messages", "messages"]
BUCKET_COLUMNS = ["ts", "date", "hm", *METRICS]


def time_window(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time < end`` (either bound may be omitted)."""
    if start is not None:
        df = df.where(F.col("time") >= C.ts_lit(start))
    if end is not None:
        df = df.where(F.col("time") < C.ts_lit(end))
    return df


def feed_buckets(feed: DataFrame, start=None, end=None) -> DataFrame:
    rows = time_window(feed, start, end).select(C.bucket_start().alias("ts"), "user_id", "post_id", "action")
    return (
        deal_out(rows, "ts", "user_id")
        .groupBy("ts")
        .agg(
            F.count_distinct("user_id").alias("active_users_feed"),
            C.likes().alias("likes"),
            C.views().alias("views"),
        )
    )


def message_buckets(messages: DataFrame, start=None, end=None) -> DataFrame:
    return (
        time_window(messages, start, end)
        .groupBy(C.bucket_start().alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("active_users_messages"),
            F.count("*").alias("messages"),
        )
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "ts",
        F.to_date("ts").alias("date"),
        C.hm("ts").alias("hm"),
        F.coalesce("active_users_feed", F.lit(0)).cast("long").alias("active_users_feed"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        C.pct("likes", "views").alias("ctr"),
        F.coalesce("active_users_messages", F.lit(0)).cast("long").alias("active_users_messages"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
    )


def bucket_metrics(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Six metrics per 15-minute bucket that has feed rows (messages joined on)."""
    return _finish(
        feed_buckets(feed, start, end).join(message_buckets(messages, start, end), "ts", "left")
    )


def bucket_calendar(spark: SparkSession, start, end) -> DataFrame:
    """Every 15-minute bucket start in ``[start, end)``."""
    lo, hi = C.as_timestamp(start), C.as_timestamp(end)
    n = int((hi - lo).total_seconds() // C.BUCKET_SECONDS)
    step = C.BUCKET_SECONDS * 1_000_000
    return spark.range(n).select(
        F.timestamp_micros(F.unix_micros(C.ts_lit(lo)) + F.col("id") * F.lit(step)).alias("ts")
    )


def bucket_metrics_filled(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """The bucket metrics with every bucket of ``[start, end)`` present, zeros when empty."""
    cal = bucket_calendar(feed.sparkSession, start, end)
    return _finish(
        cal.join(feed_buckets(feed, start, end), "ts", "left").join(
            message_buckets(messages, start, end), "ts", "left"
        )
    )


def to_series(buckets: DataFrame) -> DataFrame:
    """Long form ``(metric, ts, value)``, one series per metric."""
    wide = buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in METRICS])
    return wide.unpivot("ts", METRICS, "metric", "value")


def bands(series: DataFrame, rules: DataFrame, centered: bool) -> DataFrame:
    """Rolling interquartile bands per metric series.

    q25 and q75 are interpolated quartiles of the ``n`` values just before each
    row (NULL unless all ``n`` exist and are non-null); raw bands are
    ``q75 + a*iqr`` and ``q25 - a*iqr``; ``up`` and ``down`` are means of the
    non-null raw bands over ``n//2`` rows around the row (``centered``) or
    over the row and the ``n//2`` rows before it (what a live run saw).
    Frame sizes are constants in Spark, so one expression is built per
    distinct window size in the rules table.
    """
    sizes = sorted(r.window_n for r in rules.select("window_n").distinct().collect())
    x = series.join(rules, "metric")
    order = Window.partitionBy("metric").orderBy("ts")
    q25 = q75 = None
    for n in sizes:
        frame = order.rowsBetween(-n, -1)
        full = F.count("value").over(frame) == n
        p25 = F.when(full, F.percentile("value", 0.25).over(frame))
        p75 = F.when(full, F.percentile("value", 0.75).over(frame))
        q25 = (F.when(F.col("window_n") == n, p25) if q25 is None else q25.when(F.col("window_n") == n, p25))
        q75 = (F.when(F.col("window_n") == n, p75) if q75 is None else q75.when(F.col("window_n") == n, p75))
    x = x.withColumn("q25", q25).withColumn("q75", q75)
    iqr = F.col("q75") - F.col("q25")
    x = x.withColumn("raw_up", F.col("q75") + F.col("multiplier") * iqr).withColumn(
        "raw_down", F.col("q25") - F.col("multiplier") * iqr
    )
    up = down = None
    for n in sizes:
        h = n // 2
        frame = order.rowsBetween(-h, h if centered else 0)
        u, d = F.avg("raw_up").over(frame), F.avg("raw_down").over(frame)
        up = F.when(F.col("window_n") == n, u) if up is None else up.when(F.col("window_n") == n, u)
        down = F.when(F.col("window_n") == n, d) if down is None else down.when(F.col("window_n") == n, d)
    return x.withColumn("up", up).withColumn("down", down)


def apply_rule(banded: DataFrame) -> DataFrame:
    """Add deviation from the band middle, the jump ratio and the alert flag."""
    order = Window.partitionBy("metric").orderBy("ts")
    v = F.col("value")
    two_back = F.lag("value", 2).over(order)
    middle = (F.col("up") + F.col("down")) / 2
    x = banded.withColumn("deviation_pct", (F.try_divide(v, middle) - 1) * 100).withColumn(
        "jump", F.abs(F.try_divide(v, (v + two_back) / 2) - 1)
    )
    flag = (
        F.coalesce(v < F.col("down"), F.lit(False))
        | F.coalesce(v > F.col("up"), F.lit(False))
        | F.coalesce(F.col("jump") > F.col("jump_threshold"), F.lit(False))
    )
    return x.withColumn("is_alert", flag)


def latest_alerts(checked: DataFrame) -> DataFrame:
    """Rows of the last bucket of each series that break a rule."""
    last = Window.partitionBy("metric").orderBy(F.desc("ts"))
    return checked.withColumn("_r", F.row_number().over(last)).where((F.col("_r") == 1) & F.col("is_alert")).drop("_r")


def alert_text() -> F.Column:
    return F.format_string(
        "Alert %s at %s %s: value %.2f, band %.2f..%.2f, deviation %.2f%%, jump %.2f",
        F.col("metric"),
        F.date_format("ts", "yyyy-MM-dd"),
        C.hm("ts"),
        F.col("value"),
        F.col("down"),
        F.col("up"),
        F.col("deviation_pct"),
        F.col("jump"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Outbox messages of ``alerts``, one per metric and bucket."""
    return alerts.select(
        F.lit("anomaly_alert").alias("kind"),
        F.col("metric").alias("subject"),
        F.date_format("ts", "yyyy-MM-dd HH:mm").alias("period"),
        F.col("alert_text").alias("text"),
    )


def alert_window(as_of) -> tuple[dt.datetime, dt.datetime]:
    """From the start of the UTC day before ``as_of`` to the start of its open bucket."""
    t = C.as_timestamp(as_of)
    start = dt.datetime(t.year, t.month, t.day) - dt.timedelta(days=1)
    secs = (t - dt.datetime(t.year, t.month, t.day)).total_seconds()
    end = dt.datetime(t.year, t.month, t.day) + dt.timedelta(
        seconds=(secs // C.BUCKET_SECONDS) * C.BUCKET_SECONDS
    )
    return start, end
