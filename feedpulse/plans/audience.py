"""How an audience moves: between feed and messenger week by week, and through its first two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import ranks
from feedpulse.sinks.storage import materialize
from feedpulse.sources import tables

DEFAULT_AS_OF = "2025-03-31 00:00:00"


def _week(time="time"):
    return F.to_date(F.date_trunc("week", time)).alias("week")


def audience_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users go from which state to which, week by week: ``week, from_state, to_state, users, share_pct``.

    A user is in the state ``feed``, ``messenger``, ``both`` or ``none`` by the
    feed rows and sent messages of the week, and comes from ``new`` in the first
    active one. ``share_pct`` relates to all with the same state in the week
    before. Only active weeks are kept per user: a longer absence is one entry
    and one exit in a running sum, not a row for each week.
    """
    feed = tables.feed_actions(spark, tables_dir).select("user_id", _week(), F.lit(1).alias("feed"), F.lit(0).alias("sent"))
    sent = tables.message_actions(spark, tables_dir).select("user_id", _week(), F.lit(0).alias("feed"), F.lit(1).alias("sent"))
    active = feed.unionByName(sent).where("user_id is not null and week is not null").groupBy("user_id", "week")
    active = active.agg(F.max("feed").alias("feed"), F.max("sent").alias("sent"))
    state = F.when(F.col("feed") + F.col("sent") == 2, "both").when(F.col("feed") == 1, "feed").otherwise("messenger")
    own = Window.partitionBy("user_id").orderBy("week")
    active = active.withColumn("state", state)
    steps = materialize(
        active.select(
            "week",
            "state",
            F.lag("week").over(own).alias("before"),
            F.lag("state").over(own).alias("from"),
            F.lead("week").over(own).alias("next"),
        )
        .groupBy("week", "state", "before", "from", "next")
        .agg(F.count("*").alias("users"))
    )
    last = steps.agg(F.max("week")).first()[0]
    if last is None:
        return spark.createDataFrame([], "week date, from_state string, to_state string, users long, share_pct double")

    came = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.date_sub("week", 7), F.col("from")).otherwise("none")
    arrivals = steps.select("week", came.alias("from_state"), F.col("state").alias("to_state"), "users")
    away = steps.where(F.col("next").isNull() | (F.col("next") > F.date_add("week", 7)))
    leaving = away.select(F.date_add("week", 7).alias("week"), F.col("state").alias("from_state"), F.lit("none").alias("to_state"), "users")

    # Users who stay away: in from the second week without a row, out with their next one.
    entries = away.select(F.date_add("week", 14).alias("week"), "users")
    exits = away.where("next is not null").select(F.col("next").alias("week"), (-F.col("users")).alias("users"))
    changes = entries.unionByName(exits).groupBy("week").agg(F.sum("users").alias("users"))
    first = steps.agg(F.min("week").alias("first"))
    weeks = first.select(F.explode(F.sequence("first", C.date_lit(last), F.expr("interval 7 days"))).alias("week"))
    upto = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)  # one row per week
    staying = weeks.join(changes, "week", "left").select(
        "week", F.lit("none").alias("from_state"), F.lit("none").alias("to_state"), F.sum(F.coalesce("users", F.lit(0))).over(upto).alias("users")
    )
    moves = arrivals.unionByName(leaving).unionByName(staying).where(F.col("week") <= C.date_lit(last))
    counts = moves.groupBy("week", "from_state", "to_state").agg(F.sum("users").alias("users")).where("users > 0")
    share = 100.0 * F.col("users") / F.sum("users").over(Window.partitionBy("week", "from_state"))
    return counts.withColumn("share_pct", share)


AUDIENCE_TRANSITIONS_SQL = """
WITH f AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week FROM feed_actions),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week FROM message_actions),
a AS (
  SELECT user_id, week, CASE WHEN m.week IS NULL THEN 'feed' WHEN f.week IS NULL THEN 'messenger' ELSE 'both' END AS state
  FROM f FULL JOIN m USING (user_id, week) WHERE user_id IS NOT NULL AND week IS NOT NULL
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a
), followed AS (
  SELECT u.user_id, w.week, coalesce(a.state, 'none') AS state
  FROM (SELECT user_id, min(week) AS first FROM a GROUP BY 1) u JOIN weeks w ON w.week >= u.first
  LEFT JOIN a ON a.user_id = u.user_id AND a.week = w.week
), steps AS (
  SELECT week, coalesce(lag(state) OVER (PARTITION BY user_id ORDER BY week), 'new') AS from_state, state AS to_state FROM followed
)
SELECT week, from_state, to_state, count(*) AS users,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY week, from_state) AS share_pct
FROM steps GROUP BY week, from_state, to_state
"""


def onboarding_funnel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where new users drop out: ``week, source, step, users, pct_joined, median_hours``.

    Users join with their first feed row. Each later step needs the one before:
    ``liked`` and then ``messaged`` within seven days, ``stayed`` with a feed row in
    the seven days after. Only users whose two weeks are over by ``as_of`` count.
    ``median_hours`` is the time from joining to the step.
    """
    feed = tables.feed_actions(spark, tables_dir).where(C.time_before(as_of) & F.col("user_id").isNotNull())
    sent = tables.message_actions(spark, tables_dir).where(C.time_before(as_of))

    def after(days: int):
        return F.col("joined") + F.expr(f"interval {24 * days} hours")

    first = F.min(F.struct("time", "source"))
    users = feed.groupBy("user_id").agg(first.alias("first"), F.min(F.when(C.is_like(), F.col("time"))).alias("liked"))
    users = users.select("user_id", F.col("first.time").alias("joined"), F.col("first.source").alias("source"), "liked")
    users = users.where(after(14) <= C.ts_lit(as_of)).withColumn("liked", F.when(F.col("liked") < after(7), F.col("liked")))
    users = materialize(users)
    likers = users.where("liked is not null").select("user_id", "joined", "liked")
    messaged = sent.join(likers, "user_id").where((F.col("time") >= F.col("liked")) & (F.col("time") < after(7)))
    messaged = materialize(messaged.groupBy("user_id", "joined").agg(F.min("time").alias("messaged")))
    stayed = feed.select("user_id", "time").join(messaged, "user_id").where((F.col("time") >= after(7)) & (F.col("time") < after(14)))
    stayed = stayed.groupBy("user_id").agg(F.min("time").alias("stayed"))
    users = users.join(messaged.drop("joined"), "user_id", "left").join(stayed, "user_id", "left")

    steps = ["joined", "liked", "messaged", "stayed"]
    reached = F.inline(F.array(*(F.struct(F.lit(s).alias("step"), F.col(s).alias("at")) for s in steps)))
    by = ["week", "source", "step"]
    hours = F.when(F.col("at").isNotNull(), (F.unix_micros("at") - F.unix_micros("joined")) / 3.6e9)
    long = materialize(users.select(_week("joined"), "source", "joined", reached).select(*by, hours.alias("hours")))
    counts = long.groupBy(*by).agg(F.count("hours").alias("users"), F.count("*").alias("joined"))
    medians = ranks.exact_percentiles(long.withColumn("source", F.coalesce("source", F.lit(""))), by, "hours", [0.5]).drop("n")
    return counts.withColumn("named", F.coalesce("source", F.lit(""))).join(
        medians.withColumnRenamed("source", "named"), ["week", "named", "step"], "left"
    ).select(*by, "users", C.pct("users", "joined").alias("pct_joined"), F.col("p_0").alias("median_hours"))


ONBOARDING_FUNNEL_SQL = """
WITH f AS (SELECT user_id, action, source, timezone('UTC', time) AS t FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31'),
m AS (SELECT user_id, timezone('UTC', time) AS t FROM message_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31'),
j AS (
  SELECT user_id, min(t) AS t0 FROM f WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(t) + INTERVAL 14 DAY <= TIMESTAMP '2025-03-31'
), l AS (
  SELECT j.*, (SELECT min(source) FROM f WHERE f.user_id = j.user_id AND f.t = j.t0) AS source,
         (SELECT min(t) FROM f WHERE f.user_id = j.user_id AND action = 'like' AND t < t0 + INTERVAL 7 DAY) AS t1 FROM j
), g AS (
  SELECT l.*, (SELECT min(t) FROM m WHERE m.user_id = l.user_id AND t >= t1 AND t < t0 + INTERVAL 7 DAY) AS t2 FROM l
), s AS (
  SELECT g.*, CASE WHEN t2 IS NOT NULL THEN
    (SELECT min(t) FROM f WHERE f.user_id = g.user_id AND t >= t0 + INTERVAL 7 DAY AND t < t0 + INTERVAL 14 DAY) END AS t3 FROM g
), long AS (
  SELECT CAST(date_trunc('week', t0) AS DATE) AS week, source, t0, unnest(['joined', 'liked', 'messaged', 'stayed']) AS step,
         unnest([t0, t1, t2, t3]) AS t FROM s
)
SELECT week, source, step, count(t) AS users, 100.0 * count(t) / count(*) AS pct_joined,
       quantile_cont((epoch_us(t) - epoch_us(t0)) / 3.6e9, 0.5) AS median_hours
FROM long GROUP BY ALL
"""
