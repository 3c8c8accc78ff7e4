"""Audience segments: what drives an alert, and whom an experiment helps or harms.

A segment is one value of os, gender, age, country or source. Rows are first
reduced to one per user and set of attributes, so each event is read once and
not once per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.functions.tasks import deal_out
from feedpulse.operators import experiments as X
from feedpulse.plans.alerts import ALERT_BACKTEST_SQL, alert_backtest
from feedpulse.plans.experiments import select_experiments
from feedpulse.sinks.storage import materialize
from feedpulse.sources import tables

DIMENSIONS = ["os", "gender", "age", "country", "source"]


def _values(*more: Column) -> Column:
    """One ``(dimension, dimension_value)`` per dimension, values as text, and ``more`` such pairs."""
    own = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in DIMENSIONS]
    return F.inline(F.array(*own, *more))


def alert_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drives each feed alert: per segment, the metric, its recent level and its share of the change.

    The recent level is the mean over the alert's window of earlier buckets with
    feed rows. ``share_pct`` relates a segment's change to that of the whole
    metric and is null when the latter did not change.
    """
    metrics = ["active_users_feed", "likes", "views"]
    checked = materialize(
        alert_backtest(spark, tables_dir)
        .where(F.col("metric").isin(metrics))
        .select("metric", "ts", "is_alert", F.row_number().over(Window.partitionBy("metric").orderBy("ts")).alias("place"))
    )
    rules = tables.alert_rules(spark, tables_dir).select("metric", "window_n")
    alerts = checked.where("is_alert").join(rules, "metric").select(
        "metric", "ts", F.least("window_n", F.col("place") - 1).alias("before"), "place"
    )
    spans = alerts.select("*", F.explode(F.sequence(F.col("place") - F.col("before"), "place")).alias("at"))
    spans = spans.join(checked.select("metric", F.col("place").alias("at"), F.col("ts").alias("bucket")), ["metric", "at"])

    near = F.broadcast(spans.select("bucket").distinct())  # at most 96 a day, however large the log
    feed = tables.feed_actions(spark, tables_dir).withColumn("bucket", C.bucket_start()).join(near, "bucket", "left_semi")
    feed = feed.select("bucket", "user_id", "post_id", "action", *DIMENSIONS)
    rows = deal_out(feed, "bucket", times=len(DIMENSIONS) + 1)  # each row soon becomes as many
    per_user = rows.groupBy("bucket", "user_id", *DIMENSIONS).agg(
        C.likes().alias("likes"), C.views().alias("views")
    )
    whole = F.struct(F.lit("").alias("dimension"), F.lit("").alias("dimension_value"))
    segments = (
        per_user.select("bucket", "user_id", "likes", "views", _values(whole))
        .where("dimension_value is not null")
        .groupBy("bucket", "dimension", "dimension_value")
        .agg(F.count_distinct("user_id").alias("active_users_feed"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .unpivot(["bucket", "dimension", "dimension_value"], metrics, "metric", "figure")
    )
    now = F.col("bucket") == F.col("ts")
    found = (
        segments.join(spans, ["metric", "bucket"])
        .groupBy("metric", "ts", "before", "dimension", "dimension_value")
        .agg(
            F.coalesce(F.sum(F.when(now, F.col("figure"))), F.lit(0)).cast("double").alias("value"),
            F.coalesce(F.sum(F.when(~now, F.col("figure"))), F.lit(0)).cast("double").alias("earlier"),
        )
        .withColumn("baseline", F.coalesce(F.try_divide("earlier", "before"), F.lit(0.0)))
        .withColumn("change", F.col("value") - F.col("baseline"))
    )
    total = F.max(F.when(F.col("dimension") == "", F.col("change"))).over(Window.partitionBy("metric", "ts"))
    return (
        found.withColumn("share_pct", F.try_divide(100 * F.col("change"), total))
        .where("dimension != '' and (value > 0 or baseline > 0)")
        .select("metric", "ts", "dimension", "dimension_value", "value", "baseline", "change", "share_pct")
    )


ALERT_BREAKDOWN_SQL = f"""
WITH checked AS (
  SELECT metric, ts, is_alert, row_number() OVER (PARTITION BY metric ORDER BY ts) AS place
  FROM ({ALERT_BACKTEST_SQL}) WHERE metric IN ('active_users_feed', 'likes', 'views')
), spans AS (
  SELECT a.metric, a.ts, b.ts AS bucket, least(r.window_n, a.place - 1) AS before
  FROM checked a JOIN alert_rules r USING (metric)
  JOIN checked b ON b.metric = a.metric AND b.place BETWEEN a.place - r.window_n AND a.place
  WHERE a.is_alert
), rows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket, user_id, action, post_id, d.dimension, d.dimension_value
  FROM feed_actions, unnest([
    {{'dimension': 'os', 'dimension_value': os}}, {{'dimension': 'gender', 'dimension_value': CAST(gender AS VARCHAR)}},
    {{'dimension': 'age', 'dimension_value': CAST(age AS VARCHAR)}}, {{'dimension': 'country', 'dimension_value': country}},
    {{'dimension': 'source', 'dimension_value': source}}, {{'dimension': '', 'dimension_value': ''}}]) t(d)
), wide AS (
  SELECT bucket, dimension, dimension_value, count(DISTINCT user_id) AS active_users_feed,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views
  FROM rows WHERE dimension_value IS NOT NULL GROUP BY ALL
), found AS (
  SELECT metric, ts, dimension, dimension_value,
         CAST(coalesce(sum(figure) FILTER (WHERE bucket = ts), 0) AS DOUBLE) AS value,
         coalesce(coalesce(sum(figure) FILTER (WHERE bucket < ts), 0) / NULLIF(CAST(any_value(before) AS DOUBLE), 0), 0) AS baseline
  FROM (UNPIVOT wide ON active_users_feed, likes, views INTO NAME metric VALUE figure) JOIN spans USING (metric, bucket)
  GROUP BY ALL
)
SELECT f.metric, f.ts, f.dimension, f.dimension_value, f.value, f.baseline, f.value - f.baseline AS change,
       100 * (f.value - f.baseline) / NULLIF(w.value - w.baseline, 0) AS share_pct
FROM found f JOIN found w ON w.metric = f.metric AND w.ts = f.ts AND w.dimension = ''
WHERE f.dimension != '' AND (f.value > 0 OR f.baseline > 0)
"""


def experiment_segment_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test on user CTR within every segment, for every experiment.

    A user with rows under two values of a dimension counts in each, with the
    rows of each. Segments are tested on their own: with many of them, some
    small p-values are expected by chance.
    """
    exps, first, last = select_experiments(spark, tables_dir)
    arms = F.broadcast(X.arms(exps))  # two rows per experiment
    feed = tables.feed_actions(spark, tables_dir).where(C.time_between_days(first, last)).withColumn("day", C.day())
    units = (
        feed.join(arms, "exp_group")
        .where("day between start_date and end_date")
        .groupBy("experiment_id", "role", "user_id", *DIMENSIONS)
        .agg(C.likes(False).alias("likes"), C.views(False).alias("views"))
        .select("experiment_id", "role", "user_id", "likes", "views", _values())
        .where("dimension_value is not null")
        .groupBy("experiment_id", "dimension", "dimension_value", "role", "user_id")
        .agg(C.ratio(F.sum("likes"), F.sum("views")).alias("ctr"))
        .where("ctr is not null")
    )
    tested = X.welch_t(X.two_sample_moments(units, "ctr", ["experiment_id", "dimension", "dimension_value"]))
    return tested.select(
        "experiment_id", "dimension", "dimension_value", "n_a", "n_b", "mean_a", "mean_b",
        F.sqrt("var_a").alias("sd_a"), F.sqrt("var_b").alias("sd_b"), "t", "dof", "p_value",
    )


# Without the p-value, for which the checking engine has no distribution function.
EXPERIMENT_SEGMENT_EFFECTS_SQL = """
WITH rows AS (
  SELECT e.experiment_id, f.exp_group = e.control_group AS control, f.user_id, f.action, d.dimension, d.dimension_value
  FROM feed_actions f JOIN experiments e ON f.exp_group IN (e.control_group, e.treatment_group)
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date,
  unnest([
    {'dimension': 'os', 'dimension_value': os}, {'dimension': 'gender', 'dimension_value': CAST(gender AS VARCHAR)},
    {'dimension': 'age', 'dimension_value': CAST(age AS VARCHAR)}, {'dimension': 'country', 'dimension_value': country},
    {'dimension': 'source', 'dimension_value': source}]) t(d)
), units AS (
  SELECT experiment_id, dimension, dimension_value, control, user_id,
         count(*) FILTER (WHERE action = 'like') / CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS ctr
  FROM rows WHERE dimension_value IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE action = 'view') > 0
)
SELECT experiment_id, dimension, dimension_value,
       count(*) FILTER (WHERE control) AS n_a, count(*) FILTER (WHERE NOT control) AS n_b,
       avg(ctr) FILTER (WHERE control) AS mean_a, avg(ctr) FILTER (WHERE NOT control) AS mean_b,
       stddev_samp(ctr) FILTER (WHERE control) AS sd_a, stddev_samp(ctr) FILTER (WHERE NOT control) AS sd_b
FROM units GROUP BY ALL
"""
