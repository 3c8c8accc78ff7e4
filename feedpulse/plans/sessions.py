"""How long users stay: sessions and time online in an experiment's two arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import experiments as X
from feedpulse.operators import ranks
from feedpulse.plans.experiments import select_experiments
from feedpulse.sinks.storage import materialize
from feedpulse.sources import tables

METRICS = ["sessions", "minutes_online", "seconds_per_view"]


def user_sessions(rows: DataFrame, by: list[str], gap_minutes: float = 30) -> DataFrame:
    """Per ``by``: ``sessions``, ``seconds`` online and ``views`` of rows with ``time`` and ``action``.

    A row more than the gap after the one before starts a new session. Rows of
    one slot as long as the gap always share a session, so they are combined
    first. The window then runs over slots, whose number is bounded by the
    period, however active a user is.
    """
    gap = int(gap_minutes * 60_000_000)
    micros = F.unix_micros("time")
    slots = rows.groupBy(*by, F.floor(micros / gap).alias("slot")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), C.views(False).alias("views")
    )
    pause = F.col("first") - F.lag("last").over(Window.partitionBy(*by).orderBy("slot"))
    return (
        slots.withColumn("pause", pause)
        .withColumn("starts", F.coalesce(F.col("pause") > gap, F.lit(True)))
        .groupBy(*by)
        .agg(
            F.count_if("starts").alias("sessions"),
            (F.sum(F.col("last") - F.col("first") + F.when(F.col("starts"), 0).otherwise(F.col("pause"))) / 1e6).alias("seconds"),
            F.sum("views").alias("views"),
        )
    )


def experiment_time_online(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Welch tests of every experiment on sessions, minutes online and seconds per viewed post.

    One row per experiment and metric, also where an arm has no users. Users
    without views have no seconds per view.
    """
    exps, first, last = select_experiments(spark, tables_dir)
    arms = F.broadcast(X.arms(exps))  # two rows per experiment
    feed = tables.feed_actions(spark, tables_dir).where(C.time_between_days(first, last))
    rows = feed.select("user_id", "exp_group", "time", "action", C.day().alias("day")).join(arms, "exp_group")
    users = user_sessions(rows.where("day between start_date and end_date"), ["experiment_id", "role", "user_id"], gap_minutes)
    values = users.select(
        "experiment_id",
        "role",
        F.col("sessions").cast("double"),
        (F.col("seconds") / 60).alias("minutes_online"),
        C.ratio("seconds", "views").alias("seconds_per_view"),
    )
    values = materialize(values.unpivot(["experiment_id", "role"], METRICS, "metric", "value").where("value is not null"))
    by = ["experiment_id", "metric"]
    tested = X.welch_t(X.two_sample_moments(values, "value", by))
    medians = ranks.exact_percentiles(values, [*by, "role"], "value", [0.5]).groupBy(*by).agg(
        *(F.max(F.when(F.col("role") == r, F.col("p_0"))).alias(f"median_{r}") for r in ("a", "b"))
    )
    every = exps.select("experiment_id", F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    counts = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_a", "n_b")]
    return every.join(tested, by, "left").join(medians, by, "left").select(
        *by, *counts, "mean_a", "mean_b", "median_a", "median_b", "t", "dof", "p_value"
    )


# Without t, degrees of freedom and p-value.
EXPERIMENT_TIME_ONLINE_SQL = """
WITH rows AS (
  SELECT e.experiment_id, f.exp_group = e.control_group AS control, f.user_id, f.action, epoch_us(f.time) AS us
  FROM feed_actions f JOIN experiments e ON f.exp_group IN (e.control_group, e.treatment_group)
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date
), steps AS (
  SELECT *, us - lag(us) OVER (PARTITION BY experiment_id, control, user_id ORDER BY us) AS pause FROM rows
), users AS (
  SELECT experiment_id, control, user_id,
         CAST(count(*) FILTER (WHERE pause IS NULL OR pause > 1800000000) AS DOUBLE) AS sessions,
         coalesce(sum(pause) FILTER (WHERE pause <= 1800000000), 0) / 1e6 AS seconds,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM steps GROUP BY ALL
), v AS (
  SELECT experiment_id, control, unnest(['sessions', 'minutes_online', 'seconds_per_view']) AS metric,
         unnest([sessions, seconds / 60, seconds / NULLIF(views, 0)]) AS value
  FROM users
)
SELECT experiment_id, metric, count(value) FILTER (WHERE control) AS n_a, count(value) FILTER (WHERE NOT control) AS n_b,
       avg(value) FILTER (WHERE control) AS mean_a, avg(value) FILTER (WHERE NOT control) AS mean_b,
       quantile_cont(value, 0.5) FILTER (WHERE control) AS median_a,
       quantile_cont(value, 0.5) FILTER (WHERE NOT control) AS median_b
FROM v GROUP BY ALL
"""
