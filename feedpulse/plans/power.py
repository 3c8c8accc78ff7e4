"""How long the next experiment must run: the smallest effect that each pair of arms can detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.sources import tables

DEFAULT_AS_OF = "2025-03-31 00:00:00"
POWER_FACTOR = 2.801585  # normal quantiles of 97.5 % and 80 %, added up
METRICS = ["likes", "views", "ctr"]


def experiment_power_plan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, longest: int = 28) -> DataFrame:
    """The difference found with 80 % power at the 5 % level after 1 to ``longest`` days.

    ``experiment_id, metric, days, n_a, n_b, mean_a, sd_a, sd_b, detectable,
    detectable_pct``, from the last days before ``as_of``. A user's totals change only
    with an active day, so each user gives one row per length of experiment, and
    these are summed up before they are shuffled.
    """
    last = C.day_offset(as_of, -1)
    feed = tables.feed_actions(spark, tables_dir).where(C.time_between_days(C.day_offset(as_of, -longest), last))
    ago = (F.datediff(C.date_lit(last), C.day()) + 1).alias("ago")
    daily = feed.groupBy("exp_group", "user_id", ago).agg(C.likes(False).alias("likes"), C.views(False).alias("views"))
    own = Window.partitionBy("exp_group", "user_id").orderBy("ago")  # at most ``longest`` rows
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("ago").over(own) - 1, F.lit(longest))
    users = daily.select(
        "exp_group", F.sum("likes").over(upto).alias("likes"), F.sum("views").over(upto).alias("views"), F.sequence("ago", until).alias("days")
    )
    users = users.select("exp_group", F.explode("days").alias("days"), "likes", "views", C.ratio("likes", "views").alias("ctr"))
    sizes = [f(m).alias(f"{name}_{m}") for m in METRICS for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))]
    wide = users.groupBy("exp_group", "days").agg(*sizes)
    metrics = F.array(*(F.struct(F.lit(m).alias("metric"), *(F.col(f"{c}_{m}").alias(c) for c in ("n", "mean", "sd"))) for m in METRICS))
    arms = wide.select("exp_group", "days", F.inline(metrics))

    plan = tables.experiments(spark, tables_dir).select(
        "experiment_id", "control_group", "treatment_group", F.explode(F.array(*map(F.lit, METRICS))).alias("metric")
    )
    plan = plan.select("*", F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("days"))
    for side, role in (("a", "control_group"), ("b", "treatment_group")):
        arm = arms.select(F.col("exp_group").alias(role), "days", "metric", *(F.col(c).alias(f"{c}_{side}") for c in ("n", "mean", "sd")))
        plan = plan.join(arm, [role, "days", "metric"], "left")
    error = F.sqrt(F.try_divide(F.col("sd_a") ** 2, F.col("n_a")) + F.try_divide(F.col("sd_b") ** 2, F.col("n_b")))
    return plan.withColumn("detectable", POWER_FACTOR * error).select(
        "experiment_id",
        "metric",
        "days",
        F.coalesce("n_a", F.lit(0)).alias("n_a"),
        F.coalesce("n_b", F.lit(0)).alias("n_b"),
        "mean_a",
        "sd_a",
        "sd_b",
        "detectable",
        C.pct("detectable", "mean_a").alias("detectable_pct"),
    )


EXPERIMENT_POWER_SQL = """
WITH f AS (
  SELECT exp_group, user_id, action, DATE '2025-03-31' - CAST(timezone('UTC', time) AS DATE) AS ago
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '2025-03-31'
), d AS (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS days), u AS (
  SELECT days, exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM d JOIN f ON f.ago <= d.days GROUP BY ALL
), long AS (
  SELECT days, exp_group, unnest(['likes', 'views', 'ctr']) AS metric,
         unnest([CAST(likes AS DOUBLE), CAST(views AS DOUBLE), CAST(likes AS DOUBLE) / nullif(views, 0)]) AS x FROM u
), arms AS (
  SELECT days, exp_group, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd FROM long GROUP BY ALL
), p AS (
  SELECT experiment_id, m.metric, d.days, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, a.mean AS mean_a, a.sd AS sd_a, b.sd AS sd_b,
         2.801585 * sqrt(a.sd * a.sd / a.n + b.sd * b.sd / b.n) AS detectable
  FROM experiments e CROSS JOIN d CROSS JOIN (VALUES ('likes'), ('views'), ('ctr')) m(metric)
  LEFT JOIN arms a ON a.exp_group = e.control_group AND a.days = d.days AND a.metric = m.metric
  LEFT JOIN arms b ON b.exp_group = e.treatment_group AND b.days = d.days AND b.metric = m.metric
)
SELECT *, 100.0 * detectable / nullif(mean_a, 0) AS detectable_pct FROM p
"""
