"""Approximate aggregates for very large inputs: distinct users by HyperLogLog
sketches and CTR quantiles by mergeable quantile summaries.

Sketches are built per group on the map side and merged, so their memory is
fixed per group whatever the number of users. Per-os sketches of a day are
unioned into the day's total without a second pass over the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.operators import alerting as A
from feedpulse.plans.experiments import units_for
from feedpulse.sources import tables

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8%
# relative standard error at 16 KiB per sketch.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
ARM_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_daily_active_users(
    spark: SparkSession, tables_dir: str, first_day=None, last_day=None
) -> DataFrame:
    """Approximate distinct users per day and os (and 'all'), with exact views and likes."""
    feed = tables.feed_actions(spark, tables_dir)
    if first_day is not None:
        feed = feed.where(F.col("time") >= C.ts_lit(C.as_date(first_day)))
    if last_day is not None:
        feed = feed.where(F.col("time") < C.ts_lit(C.as_date(last_day) + dt.timedelta(days=1)))
    per_os = feed.groupBy(C.day().alias("date"), "os").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sk"),
        C.views().alias("views"),
        C.likes().alias("likes"),
    )
    per_day = per_os.groupBy("date").agg(
        F.hll_union_agg("_sk").alias("_sk"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    ).select("date", F.lit("all").alias("os"), "_sk", "views", "likes")
    return per_os.unionByName(per_day).select(
        "date", "os", F.hll_sketch_estimate("_sk").alias("dau_approx"),
        F.col("views").cast("long"), F.col("likes").cast("long"),
    )


def approx_arm_quantiles(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Approximate CTR percentiles per arm for arms too large for exact percentiles."""
    units, _ = units_for(spark, tables_dir, [experiment_id])
    per_arm = units.where(F.col("ctr").isNotNull()).groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.percentile_approx("ctr", ARM_QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return per_arm.select(
        F.col("exp_group").cast("int"),
        F.posexplode("_q").alias("_i", "value"),
        "users",
    ).select(
        "exp_group",
        F.element_at(F.array(*[F.lit(p) for p in ARM_QUANTILES]), F.col("_i") + 1).alias("p"),
        "users",
        "value",
    )


def approx_bucket_active_users(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Approximate distinct feed users and message senders per 15-minute bucket."""
    feed = A.time_window(tables.feed_actions(spark, tables_dir), start, end)
    msgs = A.time_window(tables.message_actions(spark, tables_dir), start, end)
    f = feed.groupBy(C.bucket_start().alias("ts")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("active_users_feed_approx")
    )
    m = msgs.groupBy(C.bucket_start().alias("ts")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("active_users_messages_approx")
    )
    return f.join(m, "ts", "left").select(
        "ts",
        "active_users_feed_approx",
        F.coalesce("active_users_messages_approx", F.lit(0)).cast("long").alias("active_users_messages_approx"),
    )
