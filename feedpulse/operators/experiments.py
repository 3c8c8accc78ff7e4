"""Experiment units and two-sample tests.

The unit table has one row per ``(experiment, arm, user)`` with the user's
likes, views and CTR over the experiment's days. It is built in one pass over
the feed for any number of experiments: the small experiments table is
broadcast (its size is checked by the loader) and matched on arm and day.
Two-sample statistics reduce the unit table with conditional aggregates per
experiment, so no user-level row ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.functions import stats

ARM_COLUMNS = ["experiment_id", "role", "exp_group", "start_date", "end_date"]


def arms(experiments: DataFrame) -> DataFrame:
    """One row per experiment arm: ``role`` 'a' is the control, 'b' the treatment."""
    base = ["experiment_id", "start_date", "end_date"]
    return experiments.select(*base, F.lit("a").alias("role"), F.col("control_group").alias("exp_group")).unionByName(
        experiments.select(*base, F.lit("b").alias("role"), F.col("treatment_group").alias("exp_group"))
    ).select(*ARM_COLUMNS)


def experiment_units(feed: DataFrame, experiments: DataFrame, first_day, last_day) -> DataFrame:
    """``(experiment_id, role, exp_group, user_id, likes, views, ctr)``.

    ``first_day`` and ``last_day`` bound the days of all experiments and are
    pushed to the scan. Likes and views count rows whose action is exactly
    'like' or 'view', whatever the post_id; repeated rows count; ``ctr`` is
    NULL for users without views.
    """
    arm_rows = F.broadcast(arms(experiments))
    days = C.day()
    rows = feed.where(C.time_between_days(first_day, last_day)).select(
        "user_id", "exp_group", "action", days.alias("_day")
    )
    matched = rows.join(
        arm_rows,
        (rows.exp_group == arm_rows.exp_group)
        & (rows._day >= arm_rows.start_date)
        & (rows._day <= arm_rows.end_date),
    ).select("experiment_id", "role", arm_rows.exp_group, "user_id", "action")
    return (
        matched.groupBy("experiment_id", "role", "exp_group", "user_id")
        .agg(C.likes(False).alias("likes"), C.views(False).alias("views"))
        .withColumn("ctr", C.ratio("likes", "views"))
    )


def two_sample_moments(units: DataFrame, value: str, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Count, mean and sample variance of ``value`` per arm role ('a', 'b')."""
    v = F.col(value).cast("double")
    aggs = []
    for r in ("a", "b"):
        x = F.when(F.col("role") == r, v)
        aggs += [
            F.count(x).alias(f"n_{r}"),
            F.avg(x).alias(f"mean_{r}"),
            F.var_samp(x).alias(f"var_{r}"),
        ]
    return units.groupBy(*by).agg(*aggs)


def student_t(m: DataFrame) -> DataFrame:
    """Pooled-variance t-test columns over :func:`two_sample_moments` output."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (n >= 3)
    va = F.coalesce(F.col("var_a"), F.lit(0.0))
    vb = F.coalesce(F.col("var_b"), F.lit(0.0))
    s2 = ((na - 1) * va + (nb - 1) * vb) / (n - 2)
    se = F.sqrt(s2 * (1 / na + 1 / nb))
    t = F.when(ok & (s2 > 0), (F.col("mean_a") - F.col("mean_b")) / se)
    dof = F.when(ok, n - 2)
    return m.withColumn("t", t).withColumn("dof", dof).withColumn(
        "p_value", stats.t_two_sided_p("t", "dof")
    )


def welch_t(m: DataFrame) -> DataFrame:
    """Unequal-variance t-test columns with the Welch-Satterthwaite dof."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    ea, eb = F.col("var_a") / na, F.col("var_b") / nb
    se2 = ea + eb
    defined = ok & (se2 > 0)
    t = F.when(defined, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(defined, se2 * se2 / (ea * ea / (na - 1) + eb * eb / (nb - 1)))
    return m.withColumn("t", t).withColumn("dof", dof).withColumn(
        "p_value", stats.t_two_sided_p("t", "dof")
    )


def pooled_ctr(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum of likes over sum of views per group."""
    return units.groupBy(*by).agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")
    ).withColumn("pooled_ctr", C.ratio("likes", "views"))


def linearize(units: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Add ``control_ctr`` (pooled CTR of role 'a') and
    ``linearized_likes = likes - control_ctr * views``."""
    control = (
        units.where(F.col("role") == "a")
        .groupBy(*by)
        .agg(C.ratio(F.sum("likes"), F.sum("views")).alias("control_ctr"))
    )
    return units.join(F.broadcast(control), list(by), "left").withColumn(
        "linearized_likes", F.col("likes") - F.col("control_ctr") * F.col("views")
    )


def smooth_ctr(units: DataFrame, alpha: float = 5.0, by: Sequence[str] = ("experiment_id", "role")) -> DataFrame:
    """Add ``smoothed_ctr = (likes + alpha * arm_ctr) / (views + alpha)``."""
    arm = units.groupBy(*by).agg(C.ratio(F.sum("likes"), F.sum("views")).alias("arm_ctr"))
    return units.join(F.broadcast(arm), list(by), "left").withColumn(
        "smoothed_ctr",
        (F.col("likes") + F.lit(alpha) * F.col("arm_ctr")) / (F.col("views") + F.lit(alpha)),
    )


def histogram(units: DataFrame, value: str, bins: int, by: Sequence[str], arm_rows: DataFrame) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins shared by both arms of a group.

    ``lo`` and ``hi`` are the group's extremes; bin ``i`` holds
    ``lo + (i-1)w <= v < lo + iw`` and the last bin also holds ``hi``. Every
    (arm, bin) of ``arm_rows`` appears, with 0 when empty.
    """
    by = list(by)
    vals = units.where(F.col(value).isNotNull())
    edges = vals.groupBy(*by).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    x = vals.join(F.broadcast(edges), by)  # one row per experiment
    guess = F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1

    def low_edge(i):
        return F.col("lo") + (i - 1) * width

    adj = (
        F.when(F.col("_g") < 1, 1)
        .when(F.col(value) < low_edge(F.col("_g")), F.col("_g") - 1)
        .when(F.col(value) >= low_edge(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    x = (
        x.withColumn("_g", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(guess))
        .withColumn("bin", F.least(F.greatest(adj, F.lit(1)), F.lit(bins)))
    )
    counts = x.groupBy(*by, "exp_group", "bin").agg(F.count("*").alias("users"))
    grid = (
        arm_rows.select(*by, "exp_group")
        .distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(edges, by, "left")
    )
    return (
        grid.join(counts, [*by, "exp_group", "bin"], "left")
        .select(
            *by,
            "exp_group",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("lo") + F.col("bin") * width).alias("bin_high"),
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        )
    )
