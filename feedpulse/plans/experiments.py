"""Experiment analysis jobs: unit tables, balance checks, descriptive summaries
and two-sample tests on user CTR, linearized likes, smoothed CTR and hash
buckets.

Every job reads the feed once for the chosen experiments. The experiments
table is configuration (a few rows, size-checked when read); its date range is
turned into a literal time filter so the feed scan skips everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions import core as C
from feedpulse.functions.random import hash_bucket
from feedpulse.operators import experiments as X
from feedpulse.operators import ranks
from feedpulse.sources import tables

TEST_COLUMNS = ["experiment_id", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value"]


# --- selection ---------------------------------------------------------------


def select_experiments(spark: SparkSession, tables_dir: str, ids: Sequence[int] | None = None, kind: str | None = None):
    """The chosen experiments as a DataFrame plus their overall day range."""
    exps = tables.experiments(spark, tables_dir)
    if ids is not None:
        exps = exps.where(F.col("experiment_id").isin([int(i) for i in ids]))
    if kind is not None:
        exps = exps.where(F.col("kind") == kind)
    first, last = exps.agg(F.min("start_date"), F.max("end_date")).first()
    if first is None:
        raise ValueError("no experiment matches the selection")
    return exps, first, last


def units_for(spark: SparkSession, tables_dir: str, ids=None, kind=None):
    """Unit table ``(experiment_id, role, exp_group, user_id, likes, views, ctr)``."""
    exps, first, last = select_experiments(spark, tables_dir, ids, kind)
    feed = tables.feed_actions(spark, tables_dir)
    return X.experiment_units(feed, exps, first, last), exps


def _all_experiments(exps: DataFrame, result: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep one row per chosen experiment even when it has no units."""
    return exps.select("experiment_id").join(result, "experiment_id", "left").select(*cols)


# --- unit table and descriptive summaries --------------------------------------


def exp_user_metrics(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Per arm and user: likes, views and CTR over the experiment's days."""
    units, _ = units_for(spark, tables_dir, [experiment_id])
    return units.select(
        "experiment_id", F.col("exp_group").cast("int"), "user_id", "likes", "views", "ctr"
    )


EXP_USER_METRICS_SQL = """
SELECT e.experiment_id, f.exp_group, f.user_id,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions f JOIN experiments e
  ON f.exp_group IN (e.control_group, e.treatment_group)
 AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date
WHERE e.experiment_id = 21
GROUP BY 1, 2, 3
"""


def exp_group_sizes(spark: SparkSession, tables_dir: str, experiment_id: int = 11) -> DataFrame:
    """Users, users with a CTR and rows per arm over an experiment's days, all arms."""
    _, first, last = select_experiments(spark, tables_dir, [experiment_id])
    feed = tables.feed_actions(spark, tables_dir).where(C.time_between_days(first, last))
    per_user = feed.groupBy("exp_group", "user_id").agg(
        F.count("*").alias("rows"), C.count_where(C.is_view()).alias("views")
    )
    sizes = per_user.groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("views") > 0).alias("users_with_ctr"),
        F.sum("rows").alias("rows"),
    )
    total = F.sum("users").over(_whole())
    return sizes.select(
        F.col("exp_group").cast("int"),
        "users",
        "users_with_ctr",
        "rows",
        (F.col("users") * 100.0 / total).alias("share_pct"),
    )


def _whole():
    from pyspark.sql import Window

    # The arms of one period: a handful of rows, so an unpartitioned window is cheap.
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


EXP_GROUP_SIZES_SQL = """
WITH per_user AS (
  SELECT exp_group, user_id, count(*) AS rows,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN
        (SELECT start_date FROM experiments WHERE experiment_id = 11)
    AND (SELECT end_date FROM experiments WHERE experiment_id = 11)
  GROUP BY 1, 2
), sizes AS (
  SELECT exp_group, count(*) AS users, count(*) FILTER (WHERE views > 0) AS users_with_ctr,
         CAST(sum(rows) AS BIGINT) AS rows
  FROM per_user GROUP BY 1
)
SELECT exp_group, users, users_with_ctr, rows,
       users * 100.0 / sum(users) OVER () AS share_pct
FROM sizes
"""


def exp_arm_summary(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Per arm: users with a CTR, mean and median user CTR, likes, views and pooled CTR."""
    units, _ = units_for(spark, tables_dir, [experiment_id])
    by = ["experiment_id", "exp_group"]
    med = ranks.exact_percentiles(units, by, "ctr", [0.5]).select(*by, F.col("p_0").alias("median_ctr"))
    base = units.groupBy(*by).agg(
        F.count("ctr").alias("users"),
        F.avg("ctr").alias("mean_ctr"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
    )
    return base.join(med, by, "left").select(
        F.col("exp_group").cast("int"),
        "users",
        "mean_ctr",
        "median_ctr",
        "likes",
        "views",
        C.ratio("likes", "views").alias("pooled_ctr"),
    )


EXP_ARM_SUMMARY_SQL = """
WITH u AS (
""" + EXP_USER_METRICS_SQL + """
)
SELECT exp_group, count(ctr) AS users, avg(ctr) AS mean_ctr, quantile_cont(ctr, 0.5) AS median_ctr,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS pooled_ctr
FROM u GROUP BY exp_group
"""


def exp_ctr_histogram(spark: SparkSession, tables_dir: str, experiment_id: int = 21, bins: int = 20) -> DataFrame:
    """Histogram of user CTR per arm on bins shared by both arms."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    hist = X.histogram(units, "ctr", bins, ["experiment_id"], X.arms(exps))
    return hist.select(F.col("exp_group").cast("int"), "bin", "bin_low", "bin_high", "users")


EXP_CTR_HISTOGRAM_SQL = """
WITH u AS (
""" + EXP_USER_METRICS_SQL + """
), v AS (SELECT * FROM u WHERE ctr IS NOT NULL),
edges AS (SELECT min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / 20.0 AS w FROM v),
binned AS (
  SELECT v.exp_group,
         CASE WHEN e.hi = e.lo THEN 1
              ELSE least(20, greatest(1, (SELECT max(i) FROM range(1, 21) r(i) WHERE v.ctr >= e.lo + (i - 1) * e.w)))
         END AS bin
  FROM v, edges e
), arms AS (
  SELECT control_group AS exp_group FROM experiments WHERE experiment_id = 21
  UNION SELECT treatment_group FROM experiments WHERE experiment_id = 21
), grid AS (SELECT exp_group, CAST(i AS INTEGER) AS bin FROM arms, range(1, 21) r(i))
SELECT g.exp_group, g.bin, e.lo + (g.bin - 1) * e.w AS bin_low, e.lo + g.bin * e.w AS bin_high,
       (SELECT count(*) FROM binned b WHERE b.exp_group = g.exp_group AND b.bin = g.bin) AS users
FROM grid g, edges e
"""


def exp_box_summary(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Box-plot summary of user CTR per arm: quartiles, 1.5 IQR whiskers, outliers."""
    units, _ = units_for(spark, tables_dir, [experiment_id])
    return ranks.box_summary(units, ["experiment_id", "exp_group"], "ctr").select(
        F.col("exp_group").cast("int"),
        "users",
        F.col("lowest").alias("min_ctr"),
        "q1",
        "median",
        "q3",
        F.col("highest").alias("max_ctr"),
        "whisker_low",
        "whisker_high",
        "outliers",
    )


EXP_BOX_SUMMARY_SQL = """
WITH u AS (
""" + EXP_USER_METRICS_SQL + """
), v AS (SELECT * FROM u WHERE ctr IS NOT NULL),
q AS (
  SELECT exp_group, count(*) AS users, min(ctr) AS min_ctr, max(ctr) AS max_ctr,
         quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.5) AS median, quantile_cont(ctr, 0.75) AS q3
  FROM v GROUP BY 1
), w AS (
  SELECT q.*,
         (SELECT min(ctr) FROM v WHERE v.exp_group = q.exp_group AND v.ctr >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         (SELECT max(ctr) FROM v WHERE v.exp_group = q.exp_group AND v.ctr <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q
)
SELECT exp_group, users, min_ctr, q1, median, q3, max_ctr, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.exp_group = w.exp_group
          AND (v.ctr < w.whisker_low OR v.ctr > w.whisker_high)) AS outliers
FROM w
"""


# --- two-sample tests on user CTR ----------------------------------------------


def _t_test(units: DataFrame, exps: DataFrame, value: str, kind: str) -> DataFrame:
    m = X.two_sample_moments(units.where(F.col(value).isNotNull()), value)
    res = X.student_t(m) if kind == "student" else X.welch_t(m)
    return _all_experiments(exps, res, TEST_COLUMNS).select(
        "experiment_id",
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        "mean_a",
        "mean_b",
        "t",
        "dof",
        "p_value",
    )


def student_t_test(spark: SparkSession, tables_dir: str, experiment_id: int = 11) -> DataFrame:
    """Two-sided pooled-variance t-test on user CTR, control against treatment."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _t_test(units, exps, "ctr", "student")


def welch_t_test(spark: SparkSession, tables_dir: str, experiment_id: int = 22) -> DataFrame:
    """Two-sided Welch t-test on user CTR, control against treatment."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _t_test(units, exps, "ctr", "welch")


def _rank_test(units: DataFrame, exps: DataFrame, value: str) -> DataFrame:
    res = ranks.mann_whitney(units, ["experiment_id"], value)
    cols = ["experiment_id", "n_a", "n_b", "u", "z", "p_value", "share_greater", "share_tied"]
    return _all_experiments(exps, res, cols).withColumn(
        "n_a", F.coalesce("n_a", F.lit(0)).cast("long")
    ).withColumn("n_b", F.coalesce("n_b", F.lit(0)).cast("long"))


def mann_whitney_test(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Two-sided Mann-Whitney test on user CTR with tie and continuity corrections."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _rank_test(units, exps, "ctr").select("experiment_id", "n_a", "n_b", "u", "z", "p_value")


def superiority_share(spark: SparkSession, tables_dir: str, experiment_id: int = 21) -> DataFrame:
    """Exact share of (control, treatment) user pairs where control's CTR is higher, and tied."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _rank_test(units, exps, "ctr").select(
        "experiment_id",
        "n_a",
        "n_b",
        (F.col("share_greater") * 100).alias("pct_a_greater"),
        (F.col("share_tied") * 100).alias("pct_tied"),
    )


SUPERIORITY_SHARE_SQL = """
WITH u AS (
""" + EXP_USER_METRICS_SQL + """
), a AS (SELECT ctr FROM u WHERE ctr IS NOT NULL AND exp_group = (SELECT control_group FROM experiments WHERE experiment_id = 21)),
b AS (SELECT ctr FROM u WHERE ctr IS NOT NULL AND exp_group = (SELECT treatment_group FROM experiments WHERE experiment_id = 21))
SELECT CAST(21 AS BIGINT) AS experiment_id, (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b,
       100.0 * (SELECT count(*) FROM a, b WHERE a.ctr > b.ctr) / ((SELECT count(*) FROM a) * (SELECT count(*) FROM b)) AS pct_a_greater,
       100.0 * (SELECT count(*) FROM a, b WHERE a.ctr = b.ctr) / ((SELECT count(*) FROM a) * (SELECT count(*) FROM b)) AS pct_tied
"""


# --- linearization and smoothing -------------------------------------------------


def linearized_likes(
    spark: SparkSession, tables_dir: str, first_day="2025-02-17", last_day="2025-02-23", controls: dict | None = None
) -> DataFrame:
    """Per user: likes minus the mapped control arm's pooled CTR times views.

    The control mapping comes from the 'ab' experiments (each treatment arm
    maps to its control and each control to itself) unless ``controls`` gives
    it as ``{arm: control_arm}``. Arms without a mapping are dropped. If the
    experiments give an arm two controls, ``controls`` has to say which to use.
    """
    if controls is not None:
        mapping = spark.createDataFrame(
            [(int(arm), int(ctrl)) for arm, ctrl in controls.items()], "exp_group int, control_group int"
        )
    else:
        exps = tables.experiments(spark, tables_dir).where(F.col("kind") == "ab")
        mapping = (
            exps.select(F.col("treatment_group").alias("exp_group"), "control_group")
            .unionByName(exps.select(F.col("control_group").alias("exp_group"), "control_group"))
            .distinct()
        )
        unclear = mapping.groupBy("exp_group").count().where("count > 1").select("exp_group").first()
        if unclear:
            raise ValueError(f"arm {unclear.exp_group} has more than one control; pass controls={{arm: control}}")
    feed = tables.feed_actions(spark, tables_dir).where(C.time_between_days(first_day, last_day))
    units = feed.groupBy("exp_group", "user_id").agg(
        C.likes(False).alias("likes"), C.views(False).alias("views")
    )
    mapped = units.join(F.broadcast(mapping), "exp_group")
    control = (
        units.join(F.broadcast(mapping.select(F.col("control_group").alias("exp_group")).distinct()), "exp_group")
        .groupBy(F.col("exp_group").alias("control_group"))
        .agg(C.ratio(F.sum("likes"), F.sum("views")).alias("control_ctr"))
    )
    return mapped.join(F.broadcast(control), "control_group", "left").select(
        F.col("exp_group").cast("int"),
        "user_id",
        "likes",
        "views",
        F.col("control_group").cast("int"),
        "control_ctr",
        (F.col("likes") - F.col("control_ctr") * F.col("views")).alias("linearized_likes"),
    )


LINEARIZED_LIKES_SQL = """
WITH mapping AS (
  SELECT DISTINCT treatment_group AS exp_group, control_group FROM experiments WHERE kind = 'ab'
  UNION SELECT DISTINCT control_group, control_group FROM experiments WHERE kind = 'ab'
), u AS (
  SELECT exp_group, user_id,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-02-23'
  GROUP BY 1, 2
), c AS (
  SELECT u.exp_group AS control_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS control_ctr
  FROM u WHERE u.exp_group IN (SELECT control_group FROM mapping) GROUP BY 1
)
SELECT u.exp_group, u.user_id, u.likes, u.views, m.control_group, c.control_ctr,
       u.likes - c.control_ctr * u.views AS linearized_likes
FROM u JOIN mapping m USING (exp_group) LEFT JOIN c USING (control_group)
"""


def linearized_likes_histogram(spark: SparkSession, tables_dir: str, width: float = 1.0) -> DataFrame:
    """Users of both arms of every 'ab' experiment by their linearized likes, in bins of ``width``.

    Only bins that hold users are returned. A value within 1e-9 below an edge
    belongs to the bin above it, so rounding errors don't move users. An
    experiment whose control arm has no views has no rows.
    """
    units, _ = units_for(spark, tables_dir, kind="ab")
    users = X.linearize(units).where(F.col("linearized_likes").isNotNull())
    number = F.floor((F.col("linearized_likes") + 1e-9) / width)
    counts = users.groupBy("experiment_id", "exp_group", number.alias("bin")).agg(F.count("*").alias("users"))
    arm = Window.partitionBy("experiment_id", "exp_group")
    return counts.select(
        "experiment_id",
        F.col("exp_group").cast("int"),
        "bin",
        (F.col("bin") * F.lit(float(width))).alias("bin_low"),
        ((F.col("bin") + 1) * F.lit(float(width))).alias("bin_high"),
        "users",
        (F.col("users") * 100.0 / F.sum("users").over(arm)).alias("share_pct"),
    )


LINEARIZED_LIKES_HISTOGRAM_SQL = """
WITH u AS (
  SELECT e.experiment_id, f.exp_group, e.control_group, f.user_id,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions f JOIN experiments e ON f.exp_group IN (e.control_group, e.treatment_group)
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN e.start_date AND e.end_date
  WHERE e.kind = 'ab' GROUP BY ALL
), c AS (
  SELECT experiment_id, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS ctr
  FROM u WHERE exp_group = control_group GROUP BY 1
), b AS (
  SELECT experiment_id, exp_group, CAST(floor(likes - ctr * views + 1e-9) AS BIGINT) AS bin, count(*) AS users
  FROM u JOIN c USING (experiment_id) WHERE ctr IS NOT NULL GROUP BY ALL
)
SELECT experiment_id, exp_group, bin, CAST(bin AS DOUBLE) AS bin_low, CAST(bin + 1 AS DOUBLE) AS bin_high, users,
       users * 100.0 / sum(users) OVER (PARTITION BY experiment_id, exp_group) AS share_pct
FROM b
"""


def _welch_rows(units: DataFrame, exps: DataFrame, value: str, method: str, dropna: bool) -> DataFrame:
    src = units.where(F.col(value).isNotNull()) if dropna else units
    res = X.welch_t(X.two_sample_moments(src, value))
    return _all_experiments(exps, res, TEST_COLUMNS).withColumn("method", F.lit(method))


def linearized_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch tests of every 'ab' experiment on user CTR and on linearized likes."""
    units, exps = units_for(spark, tables_dir, kind="ab")
    lin = X.linearize(units)
    res = _welch_rows(units, exps, "ctr", "ctr", True).unionByName(
        _welch_rows(lin, exps, "linearized_likes", "linearized_likes", False)
    )
    return res.join(exps.select("experiment_id", "control_group", "treatment_group"), "experiment_id").select(
        "experiment_id",
        "control_group",
        "treatment_group",
        F.col("method").alias("metric"),
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        "mean_a",
        "mean_b",
        "t",
        "dof",
        "p_value",
    )


def smoothed_ctr_test(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, alpha: float = 5.0
) -> DataFrame:
    """Welch test on smoothed CTR, which pulls low-view users toward their arm's CTR."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    sm = X.smooth_ctr(units, alpha)
    return _t_test(sm, exps, "smoothed_ctr", "welch")


def experiment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed experiment in one job: Welch on CTR, rank test on CTR and
    Welch on linearized likes, one row per (experiment, method)."""
    units, exps = units_for(spark, tables_dir)
    lin = X.linearize(units)
    welch_ctr = _welch_rows(units, exps, "ctr", "welch_ctr", True).select(
        "experiment_id", "method", "n_a", "n_b", "mean_a", "mean_b", F.col("t").alias("statistic"), "p_value"
    )
    welch_lin = _welch_rows(lin, exps, "linearized_likes", "welch_linearized_likes", False).select(
        "experiment_id", "method", "n_a", "n_b", "mean_a", "mean_b", F.col("t").alias("statistic"), "p_value"
    )
    means = X.two_sample_moments(units.where(F.col("ctr").isNotNull()), "ctr").select(
        "experiment_id", "mean_a", "mean_b"
    )
    mw = (
        _rank_test(units, exps, "ctr")
        .join(means, "experiment_id", "left")
        .select(
            "experiment_id",
            F.lit("mann_whitney_ctr").alias("method"),
            "n_a",
            "n_b",
            "mean_a",
            "mean_b",
            F.col("u").alias("statistic"),
            "p_value",
        )
    )
    return (
        welch_ctr.unionByName(mw)
        .unionByName(welch_lin)
        .join(exps.select("experiment_id", "kind"), "experiment_id")
        .select(
            "experiment_id",
            "kind",
            "method",
            F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
            "mean_a",
            "mean_b",
            "statistic",
            "p_value",
        )
    )


# --- hash buckets ---------------------------------------------------------------------


def bucket_units(units: DataFrame, buckets: int = 50, portable_hash: bool = False) -> DataFrame:
    """Pool users into ``buckets`` fixed hash buckets per arm."""
    return (
        units.withColumn("bucket", hash_bucket("user_id", buckets, portable_hash))
        .groupBy("experiment_id", "role", "exp_group", "bucket")
        .agg(F.count("*").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("bucket_ctr", C.ratio("likes", "views"))
    )


def bucket_ctr(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, buckets: int = 50, portable_hash: bool = False
) -> DataFrame:
    """Pooled CTR per arm and stable hash bucket of users."""
    units, _ = units_for(spark, tables_dir, [experiment_id])
    return bucket_units(units, buckets, portable_hash).select(
        F.col("exp_group").cast("int"), "bucket", "users", "likes", "views", "bucket_ctr"
    )


def bucket_mann_whitney(spark: SparkSession, tables_dir: str, experiment_id: int = 21, buckets: int = 50) -> DataFrame:
    """Mann-Whitney test on bucket CTRs between the two arms."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _rank_test(bucket_units(units, buckets), exps, "bucket_ctr").select(
        "experiment_id", "n_a", "n_b", "u", "z", "p_value"
    )


def bucket_t_test(spark: SparkSession, tables_dir: str, experiment_id: int = 21, buckets: int = 50) -> DataFrame:
    """Welch test on bucket CTRs between the two arms."""
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return _t_test(bucket_units(units, buckets), exps, "bucket_ctr", "welch")
