"""Resampling jobs: repeated A/A tests on exact-size subsamples, the Poisson
bootstrap of pooled CTR, and the A/B report that puts every method side by side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators import experiments as X
from feedpulse.operators import ranks
from feedpulse.operators import resampling as RS
from feedpulse.plans.experiments import bucket_units, units_for
from feedpulse.sinks import storage

DEFAULT_SEED = 42


def _ctr_units(spark, tables_dir, experiment_id):
    units, exps = units_for(spark, tables_dir, [experiment_id])
    return units.where(F.col("ctr").isNotNull()), exps


def _sizes(units: DataFrame) -> dict:
    counts = {r.role: r["count"] for r in units.groupBy("role").count().collect()}
    return {"a": counts.get("a", 0), "b": counts.get("b", 0)}


def _sample(spark, tables_dir, experiment_id, replicates, k, seed):
    units, _ = _ctr_units(spark, tables_dir, experiment_id)
    sizes = _sizes(units)
    k_eff = min(int(k), sizes["a"], sizes["b"])
    if k_eff < 1:
        raise ValueError("an arm of the experiment has no units")
    return RS.subsample(units, replicates, k_eff, seed, sizes), k_eff, sizes


def aa_subsample(
    spark: SparkSession, tables_dir: str, experiment_id: int = 11, replicates: int = 10000, k: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For every replicate and arm, exactly k distinct units drawn uniformly."""
    sample, _, _ = _sample(spark, tables_dir, experiment_id, replicates, k, seed)
    return sample.select("replicate", F.col("exp_group").cast("int"), "user_id", "ctr")


def _pvalues(moments: DataFrame, k: int) -> DataFrame:
    return X.student_t(moments).select(
        F.col("replicate").cast("int"),
        F.lit(k).cast("long").alias("k"),
        "mean_a",
        "mean_b",
        "t",
        F.lit(float(2 * k - 2)).alias("dof"),
        "p_value",
    )


def _replicate_pvalues(spark, tables_dir, experiment_id, replicates, k, seed):
    units, _ = _ctr_units(spark, tables_dir, experiment_id)
    sizes = _sizes(units)
    k_eff = min(int(k), sizes["a"], sizes["b"])
    if k_eff < 1:
        raise ValueError("an arm of the experiment has no units")
    moments = RS.replicate_moments(units, replicates, k_eff, seed, sizes)
    return _pvalues(moments, k_eff), k_eff, sizes


def aa_pvalues(
    spark: SparkSession, tables_dir: str, experiment_id: int = 11, replicates: int = 10000, k: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Student t-test of the two arms' user CTRs for every A/A replicate."""
    return _replicate_pvalues(spark, tables_dir, experiment_id, replicates, k, seed)[0]


def pvalue_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """P-values in ``bins`` equal bins on [0, 1] with shares and cumulative shares."""
    spark = pvalues.sparkSession
    p = pvalues.where(F.col("p_value").isNotNull())
    binned = p.select(F.least(F.floor(F.col("p_value") * bins).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("replicates"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # The grid has ``bins`` rows, so the running share is a window over a handful of rows.
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return grid.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
        F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
    ).select(
        "bin", "bin_low", "bin_high", "replicates",
        F.try_divide(F.col("replicates") * 100.0, F.sum("replicates").over(total)).alias("share_pct"),
        F.try_divide(F.sum("replicates").over(upto) * 100.0, F.sum("replicates").over(total)).alias("cumulative_pct"),
    )


def aa_pvalue_histogram(
    spark: SparkSession, tables_dir: str, experiment_id: int = 11, replicates: int = 10000, k: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Distribution of A/A p-values in twenty bins, to check that it is uniform."""
    return pvalue_histogram(aa_pvalues(spark, tables_dir, experiment_id, replicates, k, seed))


def aa_test_validation(
    spark: SparkSession, tables_dir: str, experiment_id: int = 11, replicates: int = 10000, k: int = 500,
    alpha: float = 0.05, seed: int = DEFAULT_SEED, output: str | None = None,
) -> DataFrame:
    """Repeated t-tests on random subsamples of two untreated arms: how often they reject.

    The per-replicate p-values and their histogram are stored as tables; the
    summary is computed from the stored p-values.
    """
    pvalues, k_eff, sizes = _replicate_pvalues(spark, tables_dir, experiment_id, replicates, k, seed)
    root = storage.run_dir(
        os.path.join(storage.job_dir(spark, "aa_test_validation", tables_dir, output), f"experiment_id={experiment_id}")
    )
    pv_path = os.path.join(root, "pvalues")
    pvalues.write.parquet(pv_path)
    stored = spark.read.parquet(pv_path)
    pvalue_histogram(stored).write.parquet(os.path.join(root, "histogram"))
    return stored.agg(
        F.count("*").alias("replicates"),
        F.avg(F.when(F.col("p_value").isNotNull(), (F.col("p_value") <= alpha).cast("double"))).alias("share_significant"),
        F.avg("p_value").alias("mean_p_value"),
    ).select(
        F.lit(int(experiment_id)).cast("long").alias("experiment_id"),
        "replicates",
        F.lit(k_eff).cast("long").alias("sample_size"),
        F.lit(sizes["a"]).cast("long").alias("users_a"),
        F.lit(sizes["b"]).cast("long").alias("users_b"),
        "share_significant",
        "mean_p_value",
    )


def _bootstrap(spark, tables_dir, experiment_id, replicates, seed, ctr_only: bool):
    units, exps = units_for(spark, tables_dir, [experiment_id])
    if ctr_only:
        units = units.where(F.col("ctr").isNotNull())
    return RS.poisson_bootstrap(units, replicates, seed), units


def poisson_bootstrap(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, replicates: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Pooled CTR per arm for every Poisson(1)-reweighted replicate."""
    boot, _ = _bootstrap(spark, tables_dir, experiment_id, replicates, seed, ctr_only=False)
    return boot.select(
        F.col("replicate").cast("int"), F.col("exp_group").cast("int"),
        F.col("likes_w").cast("long"), F.col("views_w").cast("long"), "ctr",
    )


def difference_summary(boot: DataFrame) -> DataFrame:
    """Treatment minus control pooled CTR over replicates: mean, interval, overlap.

    One row per replicate goes into an exact percentile; the replicate count is
    a parameter of the job, not a function of the data.
    """
    per = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("role") == "a", F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("role") == "b", F.col("ctr"))).alias("ctr_b"),
    )
    d = per.where(F.col("ctr_a").isNotNull() & F.col("ctr_b").isNotNull()).withColumn("d", F.col("ctr_b") - F.col("ctr_a"))
    return d.agg(
        F.count("*").alias("replicates"),
        F.avg("d").alias("mean_diff"),
        F.percentile("d", 0.025).alias("q025"),
        F.percentile("d", 0.975).alias("q975"),
        F.min("d").alias("min_diff"),
        F.max("d").alias("max_diff"),
        F.avg((F.col("d") > 0).cast("double")).alias("share_positive"),
        (F.greatest(F.min("ctr_a"), F.min("ctr_b")) <= F.least(F.max("ctr_a"), F.max("ctr_b"))).alias("overlap"),
        F.avg("ctr_a").alias("mean_a"),
        F.avg("ctr_b").alias("mean_b"),
    )


def bootstrap_difference(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, replicates: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Distribution of treatment minus control pooled CTR across bootstrap replicates."""
    boot, _ = _bootstrap(spark, tables_dir, experiment_id, replicates, seed, ctr_only=False)
    return difference_summary(boot).select(
        F.lit(int(experiment_id)).cast("long").alias("experiment_id"),
        "replicates", "mean_diff", "q025", "q975", "min_diff", "max_diff", "share_positive", "overlap",
    )


def bootstrap_ctr_histogram(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, replicates: int = 2000, bins: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Histograms of the replicates' pooled CTR in each arm, on shared bins, and of the arms' difference.

    Replicates in which an arm has no views are left out.
    """
    boot, _ = _bootstrap(spark, tables_dir, experiment_id, replicates, seed, ctr_only=False)
    pairs = boot.groupBy("replicate").agg(*(F.max(F.when(F.col("role") == r, F.col("ctr"))).alias(f"ctr_{r}") for r in ("a", "b")))
    pairs = storage.materialize(pairs.where("ctr_a is not null and ctr_b is not null"))
    series = pairs.withColumn("difference", F.col("ctr_b") - F.col("ctr_a")).unpivot(
        "replicate", ["ctr_a", "ctr_b", "difference"], "exp_group", "value"
    )
    series = series.withColumn("scale", F.col("exp_group") == "difference")
    found = X.histogram(series, "value", bins, ["scale"], series.select("scale", "exp_group").distinct())
    return found.select(
        F.lit(int(experiment_id)).cast("long").alias("experiment_id"), F.col("exp_group").alias("series"),
        "bin", "bin_low", "bin_high", F.col("users").alias("replicates"),
    )


REPORT_COLUMNS = ["experiment_id", "method", "n_a", "n_b", "value_a", "value_b", "statistic", "p_value"]


def ab_test_report(
    spark: SparkSession, tables_dir: str, experiment_id: int = 21, replicates: int = 2000, buckets: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A treatment against its control by mean, median and pooled CTR, the rank
    test, superiority, the bucketed rank test and the bootstrap."""
    units, exps = _ctr_units(spark, tables_dir, experiment_id)
    units = storage.materialize(units)
    by = ["experiment_id"]
    m = X.two_sample_moments(units, "ctr")
    med = ranks.exact_percentiles(units, ["experiment_id", "role"], "ctr", [0.5])
    med_w = med.groupBy(*by).agg(
        F.max(F.when(F.col("role") == "a", F.col("p_0"))).alias("value_a"),
        F.max(F.when(F.col("role") == "b", F.col("p_0"))).alias("value_b"),
    )
    pooled = units.groupBy(*by).agg(
        F.try_divide(F.sum(F.when(F.col("role") == "a", F.col("likes"))).cast("double"),
                     F.sum(F.when(F.col("role") == "a", F.col("views")))).alias("value_a"),
        F.try_divide(F.sum(F.when(F.col("role") == "b", F.col("likes"))).cast("double"),
                     F.sum(F.when(F.col("role") == "b", F.col("views")))).alias("value_b"),
    )
    nulld = F.lit(None).cast("double")
    sizes = m.select(*by, "n_a", "n_b")
    rows = [
        m.select(*by, F.lit("mean_ctr").alias("method"), "n_a", "n_b", F.col("mean_a").alias("value_a"),
                 F.col("mean_b").alias("value_b"), (F.col("mean_b") - F.col("mean_a")).alias("statistic"),
                 nulld.alias("p_value")),
        sizes.join(med_w, by).select(*by, F.lit("median_ctr").alias("method"), "n_a", "n_b", "value_a", "value_b",
                                     (F.col("value_b") - F.col("value_a")).alias("statistic"), nulld.alias("p_value")),
        sizes.join(pooled, by).select(*by, F.lit("pooled_ctr").alias("method"), "n_a", "n_b", "value_a", "value_b",
                                      (F.col("value_b") - F.col("value_a")).alias("statistic"), nulld.alias("p_value")),
    ]
    mw = ranks.mann_whitney(units, by, "ctr")
    rows.append(mw.select(*by, F.lit("mann_whitney").alias("method"), "n_a", "n_b", nulld.alias("value_a"),
                          nulld.alias("value_b"), F.col("u").alias("statistic"), "p_value"))
    rows.append(mw.select(*by, F.lit("superiority").alias("method"), "n_a", "n_b",
                          F.col("share_greater").alias("value_a"), F.col("share_tied").alias("value_b"),
                          nulld.alias("statistic"), nulld.alias("p_value")))
    bmw = ranks.mann_whitney(bucket_units(units, buckets), by, "bucket_ctr")
    rows.append(bmw.select(*by, F.lit("bucket_mann_whitney").alias("method"), "n_a", "n_b", nulld.alias("value_a"),
                           nulld.alias("value_b"), F.col("u").alias("statistic"), "p_value"))
    boot = difference_summary(RS.poisson_bootstrap(units, replicates, seed))
    rows.append(
        sizes.join(boot.withColumn("experiment_id", F.lit(int(experiment_id)).cast("long")), by).select(
            *by, F.lit("bootstrap").alias("method"), "n_a", "n_b", F.col("mean_a").alias("value_a"),
            F.col("mean_b").alias("value_b"), nulld.alias("statistic"), nulld.alias("p_value"),
        )
    )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "experiment_id", "method", F.col("n_a").cast("long"), F.col("n_b").cast("long"),
        "value_a", "value_b", "statistic", "p_value",
    )
