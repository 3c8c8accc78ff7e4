import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.random import poisson_weight, uniform
from feedpulse.operators import resampling as RS
from feedpulse.plans import experiments as E
from feedpulse.plans import resampling as P


def _units(spark, n_a=40, n_b=30):
    rows = [("a", 2, i, (i % 7) / 10) for i in range(n_a)] + [("b", 3, 1000 + i, (i % 5) / 10) for i in range(n_b)]
    return spark.createDataFrame(rows, "role string, exp_group int, user_id long, ctr double")


def _check_exact(sample, replicates, k):
    per = sample.groupBy("replicate", "role").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("d"))
    assert per.count() == 2 * replicates
    assert per.where((F.col("n") != k) | (F.col("d") != k)).count() == 0


def test_subsample_has_exactly_k_distinct_and_ignores_partitioning(spark):
    units = _units(spark)
    s1 = RS.subsample(units, 300, 12, 7, {"a": 40, "b": 30})
    _check_exact(s1, 300, 12)
    s2 = RS.subsample(units.repartition(7), 300, 12, 7, {"a": 40, "b": 30})
    key = ["replicate", "role", "user_id"]
    assert sorted(tuple(r) for r in s1.select(*key).collect()) == sorted(tuple(r) for r in s2.select(*key).collect())


def test_subsample_inclusion_is_uniform(spark):
    R, k = 2000, 10
    s = RS.subsample(_units(spark), R, k, 11, {"a": 40, "b": 30})
    freq = s.groupBy("role", "user_id").count().collect()
    for r in freq:
        f = k / (40 if r.role == "a" else 30)
        assert abs(r["count"] / R - f) <= 4 * math.sqrt(f * (1 - f) / R)


@pytest.mark.parametrize("t", [0.001, 0.3, 0.95, 1.0])
def test_keys_below_a_threshold_are_independent_and_uniform(t):
    units, replicates = 3000, 400
    unit, replicate, keys = RS._below(RS._mix(np.arange(units, dtype=np.uint64)), t, replicates)
    assert len(set(zip(unit.tolist(), replicate.tolist(), strict=True))) == len(unit)
    assert replicate.min() >= 1 and replicate.max() <= replicates and keys.max() < t
    total = units * replicates
    assert abs(len(unit) - total * t) <= 4 * math.sqrt(total * t * (1 - t))
    # Counts per unit and per replicate vary as binomial ones do.
    for index, size, other in ((unit, units, replicates), (replicate - 1, replicates, units)):
        spread = np.bincount(index, minlength=size).var()
        assert abs(spread - other * t * (1 - t)) <= 6 * math.sqrt(2 / size) * other * t * (1 - t) + 0.05
    assert abs(np.corrcoef(keys, unit)[0, 1]) < 5 / math.sqrt(len(keys)) and abs(keys.mean() / t - 0.5) < 2 / math.sqrt(len(keys))


def test_subsample_falls_back_to_exact_draws(spark, monkeypatch):
    monkeypatch.setattr(RS, "threshold", lambda k, n: 0.05)
    s = RS.subsample(_units(spark), 50, 12, 3, {"a": 40, "b": 30})
    _check_exact(s, 50, 12)


def test_poisson_weights_have_unit_mean_and_variance(spark):
    df = spark.range(200000).select(poisson_weight(uniform(5, "id")).alias("w"))
    r = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v"), F.max("w").alias("mx")).first()
    assert r.m == pytest.approx(1.0, abs=0.01)
    assert r.v == pytest.approx(1.0, abs=0.02)
    assert r.mx >= 6


def test_bootstrap_rows_and_bounds(spark, sf001):
    B = 400
    boot = P.poisson_bootstrap(spark, sf001, replicates=B)
    assert boot.count() == 2 * B
    assert boot.where("abs(ctr - likes_w / views_w) > 1e-12").count() == 0
    units = E.exp_user_metrics(spark, sf001)
    tot = {r.exp_group: r for r in units.groupBy("exp_group").agg(
        F.sum("views").alias("v"), F.sum(F.col("views") * F.col("views")).alias("v2")).collect()}
    for r in boot.groupBy("exp_group").agg(F.avg("views_w").alias("m")).collect():
        t = tot[r.exp_group]
        assert abs(r.m - t.v) <= 4 * math.sqrt(t.v2 / B)
    again = P.poisson_bootstrap(spark, sf001, replicates=B)
    assert sorted(tuple(r) for r in boot.collect()) == sorted(tuple(r) for r in again.collect())


def _t_sf(t, dof, steps=20000):
    # Two-sided tail of Student's t by Simpson integration of the density.
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    a, b = 0.0, abs(t)
    h = (b - a) / steps
    s = 0.0
    for i in range(steps + 1):
        x = a + i * h
        w = 1 if i in (0, steps) else (4 if i % 2 else 2)
        s += w * c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * s * h / 3


def test_aa_pvalues_and_histogram(spark, sf001):
    pv = P.aa_pvalues(spark, sf001, replicates=300, k=20)
    rows = pv.collect()
    assert len(rows) == 300
    for r in rows[:5]:
        assert r.dof == 38 and r.k == 20
        assert r.p_value == pytest.approx(_t_sf(r.t, r.dof), abs=1e-6)
    hist = P.pvalue_histogram(pv).orderBy("bin").collect()
    assert len(hist) == 20
    assert sum(h.replicates for h in hist) == sum(1 for r in rows if r.p_value is not None)
    assert hist[-1].cumulative_pct == pytest.approx(100)


def test_aa_validation_is_calibrated(spark, sf001, tmp_path):
    r = P.aa_test_validation(spark, sf001, replicates=2000, k=30, output=str(tmp_path)).first()
    assert r.replicates == 2000 and r.sample_size == 30
    assert abs(r.share_significant - 0.05) <= 4 * math.sqrt(0.05 * 0.95 / 2000) + 0.02
    assert spark.read.parquet(f"{tmp_path}/aa_test_validation/*/experiment_id=11/*/histogram").count() == 20


def test_ab_report_methods(spark, sf001):
    rep = {r.method: r for r in P.ab_test_report(spark, sf001, replicates=200).collect()}
    assert set(rep) == {"mean_ctr", "median_ctr", "pooled_ctr", "mann_whitney", "superiority",
                        "bucket_mann_whitney", "bootstrap"}
    summ = {r.exp_group: r for r in E.exp_arm_summary(spark, sf001).collect()}
    assert rep["mean_ctr"].value_a == pytest.approx(summ[1].mean_ctr)
    assert rep["median_ctr"].value_b == pytest.approx(summ[2].median_ctr)
    mw = E.mann_whitney_test(spark, sf001).first()
    assert rep["mann_whitney"].statistic == pytest.approx(mw.u)
    sup = E.superiority_share(spark, sf001).first()
    assert 100 * rep["superiority"].value_a == pytest.approx(sup.pct_a_greater)
    diff = P.bootstrap_difference(spark, sf001, replicates=200).first()
    assert diff.replicates == 200 and diff.q025 <= diff.mean_diff <= diff.q975
