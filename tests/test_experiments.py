import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import experiments as X
from feedpulse.operators import ranks
from feedpulse.plans import experiments as E
from tests.oracle import assert_matches, duck

CASES = [
    ("exp_user_metrics", E.exp_user_metrics, E.EXP_USER_METRICS_SQL),
    ("exp_group_sizes", E.exp_group_sizes, E.EXP_GROUP_SIZES_SQL),
    ("exp_arm_summary", E.exp_arm_summary, E.EXP_ARM_SUMMARY_SQL),
    ("exp_ctr_histogram", E.exp_ctr_histogram, E.EXP_CTR_HISTOGRAM_SQL),
    ("exp_box_summary", E.exp_box_summary, E.EXP_BOX_SUMMARY_SQL),
    ("superiority_share", E.superiority_share, E.SUPERIORITY_SHARE_SQL),
    ("linearized_likes", E.linearized_likes, E.LINEARIZED_LIKES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_experiment_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


# Two arms whose statistics can be checked by hand (likes, views per user).
ARM_A = [(1, 10), (2, 10), (4, 20), (3, 10)]
ARM_B = [(2, 10), (4, 10), (10, 20), (3, 5), (8, 10)]


def _units(spark, arm_a=ARM_A, arm_b=ARM_B, experiment_id=1):
    rows = [(experiment_id, "a", 1, i, l, v) for i, (l, v) in enumerate(arm_a)]
    rows += [(experiment_id, "b", 2, 100 + i, l, v) for i, (l, v) in enumerate(arm_b)]
    df = spark.createDataFrame(rows, "experiment_id long, role string, exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def test_student_and_welch_by_hand(spark):
    m = X.two_sample_moments(_units(spark), "ctr")
    s = X.student_t(m).first()
    assert s.t == pytest.approx(-2.522625, abs=1e-6)
    assert s.dof == 7
    assert s.p_value == pytest.approx(0.039658, abs=1e-6)
    w = X.welch_t(m).first()
    assert w.t == pytest.approx(-2.777460, abs=1e-6)
    assert w.dof == pytest.approx(5.25, abs=1e-6)
    assert w.p_value == pytest.approx(0.037009, abs=1e-6)


def test_welch_on_linearized_likes_by_hand(spark):
    lin = X.linearize(_units(spark))
    assert lin.where("role = 'a'").agg(F.sum("linearized_likes")).first()[0] == pytest.approx(0, abs=1e-9)
    w = X.welch_t(X.two_sample_moments(lin, "linearized_likes")).first()
    assert w.t == pytest.approx(-2.524568, abs=1e-6)
    assert w.dof == pytest.approx(4.892130, abs=1e-6)
    assert w.p_value == pytest.approx(0.053937, abs=1e-6)


def test_mann_whitney_and_superiority_by_hand(spark):
    r = ranks.mann_whitney(_units(spark), ["experiment_id"], "ctr").first()
    assert r.u == 2
    assert r.z == pytest.approx(1.868523, abs=1e-6)
    assert r.p_value == pytest.approx(0.061689, abs=1e-6)
    assert r.share_greater == pytest.approx(0.05)
    assert r.share_tied == pytest.approx(0.10)


def test_swapping_arms_negates_t_and_sums_u(spark):
    units = _units(spark)
    swapped = units.withColumn("role", F.when(F.col("role") == "a", "b").otherwise("a"))
    t1 = X.student_t(X.two_sample_moments(units, "ctr")).first()
    t2 = X.student_t(X.two_sample_moments(swapped, "ctr")).first()
    assert t1.t == pytest.approx(-t2.t)
    assert t1.p_value == pytest.approx(t2.p_value)
    u1 = ranks.mann_whitney(units, ["experiment_id"], "ctr").first()
    u2 = ranks.mann_whitney(swapped, ["experiment_id"], "ctr").first()
    assert u1.u + u2.u == u1.n_a * u1.n_b


def test_undefined_statistics_are_null(spark):
    empty_b = X.two_sample_moments(_units(spark, ARM_A, []), "ctr")
    s = X.student_t(empty_b).first()
    assert s.n_b == 0 and s.t is None and s.p_value is None
    single = X.welch_t(X.two_sample_moments(_units(spark, [(1, 10)], [(2, 10)]), "ctr")).first()
    assert single.t is None and single.dof is None and single.p_value is None
    flat = X.student_t(X.two_sample_moments(_units(spark, [(1, 10)] * 3, [(1, 10)] * 3), "ctr")).first()
    assert flat.t is None and flat.p_value is None
    mw = ranks.mann_whitney(_units(spark, ARM_A, []), ["experiment_id"], "ctr").first()
    assert mw.u is None and mw.p_value is None


def _brute_mw(a, b):
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    vals = a + b
    n = len(vals)
    ties = sum(vals.count(v) ** 3 - vals.count(v) for v in set(vals))
    s2 = len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / math.sqrt(s2)
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_rank_test_matches_brute_force_across_slices(spark):
    rng = random.Random(7)
    a = [(rng.randint(0, 8), rng.randint(1, 12)) for _ in range(300)]
    b = [(rng.randint(0, 9), rng.randint(1, 12)) for _ in range(250)]
    units = _units(spark, a, b)
    ctr_a = [l / v for l, v in a]
    ctr_b = [l / v for l, v in b]
    u, z, p = _brute_mw(ctr_a, ctr_b)
    for slices in (1, 4, 64):
        r = ranks.mann_whitney(units.repartition(5), ["experiment_id"], "ctr", slices=slices).first()
        assert r.u == pytest.approx(u)
        assert r.z == pytest.approx(z)
        assert r.p_value == pytest.approx(p, rel=1e-9)


def test_exact_percentiles_match_sorted_positions(spark):
    rng = random.Random(3)
    vals = [rng.choice([0.0, 0.1, 0.25, 0.5, 1.0]) + rng.random() * (rng.random() < 0.5) for _ in range(501)]
    df = spark.createDataFrame([(1, v) for v in vals], "g long, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.975, 1.0]
    got = ranks.exact_percentiles(df, ["g"], "v", probs, slices=8).first()
    s = sorted(vals)
    for i, p in enumerate(probs):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = s[lo] + (pos - lo) * (s[hi] - s[lo])
        assert got[f"p_{i}"] == pytest.approx(want)


def test_bucket_laws(spark, sf001):
    b = E.bucket_ctr(spark, sf001)
    u = E.exp_user_metrics(spark, sf001)
    per_arm_b = {r.exp_group: (r.users, r.likes, r.views) for r in b.groupBy("exp_group").agg(
        F.sum("users").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")).collect()}
    per_arm_u = {r.exp_group: (r.users, r.likes, r.views) for r in u.groupBy("exp_group").agg(
        F.count("*").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")).collect()}
    assert per_arm_b == per_arm_u
    assert b.where("bucket < 0 or bucket >= 50").count() == 0


@pytest.mark.parametrize("job", [E.student_t_test, E.welch_t_test, E.mann_whitney_test, E.bucket_mann_whitney,
                                 E.bucket_t_test, E.smoothed_ctr_test])
def test_one_row_tests_run(spark, odd, job):
    rows = job(spark, odd).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.n_a > 0 and r.n_b > 0
    assert r.p_value is None or 0 <= r.p_value <= 1


def _welch(a, b):
    """t and its two-sided tail for ``a`` minus ``b``, the tail by the trapezoidal rule."""
    va, vb = statistics.variance(a) / len(a), statistics.variance(b) / len(b)
    t = (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    steps = 20000
    heights = [scale * (1 + (t * i / steps) ** 2 / dof) ** (-(dof + 1) / 2) for i in range(steps + 1)]
    inside = abs(t) / steps * (sum(heights) - (heights[0] + heights[-1]) / 2)
    return t, 1 - 2 * inside


def _rank_test(a, b):
    """U of ``a`` over all pairs, and its normal tail with corrections for ties and continuity."""
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n = len(a) + len(b)
    ties = sum(c**3 - c for c in Counter(a + b).values())
    sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / sd
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_scorecard_by_formula(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck(tables_dir)
    found = {(r.experiment_id, r.method): r for r in E.experiment_scorecard(spark, tables_dir).collect()}
    listed = con.execute("SELECT experiment_id, kind, control_group, treatment_group, start_date, end_date FROM experiments").fetchall()
    assert len(found) == 3 * len(listed)
    for experiment, kind, control, treatment, first, last in listed:
        arms = [
            con.execute(
                "SELECT count(*) FILTER (WHERE action = 'like'), count(*) FILTER (WHERE action = 'view') FROM feed_actions "
                "WHERE exp_group = ? AND CAST(timezone('UTC', time) AS DATE) BETWEEN ? AND ? GROUP BY user_id",
                [arm, first, last],
            ).fetchall()
            for arm in (control, treatment)
        ]
        ctr = [[likes / views for likes, views in arm if views] for arm in arms]
        pooled = sum(likes for likes, _ in arms[0]) / sum(views for _, views in arms[0])
        linear = [[likes - pooled * views for likes, views in arm] for arm in arms]
        expected = {
            "welch_ctr": (ctr, _welch(*ctr)),
            "mann_whitney_ctr": (ctr, _rank_test(*ctr)),
            "welch_linearized_likes": (linear, _welch(*linear)),
        }
        for method, ((a, b), (statistic, p)) in expected.items():
            r = found[experiment, method]
            assert (r.kind, r.n_a, r.n_b) == (kind, len(a), len(b)), (experiment, method)
            assert (r.mean_a, r.mean_b) == pytest.approx((statistics.fmean(a), statistics.fmean(b)), abs=1e-9)
            assert (r.statistic, r.p_value) == pytest.approx((statistic, p), rel=1e-6, abs=1e-7), (experiment, method)


def test_linearized_test_repeats_welch(spark, sf001):
    lin = E.linearized_ab_test(spark, sf001).collect()
    assert len(lin) == 4
    welch = {r.experiment_id: r for r in E.welch_t_test(spark, sf001).collect()}
    row = [r for r in lin if r.experiment_id == 22 and r.metric == "ctr"][0]
    assert row.t == pytest.approx(welch[22].t)


def test_portable_bucket_hash_matches_duckdb(spark, sf001):
    got = {r.user_id: r.bucket for r in spark.read.parquet(f"{sf001}/feed_actions.parquet").select("user_id").distinct()
           .select("user_id", E.hash_bucket("user_id", 50, portable=True).alias("bucket")).collect()}
    con = duck(sf001)
    want = dict(con.execute(
        "SELECT DISTINCT user_id, CAST((('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8))::BIGINT) % 50 AS INTEGER) "
        "FROM feed_actions").fetchall())
    assert got == want
    b = E.bucket_ctr(spark, sf001, portable_hash=True)
    assert b.where("bucket < 0 or bucket >= 50").count() == 0


def test_explicit_control_mapping(spark, sf001):
    default = E.linearized_likes(spark, sf001)
    explicit = E.linearized_likes(spark, sf001, controls={0: 0, 3: 0, 1: 1, 2: 1})
    assert sorted(tuple(r) for r in default.collect()) == sorted(tuple(r) for r in explicit.collect())
