"""Property checks of the statistics against brute force on small random samples."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse.operators import experiments as X
from feedpulse.operators import ranks

ARM = st.lists(st.tuples(st.integers(0, 6), st.integers(1, 8)), min_size=1, max_size=25)


def _units(spark, a, b):
    rows = [(1, "a", 1, i, l, v) for i, (l, v) in enumerate(a)] + [(1, "b", 2, 100 + i, l, v) for i, (l, v) in enumerate(b)]
    df = spark.createDataFrame(rows, "experiment_id long, role string, exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


@settings(max_examples=12, deadline=None)
@given(a=ARM, b=ARM, parts=st.integers(1, 5))
def test_rank_sums_and_swaps(spark, a, b, parts):
    units = _units(spark, a, b).repartition(parts)
    ca = [l / v for l, v in a]
    cb = [l / v for l, v in b]
    r = ranks.mann_whitney(units, ["experiment_id"], "ctr", slices=4).first()
    gt = sum(1 for x in ca for y in cb if x > y)
    eq = sum(1 for x in ca for y in cb if x == y)
    assert r.n_a == len(a) and r.n_b == len(b)
    assert math.isclose(r.share_greater, gt / (len(a) * len(b)))
    assert math.isclose(r.share_tied, eq / (len(a) * len(b)))
    if r.u is not None:
        assert math.isclose(r.u, gt + eq / 2)
        swapped = units.withColumn("role", F.when(F.col("role") == "a", "b").otherwise("a"))
        s = ranks.mann_whitney(swapped, ["experiment_id"], "ctr", slices=4).first()
        assert math.isclose(r.u + s.u, len(a) * len(b))
    t1 = X.student_t(X.two_sample_moments(units, "ctr")).first()
    t2 = X.student_t(X.two_sample_moments(units.withColumn(
        "role", F.when(F.col("role") == "a", "b").otherwise("a")), "ctr")).first()
    if t1.t is not None:
        assert math.isclose(t1.t, -t2.t, rel_tol=1e-9)
        assert math.isclose(t1.p_value, t2.p_value, rel_tol=1e-9)


@settings(max_examples=10, deadline=None)
@given(vals=st.lists(st.integers(0, 20), min_size=1, max_size=60), parts=st.integers(1, 4))
def test_exact_percentiles_any_partitioning(spark, vals, parts):
    df = spark.createDataFrame([(1, v / 4) for v in vals], "g long, v double").repartition(parts)
    got = ranks.exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.9], slices=3).first()
    s = sorted(v / 4 for v in vals)
    for i, p in enumerate([0.25, 0.5, 0.9]):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert math.isclose(got[f"p_{i}"], s[lo] + (pos - lo) * (s[hi] - s[lo]), abs_tol=1e-12)
