"""Segments, sessions, cohorts and histograms against SQL, and tests on experiment values against direct formulas."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import experiments, resampling, sessions
from tests.oracle import assert_matches


def test_sessions_by_hand(spark):
    # Minutes of made-up actions: two sessions, the first across a slot edge and with a repeated row.
    minutes = [0, 0, 29, 58, 89, 100]
    rows = spark.createDataFrame([(1, m * 60, "view") for m in minutes], "user long, s long, action string")
    got = sessions.user_sessions(rows.withColumn("time", F.timestamp_seconds("s")), ["user"]).first()
    assert (got.sessions, got.seconds, got.views) == (2, (58 + 11) * 60, 6)


def test_bootstrap_histogram_counts_every_replicate(spark, sf001):
    rows = resampling.bootstrap_ctr_histogram(spark, sf001, replicates=200).collect()
    assert len(rows) == 60
    for name in ("ctr_a", "ctr_b", "difference"):
        own = sorted((r for r in rows if r.series == name), key=lambda r: r.bin)
        assert sum(r.replicates for r in own) == 200
        assert all(math.isclose(a.bin_high, b.bin_low) for a, b in zip(own, own[1:]))
    edges = [{(r.bin, r.bin_low) for r in rows if r.series == name} for name in ("ctr_a", "ctr_b")]
    assert edges[0] == edges[1]


def _welch(a, b):
    va, vb = statistics.variance(a) / len(a), statistics.variance(b) / len(b)
    return (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(va + vb)


def test_smoothed_and_bucket_tests_by_formula(spark, sf001):
    users = experiments.exp_user_metrics(spark, sf001).collect()
    arms = sorted({r.exp_group for r in users})
    smoothed = []
    for arm in arms:
        own = [r for r in users if r.exp_group == arm]
        ctr = sum(r.likes for r in own) / sum(r.views for r in own)
        smoothed.append([(r.likes + 5 * ctr) / (r.views + 5) for r in own])
    assert experiments.smoothed_ctr_test(spark, sf001).first().t == pytest.approx(_welch(*smoothed))
    rows = experiments.bucket_ctr(spark, sf001).where("bucket_ctr is not null").collect()
    a, b = ([r.bucket_ctr for r in rows if r.exp_group == arm] for arm in arms)
    assert experiments.bucket_t_test(spark, sf001).first().t == pytest.approx(_welch(a, b))
    wins = sum((x > y) + (x == y) / 2 for x in a for y in b)
    assert experiments.bucket_mann_whitney(spark, sf001).first().u == pytest.approx(wins)


def test_arm_with_two_controls_is_refused(spark, sf001, tmp_path):
    for name in ("feed_actions", "experiments"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "experiments":
            ab = table.where("kind = 'ab'").limit(1)
            table = ab.unionByName(ab.withColumn("control_group", F.lit(4).cast(ab.schema["control_group"].dataType)))
        table.limit(100).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="more than one control"):
        experiments.linearized_likes(spark, str(tmp_path))
    assert experiments.linearized_likes(spark, str(tmp_path), controls={0: 0}).columns[0] == "exp_group"
