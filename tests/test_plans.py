"""Plan checks: date filters reach the scan, small tables are broadcast, and
rank statistics never gather an arm into one partition."""

import contextlib
import io

import pytest

from feedpulse.plans import experiments, reports, resampling


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.daily_kpis(spark, sf001, "2025-03-01", "2025-03-07"))
    assert "GreaterThanOrEqual(time,2025-03-01" in plan
    assert "LessThan(time,2025-03-08" in plan
    assert "ReadSchema: struct<user_id:bigint,post_id:bigint,action:string,time:timestamp>" in plan


def test_experiment_units_broadcast_the_arms_and_prune_columns(spark, sf001):
    plan = _plan(experiments.exp_user_metrics(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(time,2025-02-17" in plan
    assert "country" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [experiments.mann_whitney_test, experiments.exp_box_summary, experiments.exp_arm_summary])
def test_rank_statistics_stay_partitioned(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SinglePartition" not in plan


def test_bootstrap_combines_map_side(spark, sf001):
    plan = _plan(resampling.poisson_bootstrap(spark, sf001, replicates=50))
    assert plan.count("HashAggregate") >= 2
    assert "Generate" in plan
