import math

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import alerts, approx, experiments
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_dau_within_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {(r.date, r.os): r for r in approx.approx_daily_active_users(spark, tables_dir).collect()}
    con = duck(tables_dir)
    body = """count(DISTINCT user_id),
               count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL),
               count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL)
        FROM feed_actions"""
    per_os = con.execute(f"SELECT CAST(timezone('UTC', time) AS DATE), os, {body} GROUP BY 1, 2").fetchall()
    per_day = con.execute(f"SELECT CAST(timezone('UTC', time) AS DATE), 'all', {body} GROUP BY 1").fetchall()
    exact = per_os + per_day
    assert len(exact) == len(got)
    errs = []
    for d, os_, n, v, lk in exact:
        r = got[(d, os_)]
        errs.append((r.dau_approx - n) / n)
        assert (r.views, r.likes) == (v, lk)
    assert max(abs(e) for e in errs) <= 0.05
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.02


def test_approx_quantiles_rank_bound(spark, sf001):
    units = experiments.exp_user_metrics(spark, sf001).where("ctr is not null")
    vals = {}
    for r in units.collect():
        vals.setdefault(r.exp_group, []).append(r.ctr)
    for r in approx.approx_arm_quantiles(spark, sf001).collect():
        xs = vals[r.exp_group]
        n = len(xs)
        assert r.users == n
        assert r.value in xs
        below = sum(1 for x in xs if x < r.value)
        at_most = sum(1 for x in xs if x <= r.value)
        assert below <= r.p * n + 0.01 * n and at_most >= r.p * n - 0.01 * n


def test_approx_bucket_users_within_bounds(spark, sf001):
    exact = {r.ts: r for r in alerts.bucket_metrics(spark, sf001).collect()}
    got = approx.approx_bucket_active_users(spark, sf001).collect()
    assert len(got) == len(exact)
    errs = []
    for r in got:
        e = exact[r.ts]
        for a, b in ((r.active_users_feed_approx, e.active_users_feed),
                     (r.active_users_messages_approx, e.active_users_messages)):
            if b < 40:
                assert abs(a - b) <= 2
            else:
                assert abs(a - b) <= 0.05 * b
            if b > 0:
                errs.append((a - b) / b)
    assert math.sqrt(sum(x * x for x in errs) / len(errs)) <= 0.02
