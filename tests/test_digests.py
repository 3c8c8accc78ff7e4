import datetime as dt

import pytest

from feedpulse.operators import metrics as M
from feedpulse.plans import digests, reports
from tests.oracle import assert_matches

CASES = [
    ("daily_metric_changes", digests.daily_metric_changes, digests.DAILY_METRIC_CHANGES_SQL),
    ("week_comparison", digests.week_comparison, digests.WEEK_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_digest_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def test_daily_digest_agrees_with_its_parts(spark, sf001, tmp_path):
    out = str(tmp_path)
    row = digests.daily_digest(spark, sf001, output=out).collect()
    assert len(row) == 1
    r = row[0]
    assert "ctr_dtd_pct" in r.asDict()
    life = {x.date: x for x in reports.user_lifecycle(spark, sf001).collect()}
    d = dt.date(2025, 3, 30)
    assert r.dau == life[d].dau and r.new_users == life[d].new_users and r.left_users == life[d].left_users
    top = reports.top_post(spark, sf001).first()
    assert (r.top_post_id, r.top_post_views, r.top_post_likes) == (top.post_id, top.views, top.likes)
    weekly = {x.date: x for x in reports.weekly_users(spark, sf001).collect()}
    assert r.wau == weekly[d].user_days_7d
    assert r.dau_dtd_pct == pytest.approx(round(100 * (life[d].dau / life[d - dt.timedelta(days=1)].dau - 1), 2))
    digests.daily_digest(spark, sf001, output=out).collect()
    box = spark.read.parquet(f"{out}/outbox/*").where("kind = 'daily_digest'")
    assert box.count() == 1


def test_weekly_kpi_report(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = digests.weekly_kpi_report(spark, sf001, output=out).collect()
    assert len(rows) == 7
    assert [r.report_text is not None for r in rows] == [False] * 6 + [True]
    kpis = {r.date: r for r in reports.daily_kpis(spark, sf001).collect()}
    for r in rows:
        assert r.dau_k == pytest.approx(kpis[r.date].dau / 1000)
        assert r.day_label == r.date.strftime("%m-%d")
    digests.weekly_kpi_report(spark, sf001, output=out).collect()
    assert spark.read.parquet(f"{out}/outbox/*").where("kind = 'weekly_kpi_report'").count() == 1


def test_lifecycle_hand_case(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 5)), (2, dt.datetime(2025, 1, 1, 6)), (2, dt.datetime(2025, 1, 2, 6)),
            (3, dt.datetime(2025, 1, 16, 6)), (3, dt.datetime(2025, 1, 17, 6))]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp")
    got = {r.date: (r.dau, r.new_users, r.left_users) for r in
           M.lifecycle(feed, "2025-01-04", "2025-01-17", "2025-01-18 00:00:00").collect()}
    assert got[dt.date(2025, 1, 16)] == (1, 1, 1)
    assert got[dt.date(2025, 1, 17)] == (1, 0, 1)
    assert len(got) == 14


def test_weekly_volume_hand_case(spark):
    rows = [(u, dt.datetime(2025, 1, d, 12)) for u in range(100) for d in range(1, 15)]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp")
    r = M.weekly_users(feed, "2025-01-14", "2025-01-14").first()
    assert r.user_days_7d == 700
    assert r.baseline_user_days == 800
    assert r.wtw_change_pct == pytest.approx(-12.5)
    assert r.weekly_users == 100


def test_baseline_of_seven_days(spark):
    rows = [(u, dt.datetime(2025, 1, d, 12)) for u in range(100) for d in range(1, 15)]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp")
    r = M.weekly_users(feed, "2025-01-14", "2025-01-14", baseline_days=7).first()
    assert r.baseline_user_days == 700
    assert r.wtw_change_pct == pytest.approx(0.0)


def test_digest_rounding_switch(spark, sf001, tmp_path):
    a = digests.daily_digest(spark, sf001, output=str(tmp_path / "a")).first()
    b = digests.daily_digest(spark, sf001, output=str(tmp_path / "b"), round_first=False).first()
    assert a.ctr_pct == b.ctr_pct and a.dau_dtd_pct == b.dau_dtd_pct
    assert abs(a.ctr_dtd_pct - b.ctr_dtd_pct) <= 0.05
