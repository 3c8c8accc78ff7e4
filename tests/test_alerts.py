import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import alerting as A
from feedpulse.plans import alerts
from tests.oracle import assert_matches

CASES = [
    ("bucket_metrics", alerts.bucket_metrics, alerts.BUCKET_METRICS_SQL),
    ("bucket_metrics_filled", alerts.bucket_metrics_filled, alerts.BUCKET_METRICS_FILLED_SQL),
    ("iqr_bands", alerts.iqr_bands, alerts.IQR_BANDS_SQL),
    ("alert_backtest", alerts.alert_backtest, alerts.ALERT_BACKTEST_SQL),
    ("alert_backtest_filled", alerts.alert_backtest_filled, alerts.ALERT_BACKTEST_FILLED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alert_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def _series(spark, values, metric="views", n=5, a=3.0):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(metric, t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "metric string, ts timestamp, value double")
    rules = spark.createDataFrame([(metric, n, a, 0.2)], "metric string, window_n int, multiplier double, jump_threshold double")
    return series, rules


@pytest.mark.parametrize("x,deviation,jump,alert", [
    (101, 1.0, 0.004975, False),
    (115, 15.0, 0.069767, True),
    (160, 60.0, 0.230769, True),
])
def test_band_case_by_hand(spark, x, deviation, jump, alert):
    series, rules = _series(spark, [100, 102, 98, 101, 99, 103, 97, 100, 102, x])
    rows = A.apply_rule(A.bands(series, rules, centered=False)).orderBy("ts").collect()
    assert [r.q25 for r in rows[:5]] == [None] * 5
    assert [r.q25 for r in rows[5:]] == [99, 99, 98, 99, 99]
    assert [r.q75 for r in rows[5:]] == [101, 102, 101, 101, 102]
    last = rows[-1]
    assert last.down == pytest.approx(90.666667, abs=1e-6)
    assert last.up == pytest.approx(109.333333, abs=1e-6)
    assert last.deviation_pct == pytest.approx(deviation, abs=1e-6)
    assert last.jump == pytest.approx(jump, abs=1e-6)
    assert last.is_alert is alert


def test_short_series_alerts_on_jump_only(spark):
    series, rules = _series(spark, [100, 100, 160])
    last = A.apply_rule(A.bands(series, rules, centered=False)).orderBy(F.desc("ts")).first()
    assert last.up is None and last.down is None
    assert last.is_alert is True


def test_bucket_edges(spark):
    rows = [(dt.datetime(2025, 1, 1, 10, 14, 59, 999999),), (dt.datetime(2025, 1, 1, 10, 15),)]
    df = spark.createDataFrame(rows, "time timestamp").select(A.C.bucket_start().alias("ts"))
    got = sorted(r.ts for r in df.collect())
    assert got == [dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 10, 15)]


def test_filled_series_has_every_bucket(spark, sf001):
    df = alerts.bucket_metrics_filled(spark, sf001)
    assert df.count() == 56 * 96


def test_anomaly_alerts_post_once(spark, sf001, tmp_path):
    out = str(tmp_path)
    as_of = "2025-03-05 10:40:00"
    first = alerts.anomaly_alerts(spark, sf001, as_of=as_of, output=out).collect()
    again = alerts.anomaly_alerts(spark, sf001, as_of=as_of, output=out).collect()
    assert [r.asDict() for r in first] == [r.asDict() for r in again]
    box = spark.read.parquet(f"{out}/outbox/*").where("kind = 'anomaly_alert'")
    assert box.count() == len(first)
    assert all(r.ts <= dt.datetime(2025, 3, 5, 10, 15) for r in first)


def test_filled_series_alerts_during_outage(spark, sf001, tmp_path):
    rows = alerts.anomaly_alerts(spark, sf001, as_of="2025-03-05 10:40:00", output=str(tmp_path), fill_gaps=True).collect()
    assert rows and {r.ts for r in rows} == {dt.datetime(2025, 3, 5, 10, 15)}
    for r in rows:
        assert (r.down is not None and r.value < r.down) or (r.up is not None and r.value > r.up) or r.jump > 0.2
