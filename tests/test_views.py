import pytest

from feedpulse.plans import views
from tests.oracle import assert_matches

CASES = [
    ("scan_feed", views.scan_feed, views.SCAN_FEED_SQL),
    ("scan_messages", views.scan_messages, views.SCAN_MESSAGES_SQL),
    ("feed_between", views.feed_between, views.FEED_BETWEEN_SQL),
    ("feed_last_days", views.feed_last_days, views.FEED_LAST_DAYS_SQL),
    ("feed_closed_buckets", views.feed_closed_buckets, views.FEED_CLOSED_BUCKETS_SQL),
    ("feed_in_arms", views.feed_in_arms, views.FEED_IN_ARMS_SQL),
    ("series_before", views.series_before, views.SERIES_BEFORE_SQL),
    ("preview_units", views.preview_units, views.PREVIEW_UNITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_user_daily_activity_keeps_both_sides(spark, sf001):
    from feedpulse.plans import etl

    act = views.user_daily_activity(spark, sf001)
    assert act.where("os is null and age is null and gender is null").count() > 0
    feed_users = etl.user_daily_feed(spark, sf001).select("user_id")
    msg_users = etl.user_daily_messages_same_day(spark, sf001).select("user_id")
    both = feed_users.union(msg_users).distinct().count()
    assert act.select("user_id").distinct().count() == both


def test_outbox_messages_once(spark, sf001, tmp_path):
    first = views.outbox_messages(spark, sf001, output=str(tmp_path)).collect()
    again = views.outbox_messages(spark, sf001, output=str(tmp_path)).collect()
    assert sorted(r.kind for r in first) == ["daily_digest", "weekly_kpi_report"]
    assert len(again) == 2


def test_metric_series_long_form(spark, sf001):
    s = views.metric_series(spark, sf001)
    assert s.select("metric").distinct().count() == 6
