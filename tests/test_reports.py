import pytest

from feedpulse.plans import reports
from tests.oracle import assert_matches

CASES = [
    ("daily_kpis", reports.daily_kpis, reports.DAILY_KPIS_SQL),
    ("post_daily_stats", reports.post_daily_stats, reports.POST_DAILY_STATS_SQL),
    ("top_posts_per_day", reports.top_posts_per_day, reports.TOP_POSTS_PER_DAY_SQL),
    ("top_post", reports.top_post, reports.TOP_POST_SQL),
    ("user_first_last_seen", reports.user_first_last_seen, reports.USER_FIRST_LAST_SEEN_SQL),
    ("user_lifecycle", reports.user_lifecycle, reports.USER_LIFECYCLE_SQL),
    ("daily_engagement", reports.daily_engagement, reports.DAILY_ENGAGEMENT_SQL),
    ("weekly_users", reports.weekly_users, reports.WEEKLY_USERS_SQL),
    ("dau_mau_stickiness", reports.dau_mau_stickiness, reports.DAU_MAU_STICKINESS_SQL),
    ("retention_cohorts", reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def test_each_bound_of_a_day_range_can_be_open(spark, sf0001):
    def days(*bounds):
        return {r.date.isoformat() for r in reports.post_daily_stats(spark, sf0001, *bounds).select("date").distinct().collect()}

    every, cut = days(), "2025-03-01"
    assert days(cut) == {d for d in every if d >= cut} and days(None, cut) == {d for d in every if d <= cut}
    assert days(cut, cut) == {cut}
