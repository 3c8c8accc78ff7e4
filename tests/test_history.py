import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import digests, etl, history, reports
from tests.oracle import assert_matches


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_a_recount(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches(history.user_history_update(spark, tables_dir, output=str(tmp_path)), history.USER_HISTORY_SQL, tables_dir)


def test_history_by_days_equals_one_run(spark, sf0001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    feed, messages = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("feed_actions", "message_actions"))

    def store(without=None):
        for name, log in (("feed_actions", feed), ("message_actions", messages)):
            log.where(F.lit(without is None) | (F.to_date("time") != F.lit(without))).write.mode("overwrite").parquet(f"{source}/{name}.parquet")

    store()
    for day in ("2025-03-01", "2025-03-02", "2025-03-04"):
        history.user_history_update(spark, source, day, output=out)
    want = _rows(history.user_history_update(spark, source, "2025-03-05", output=str(tmp_path / "once")))
    assert _rows(history.user_history_update(spark, source, "2025-03-05", output=out)) == want
    store(without="2025-03-04")
    want = _rows(history.user_history_update(spark, source, "2025-03-04", output=str(tmp_path / "again")))
    assert _rows(history.user_history_update(spark, source, "2025-03-04", output=out)) == want
    # Days before the one added are not read again.
    feed.where(F.to_date("time") == F.lit("2025-03-05")).write.mode("overwrite").parquet(f"{source}/feed_actions.parquet")
    assert history.user_history_update(spark, source, "2025-03-05", output=out).agg(F.min("first_day")).first()[0] < dt.date(2025, 2, 10)


def test_reports_from_the_history_equal_full_runs(spark, sf001, tmp_path):
    out = str(tmp_path)
    users = history.user_history_update(spark, sf001, output=out)
    assert _rows(reports.user_lifecycle(spark, sf001, history=users)) == _rows(reports.user_lifecycle(spark, sf001))
    assert _rows(digests.week_comparison(spark, sf001, history=users)) == _rows(digests.week_comparison(spark, sf001))
    assert _rows(digests.daily_digest(spark, sf001, output=f"{out}/a", history=users)) == _rows(digests.daily_digest(spark, sf001, output=f"{out}/b"))
    assert _rows(etl.user_daily_messages(spark, sf001, history=users)) == _rows(etl.user_daily_messages(spark, sf001))
    full = etl.dimension_report_etl(spark, sf001, output=f"{out}/a")
    assert _rows(etl.dimension_report_etl(spark, sf001, output=f"{out}/b", history=users)) == _rows(full)
