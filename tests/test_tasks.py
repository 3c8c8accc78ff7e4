"""Long logs are sorted and grouped in small tasks, however few partitions they come in."""

import datetime as dt
import glob
import re

import pytest

from feedpulse.operators import alerting, metrics, related
from feedpulse.plans import etl, segments
from feedpulse.sources import schemas

T0 = dt.datetime(2025, 2, 10)
LIKES = "user_id long, post_id long"


@pytest.fixture()
def feed(spark):
    """40 days of one partition."""
    rows = [
        (i % 17, i % 5, "view" if i % 3 else "like", T0 + dt.timedelta(hours=i), 30, 0, "iOS", 1, "X", "Y", "ads") for i in range(960)
    ]
    return spark.createDataFrame(rows, schemas.FEED_ACTIONS).coalesce(1)


def _exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*)\), (\w+)", df._jdf.queryExecution().executedPlan().toString())


def _dealt_out(df, keys):
    return [how for by, how in _exchanges(df) if re.sub(r"#\d+L?", "", by) == f"{keys}, 8"]


def test_feed_ingest_writes_in_many_tasks(spark, feed, tmp_path):
    feed.write.parquet(str(tmp_path / "in" / "feed_actions.parquet"))
    assert etl.feed_ingest(spark, str(tmp_path / "in"), output=str(tmp_path / "out")).count() == 960
    files = glob.glob(f"{tmp_path}/out/**/accepted/data/**/part-*.parquet", recursive=True)
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 4


def test_post_daily_stats_group_in_many_tasks(feed):
    assert _dealt_out(metrics.post_daily_stats(feed, None, None), "date, post_id, user_id") == ["REPARTITION_BY_NUM"]


def test_alert_breakdown_groups_in_many_tasks(spark, sf0001, feed):
    assert _dealt_out(alerting.feed_buckets(feed), "ts, user_id") == ["REPARTITION_BY_NUM"]
    by = [re.sub(r"#\d+L?", "", by) for by, how in _exchanges(segments.alert_breakdown(spark, sf0001)) if how == "REPARTITION_BY_NUM"]
    assert by == ["bucket, 48"]


def test_recommendations_deal_out_offers_once(spark):
    likes = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], LIKES)
    near = spark.createDataFrame([(10, 11, 0.5), (11, 10, 0.5), (10, 12, 0.4)], "post_id long, related_id long, likeness double")
    got = related.recommend(likes, near, likes)
    assert [by for by, _ in _exchanges(got) if "user_id" in by] == [by for by, how in _exchanges(got) if how == "REPARTITION_BY_NUM"]
    assert sorted(map(tuple, got.collect())) == [(1, 1, 12, 0.4, 10), (2, 1, 11, 0.5, 10), (2, 2, 12, 0.4, 10)]
