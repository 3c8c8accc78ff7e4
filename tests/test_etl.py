import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import dimensions as D
from feedpulse.plans import etl
from feedpulse.sources import ingest, schemas
from tests.oracle import assert_matches

CASES = [
    ("user_daily_feed", etl.user_daily_feed, etl.USER_DAILY_FEED_SQL),
    ("user_daily_messages", etl.user_daily_messages, etl.USER_DAILY_MESSAGES_SQL),
    ("user_daily_messages_same_day", etl.user_daily_messages_same_day, etl.USER_DAILY_MESSAGES_SAME_DAY_SQL),
    ("dimension_report_same_day", etl.dimension_report_same_day, etl.DIMENSION_REPORT_SAME_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_etl_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_report_matches_sql_and_reruns_cleanly(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    out = str(tmp_path)
    first = etl.dimension_report_etl(spark, tables_dir, output=out)
    assert_matches(first, etl.DIMENSION_REPORT_SQL, tables_dir)
    again = etl.dimension_report_etl(spark, tables_dir, output=out)
    assert_matches(again, etl.DIMENSION_REPORT_SQL, tables_dir)


def test_backfill_equals_daily_runs(spark, sf001, tmp_path):
    out = str(tmp_path / "a")
    back = etl.dimension_report_backfill(spark, sf001, "2025-03-03", "2025-03-06", output=out, days_per_job=3)
    rows = sorted(tuple(r) for r in back.collect())
    again = etl.dimension_report_backfill(spark, sf001, "2025-03-03", "2025-03-06", output=out, days_per_job=3)
    key = ["event_date", "dimension", "dimension_value"]
    assert rows == sorted(tuple(r) for r in again.collect())
    daily = []
    for d in ["2025-03-04", "2025-03-05", "2025-03-06", "2025-03-07"]:
        daily += [tuple(r) for r in etl.dimension_report_etl(spark, sf001, as_of=f"{d} 00:00:00", output=str(tmp_path / "b")).collect()]
    assert rows == sorted(daily)
    assert again.groupBy(*key).count().where("count > 1").count() == 0


def _hand_case(spark):
    d = dt.datetime(2025, 1, 10, 12, 0)
    feed = spark.createDataFrame(
        [
            (1, 10, "view", d, 30, 1, "iOS"), (1, 11, "view", d, 30, 1, "iOS"), (1, 10, "like", d, 30, 1, "iOS"),
            (2, 10, "view", d, 25, 0, "Android"), (4, 12, "view", d, 40, 0, "iOS"),
        ],
        "user_id long, post_id long, action string, time timestamp, age int, gender int, os string",
    )
    msgs = spark.createDataFrame(
        [(1, 2, d), (1, 2, d), (1, 3, d), (3, 1, d), (4, 1, d), (2, 1, d - dt.timedelta(days=1))],
        "user_id long, receiver_id long, time timestamp",
    )
    return feed, msgs


def test_dimension_report_hand_case(spark):
    feed, msgs = _hand_case(spark)
    day = dt.date(2025, 1, 10)
    got = {r.dimension_value: tuple(r)[3:] for r in D.report(feed, msgs, day, day).where("dimension = 'os'").collect()}
    assert got == {"iOS": (1, 3, 3, 3, 2, 3), "Android": (0, 1, 0, 0, 0, 0)}
    same = D.report(feed, msgs, day, day, received="day", keep_unknown=True).where("dimension = 'os'")
    got = {r.dimension_value: tuple(r)[3:] for r in same.collect()}
    assert got == {"iOS": (1, 3, 4, 2, 3, 2), "Android": (0, 1, 0, 2, 0, 1), "unknown": (0, 0, 1, 1, 1, 1)}


def test_each_dimension_has_same_totals(spark, sf001):
    rep = etl.dimension_report_same_day(spark, sf001)
    totals = rep.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in D.MEASURES]).collect()
    assert len({tuple(r)[1:] for r in totals}) == 1


@pytest.mark.parametrize("job,name,n_rules", [(etl.feed_ingest, "feed_actions", 3), (etl.message_ingest, "message_actions", 2)])
def test_ingest_splits_every_row_once(spark, odd, tmp_path, job, name, n_rules):
    out = str(tmp_path)
    accepted = job(spark, odd, output=out).count()
    raw = spark.read.parquet(f"{odd}/{name}.parquet")
    stored = _stored(spark, out, name)[1]
    assert stored.where("reason is null").count() == 0
    rejected = stored.count()
    assert accepted + rejected == raw.count()
    again = job(spark, odd, output=out)
    assert again.count() == accepted
    sql = etl.FEED_INGEST_SQL if name == "feed_actions" else etl.MESSAGE_INGEST_SQL
    assert_matches(again, sql, odd)


def test_report_modes(spark, sf001, tmp_path):
    same = etl.dimension_report_etl(spark, sf001, output=str(tmp_path / "a"), received="day", keep_unknown=True)
    assert same.where("dimension_value = 'unknown'").count() > 0
    out = str(tmp_path / "b")
    n = etl.dimension_report_etl(spark, sf001, output=out).count()
    assert etl.dimension_report_etl(spark, sf001, output=out, append=True).count() == 2 * n


def _feed_rows(spark, path, rows):
    columns = "user_id long, post_id long, action string, time string"
    feed = spark.createDataFrame(rows, columns).withColumn("time", F.col("time").cast("timestamp"))
    extra = {"age": "int", "gender": "int", "os": "string", "exp_group": "int", "country": "string", "city": "string", "source": "string"}
    feed = feed.withColumns({c: F.lit(None).cast(kind) for c, kind in extra.items()})
    feed.write.mode("overwrite").parquet(f"{path}/feed_actions.parquet")


def _stored(spark, out, name):
    schema = {"feed_actions": schemas.FEED_ACTIONS, "message_actions": schemas.MESSAGE_ACTIONS}[name]
    return [table.read() for table in ingest.stores(spark, glob.glob(f"{out}/{name}_ingest/*")[0], schema)]


def test_days_without_rows_become_empty(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([], "user_id long, receiver_id long, time timestamp").write.parquet(f"{source}/message_actions.parquet")
    rows = [(1, 1, "view", "2025-02-03 10:00:00"), (2, 1, "view", "2025-02-04 11:00:00"), (3, 1, "share", "2025-02-04 11:00:00"), (4, 1, "view", None)]
    _feed_rows(spark, source, rows)
    assert etl.feed_ingest(spark, source, output=out).count() == 2 and _stored(spark, out, "feed_actions")[1].count() == 2
    _feed_rows(spark, source, [(1, 2, "view", "2025-02-03 10:00:00")])
    counts = etl.daily_log_load(spark, source, "2025-02-04", output=out).collect()
    assert {(r.source, r.status, r.rows, r.users) for r in counts} == {(s, k, 0, 0) for s in ("feed", "messages") for k in ("accepted", "rejected")}
    accepted, rejected = _stored(spark, out, "feed_actions")
    assert [r.post_id for r in accepted.collect()] == [1]  # the other day is as it was loaded
    assert [r.reason for r in rejected.collect()] == ["time is null"]
    assert [r.post_id for r in etl.feed_ingest(spark, source, output=out).collect()] == [2]
    assert _stored(spark, out, "feed_actions")[1].count() == 0

    _feed_rows(spark, source, rows)
    spark.read.parquet(f"{source}/feed_actions.parquet").fillna({"os": "iOS"}).write.parquet(f"{source}/2/feed_actions.parquet")
    spark.read.parquet(f"{source}/message_actions.parquet").write.parquet(f"{source}/2/message_actions.parquet")
    report = lambda as_of: etl.dimension_report_etl(spark, f"{source}/2", as_of, output=out).count()
    backfill = lambda: sorted(str(r.event_date) for r in etl.dimension_report_backfill(spark, f"{source}/2", "2025-02-03", "2025-02-05", output=out).collect())
    assert report("2025-02-04 00:00:00") == report("2025-02-05 00:00:00") == 1
    assert backfill() == ["2025-02-03", "2025-02-04"]
    gone = spark.read.parquet(f"{source}/2/feed_actions.parquet").where("day(time) != 4").collect()
    spark.createDataFrame(gone, schemas.FEED_ACTIONS).write.mode("overwrite").parquet(f"{source}/2/feed_actions.parquet")
    assert backfill() == ["2025-02-03"]
    assert report("2025-02-05 00:00:00") == 0 and report("2025-02-04 00:00:00") == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_load_matches_sql(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches(etl.daily_log_load(spark, tables_dir, output=str(tmp_path)), etl.DAILY_LOG_LOAD_SQL, tables_dir)


def test_corrected_rows_leave_the_quarantine(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(1, 1, "view", "2025-02-03 10:00:00"), (2, 1, "share", "2025-02-03 11:00:00")]
    _feed_rows(spark, source, rows)
    assert etl.feed_ingest(spark, source, output=out).count() == 1
    _feed_rows(spark, source, [rows[0], (2, 1, "like", "2025-02-03 11:00:00")])
    assert etl.feed_ingest(spark, source, output=out).count() == 2
    assert _stored(spark, out, "feed_actions")[1].count() == 0


def test_a_finished_backfill_is_rebuilt(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    messages = spark.createDataFrame([], "user_id long, receiver_id long, time timestamp")
    messages.write.parquet(f"{source}/message_actions.parquet")
    rows = [(1, 1, "view", "2025-02-03 10:00:00")]
    totals = []
    for extra in ([], [(1, 2, "view", "2025-02-03 12:00:00")]):
        _feed_rows(spark, source, rows + extra)
        spark.read.parquet(f"{source}/feed_actions.parquet").fillna({"os": "iOS", "age": 30, "gender": 1}).write.mode(
            "overwrite"
        ).parquet(f"{source}/filled")
        spark.read.parquet(f"{source}/filled").write.mode("overwrite").parquet(f"{source}/feed_actions.parquet")
        report = etl.dimension_report_backfill(spark, source, "2025-02-03", "2025-02-03", output=out)
        totals.append(report.where("dimension = 'os'").agg(F.sum("views")).first()[0])
    assert totals == [1, 2]
