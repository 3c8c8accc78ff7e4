import pytest
from pyspark.sql import functions as F

from feedpulse.plans import audience, audit, power
from tests.oracle import assert_matches

CASES = [
    (audience.audience_transitions, audience.AUDIENCE_TRANSITIONS_SQL),
    (audience.onboarding_funnel, audience.ONBOARDING_FUNNEL_SQL),
    (audit.log_quality_report, audit.LOG_QUALITY_SQL),
    (power.experiment_power_plan, power.EXPERIMENT_POWER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def test_a_week_begins_as_the_last_one_ended(spark, sf001):
    moves = audience.audience_transitions(spark, sf001)
    ended = {(r.week, r.to_state): r.users for r in moves.groupBy(F.date_add("week", 7).alias("week"), "to_state").agg(F.sum("users").alias("users")).collect()}
    begun = {(r.week, r.from_state): r.users for r in moves.where("from_state != 'new'").groupBy("week", "from_state").agg(F.sum("users").alias("users")).collect()}
    last = max(week for week, _ in ended)
    assert begun == {k: n for k, n in ended.items() if k[0] != last}
