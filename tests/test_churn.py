import pytest
from pyspark.sql import functions as F

from feedpulse.plans import churn


def _rank_share(rows, score):
    """The chance that a random leaver scores higher than a random stayer, ties counting half."""
    leavers, stayers = ([score(r) for r in rows if r.left == x] for x in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in leavers for b in stayers) / (len(leavers) * len(stayers))


def test_predictions_against_what_happened(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = churn.churn_prediction(spark, folder)
    later = spark.read.parquet(f"{folder}/feed_actions.parquet").where("time >= '2025-03-16' and time < '2025-03-31'")
    outcome = later.select("user_id").distinct().withColumn("left", F.lit(0))
    rows = found.join(outcome, "user_id", "left").fillna(1, ["left"]).collect()
    assert len(rows) == len({r.user_id for r in rows}) > 300
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    assert _rank_share(rows, lambda r: r.churn_probability) >= _rank_share(rows, lambda r: -r.last_seen.timestamp()) - 0.02
    share = sum(r.left for r in rows) / len(rows)
    assert sum((r.churn_probability - r.left) ** 2 for r in rows) / len(rows) < share * (1 - share)


@pytest.mark.parametrize("as_of", ["2025-02-04 12:00:00", "2025-02-01 00:00:00"])
def test_before_any_outcome_is_known(spark, sf0001, as_of):
    found = churn.churn_prediction(spark, sf0001, as_of)
    assert found.where("churn_probability != 0.5").count() == 0
    assert (found.count() > 0) == (as_of > "2025-02-03")


def test_later_rows_change_nothing(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/feed_actions.parquet")
    feed.where("time < '2025-03-16'").write.parquet(str(tmp_path / "feed_actions.parquet"))
    whole, cut = ({r.user_id: round(r.churn_probability, 6) for r in churn.churn_prediction(spark, d).collect()} for d in (sf0001, str(tmp_path)))
    assert whole == cut
