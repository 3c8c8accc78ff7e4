"""Validated loading of raw log files into day-partitioned tables.

Rows are read with the declared schema and checked against a short list of
rules; the first failed rule names the quarantine reason. Accepted rows are
stored unchanged (repeated rows stay repeated, because every downstream count
includes them) with their UTC ``event_date``; rejected rows go to a quarantine
table with the reason. Loading a day again replaces that day in both tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions import core as C
from feedpulse.functions.tasks import deal_out
from feedpulse.sinks.day_table import DayTable


def feed_rules() -> list[tuple[str, Column]]:
    """Feed rows need a user, a time and an action that is exactly 'view' or 'like'."""
    return [
        ("user_id is null", F.col("user_id").isNull()),
        ("time is null", F.col("time").isNull()),
        ("action is not view or like", ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))),
    ]


def message_rules() -> list[tuple[str, Column]]:
    """Message rows need a sender and a time; a missing receiver is allowed."""
    return [
        ("user_id is null", F.col("user_id").isNull()),
        ("time is null", F.col("time").isNull()),
    ]


def reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The first failed rule, or NULL when the row is accepted."""
    expr = None
    for text, failed in rules:
        expr = F.when(failed, F.lit(text)) if expr is None else expr.when(failed, F.lit(text))
    return expr


def validate(raw: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``event_date`` and ``reason`` (NULL for accepted rows)."""
    return raw.withColumn("event_date", C.day()).withColumn("reason", reason(rules))


def by_day(checked: DataFrame, shares: int = 32) -> DataFrame:
    """Few days in each task, as writing by day sorts a task's rows; a day is split into ``shares``."""
    share = F.pmod(F.xxhash64("user_id", "time"), F.lit(shares))
    return deal_out(checked, "event_date", share)


def load(raw: DataFrame, rules, accepted: DayTable, quarantine: DayTable, first_day=None, last_day=None) -> None:
    """Store the valid rows and the rejected ones, with the reason, in a table each.

    With a span of days, only their rows are read and only these days are replaced, in both
    tables, even if nothing is left of them. Without one, ``raw`` is the whole log.
    """
    if first_day is not None:
        raw = raw.where(C.time_between_days(first_day, last_day))
    checked = by_day(validate(raw, rules))
    accepted.replace(checked.where(F.col("reason").isNull()), first_day, last_day)
    quarantine.replace(checked.where(F.col("reason").isNotNull()), first_day, last_day)


def stores(spark, root: str, schema: T.StructType) -> tuple[DayTable, DayTable]:
    """The tables of valid and of rejected rows below ``root``."""
    day = T.StructField("event_date", T.DateType())
    reason = T.StructField("reason", T.StringType())
    accepted = DayTable(spark, f"{root}/accepted", T.StructType([*schema.fields, day]))
    return accepted, DayTable(spark, f"{root}/quarantine", T.StructType([*schema.fields, reason, day]))
