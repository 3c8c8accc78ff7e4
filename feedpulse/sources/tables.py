"""Loaders for the source logs and the small parameter tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Loaders read with the declared schema, so column types never depend on file
inference, and pin the session time zone to UTC because every day and
15-minute bucket in this package is a UTC interval.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources import schemas


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that dates and buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    use_utc(spark)
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feed_actions")


def message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "message_actions")


def experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "experiments")


def campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "campaigns")


def alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "alert_rules")


def day_span(feed: DataFrame, first_day=None, last_day=None) -> tuple:
    """The days given, or where one is left out, the first or last day of the feed."""
    if first_day is None or last_day is None:
        first, last = feed.agg(F.to_date(F.min("time")), F.to_date(F.max("time"))).first()
        if first is None:
            first = last = dt.date(1970, 1, 1)
        first_day, last_day = first_day or first, last_day or last
    return first_day, last_day
