"""Continuous ingest of arriving log files into the day-partitioned tables.

Each arriving row is validated as in batch ingest and written once to a file
sink partitioned by ``status`` and ``event_date``. The file sink's commit log
and the stream checkpoint give exactly-once output across stops and
restarts; readers go through the sink folder so only committed files count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.sources import ingest
from feedpulse.streaming.sources import file_stream


def start_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    root: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    rules = ingest.feed_rules() if table == "feed_actions" else ingest.message_rules()
    raw = file_stream(spark, folder, table, max_files=max_files)
    checked = ingest.by_day(ingest.validate(raw, rules))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    out = checked.select(*raw.columns, "reason", status.alias("status"), "event_date")
    writer = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .partitionBy("status", "event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(root, "table"))


def stored(spark: SparkSession, root: str, schema: T.StructType, status: str = "accepted") -> DataFrame:
    """Committed rows of one status, read through the sink's commit log; none before the first file has arrived."""
    day = T.StructField("event_date", T.DateType())
    columns = T.StructType([*schema.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType()), day])
    return (
        spark.read.schema(columns).parquet(os.path.join(root, "table"))
        .where(F.col("status") == status)
        .select(*schema.fieldNames(), *(["reason"] if status == "rejected" else []), "event_date")
    )
