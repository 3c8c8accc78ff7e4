"""Running daily KPIs from the feed stream, exact and kept open for late rows.

Spark's streaming aggregates cannot count distinct users without closing the
day, so each micro-batch maintains three small tables instead:

* ``pairs``: the distinct ``(date, user_id)`` pairs seen so far, partitioned
  by date. A batch appends only pairs that are not yet stored (an anti join
  restricted to the days it touches), so replaying a batch adds nothing.
* ``counts``: the batch's views and likes per day, written as the partition of
  its batch id; replaying a batch replaces its own partition.
* ``kpis``: the rows of the touched days, recomputed from the two tables
  above and replacing those days' partitions.

Late rows simply update their day. A restart resumes from the checkpoint with
the stored totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions import core as C
from feedpulse.sinks import partitions
from feedpulse.streaming.sources import feed_stream

KPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.LongType()) for m in ["dau", "views", "likes"]],
        T.StructField("ctr", T.DoubleType()),
    ]
)


def _kpi_batch(root: str):
    pairs_path = os.path.join(root, "pairs")
    counts_path = os.path.join(root, "counts")
    kpis_path = os.path.join(root, "kpis")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("time").isNotNull()).select(
            C.day().alias("date"), "user_id", "post_id", "action"
        ).persist()
        try:
            _update(spark, rows, epoch_id)
        finally:
            rows.unpersist()

    def _update(spark, rows, epoch_id):
        counts = rows.groupBy("date").agg(C.views().alias("views"), C.likes().alias("likes")).withColumn(
            "batch", F.lit(int(epoch_id))
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
            counts_path
        )
        days = [r.date for r in counts.select("date").distinct().collect()]
        if not days:
            return
        touched = F.col("date").isin([C.date_lit(d) for d in days])
        new_pairs = rows.where(F.col("user_id").isNotNull()).select("date", "user_id").distinct()
        if partitions.exists(spark, pairs_path):
            new_pairs = new_pairs.join(spark.read.parquet(pairs_path).where(touched), ["date", "user_id"], "left_anti")
        new_pairs.write.mode("append").partitionBy("date").parquet(pairs_path)
        dau = spark.read.parquet(pairs_path).where(touched).groupBy("date").agg(F.count("*").alias("dau"))
        totals = (
            spark.read.parquet(counts_path).where(touched).groupBy("date")
            .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        )
        kpis = totals.join(dau, "date", "left").select(
            F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
            F.col("views").cast("long"), F.col("likes").cast("long"),
            C.ratio("likes", "views").alias("ctr"), "date",
        )
        partitions.write_days(kpis, kpis_path, "date")

    return handle


def start_daily_kpis(
    spark: SparkSession, folder: str, root: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    writer = (
        feed_stream(spark, folder, max_files=max_files)
        .writeStream.foreachBatch(_kpi_batch(root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every day so far; none before the first log has arrived."""
    path = os.path.join(root, "kpis")
    if not partitions.exists(spark, path):
        return spark.createDataFrame([], KPI_SCHEMA)
    return spark.read.schema(KPI_SCHEMA).parquet(path).select(*KPI_SCHEMA.fieldNames())
