"""Pages as WARC records, with repeated payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.warc import SCHEMA, WarcDataSource

RECORD_PREFIX = "urn:page:"


def to_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 1000) -> DataFrame:
    """A record for each page, as the WARC data source writes them.

    Of the pages with equal payloads of ``min_bytes`` or more, the one with the
    largest ``key`` is a response and the others are revisits that refer to it.
    Smaller pages are all responses. A null page has an empty payload.
    """
    pages = pages.select(
        F.col(key).alias("page"), F.col(url).alias("target_uri"), F.coalesce(html, F.lit("")).cast("binary").alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    repeated = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = pages.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    return joined.select(
        F.concat(F.lit(RECORD_PREFIX), F.col("page").cast("string")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(F.lit(RECORD_PREFIX), F.col("original").cast("string"))).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records under ``path``; only the payloads of reads that ask for them are decoded."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = SCHEMA if columns is None else type(SCHEMA)([SCHEMA[c] for c in columns])
    return spark.read.format("warc").schema(schema).option("tasks", spark.sparkContext.defaultParallelism).load(path)
