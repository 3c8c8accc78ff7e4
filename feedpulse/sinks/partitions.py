"""Day-partitioned table writes that can be repeated safely.

A job writes only the partitions of the days it computed and replaces them
whole (dynamic partition overwrite), so a retried or repeated run leaves one
copy of each day. Progress markers live in a ``_progress`` folder inside the
table, which Spark skips when it reads the table.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def write_days(df: DataFrame, path: str, partition_col: str = "event_date") -> None:
    """Replace the partitions present in ``df`` and leave the others alone."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder ([] when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file, unless there is one of that name: then nothing changes and the answer is False."""
    fs, p, jvm = _fs(spark, path)
    try:
        stream = fs.create(p, False)
    except Py4JJavaError:
        if not fs.exists(p):
            raise
        return False
    stream.write(bytearray(text.encode()))
    stream.close()
    return True
