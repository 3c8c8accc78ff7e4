"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal_out(df: DataFrame, *keys, times: int = 1) -> DataFrame:
    """Rows with equal ``keys`` in one task, in ``times`` as many tasks as the session shuffles with.

    Left to itself, Spark reads and merges partitions by their compressed size. Logs compress so well
    that a task then sorts or groups many millions of rows, and needs gigabytes for it. A number of
    partitions that is given stays as it is.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
