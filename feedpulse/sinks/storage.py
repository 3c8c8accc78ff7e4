"""Where jobs keep the tables they write, and how they cut long lineage.

Written tables (ingested logs, reports, the outbox, stream checkpoints) live
under one shared root. By default that is the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
with no such setting gets a fresh private folder, so tests can run anywhere.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedpulse-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder for tables written by jobs: ``explicit`` or one in the shared folder.

    Spark gives every application its own folder inside the configured one.
    Tables lie beside these, so the next application finds them again.
    """
    if explicit:
        return explicit
    return os.path.join(os.path.dirname(checkpoint_root(spark).rstrip("/")), "feedpulse-tables")


def source_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    place = path.rstrip("/") if ":/" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str, explicit: str | None = None) -> str:
    return os.path.join(output_root(spark, explicit), job, source_key(source))


def run_dir(base: str) -> str:
    """A folder for this run's output under ``base``, never used before.

    Chart tables and per-run results go to a fresh folder each run, so no
    earlier output is ever removed or overwritten.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(base, f"run={stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one small intermediate result feeds several branches that must
    see identical values, or where a long lineage should not be recomputed
    after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
