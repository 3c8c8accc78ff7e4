"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last returns the packed pieces.
``run`` stores what a stage returns as Parquet before the next one reads it, in
a new folder below the shared tables folder, so a lost executor never sets the
work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import decontaminate, jaccard_join, jobs, language, line_dedup, packing
from feedpulse.sinks.storage import job_dir, run_dir
from feedpulse.sources.tables import load


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``__key``: ``doc_id``, or a number of its own, above all ids, for a document without one."""
    return docs.withColumn("__key", F.coalesce("doc_id", F.monotonically_increasing_id() + F.lit(1 << 62)))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told.

    If no document has a language label, there is nothing to tell languages by,
    and all documents with a letter stay.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model, output="__language")
    return found.where("__language.accepted").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat across documents, and documents of which nothing else was left."""
    found = line_dedup.drop_repeated_lines(docs, output="__lines")
    text = F.col("__lines.text")
    found = found.where((F.col("__lines.n_dropped") == 0) | text.rlike(r"\S"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    keyed = _with_keys(docs)
    copies = jaccard_join.link_near_duplicates(keyed, key="__key").where("__key != component_id")
    return keyed.join(copies.select("__key"), "__key", "left_anti").select(*docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a part of one."""
    keyed = _with_keys(docs)
    leaks = decontaminate.find_leaks(keyed, load(spark, sf_dir, "benchmark"), key="__key")
    return keyed.join(leaks.select("__key").distinct(), "__key", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return jobs.with_checksums(packing.pack(docs, jobs.byte_bpe_ranks(), special=jobs.BYTE_BPE_SPECIAL))


STAGES = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", unseen_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = run_dir(job_dir(spark, "corpus_pipeline", sf_dir))
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
