"""Jobs over the corpus tables: each applies one operator to a whole table.

A tables folder holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` as Parquet datasets. Every job is a function ``job(spark, tables_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import alignment, archive, decontaminate, exact_dedup, infill, jaccard_join, language, line_dedup, neighbours, packing, quality, toxicity, url_filter
from feedpulse.sinks.storage import job_dir, materialize, run_dir
from feedpulse.sources.tables import load


def _held_out(parts: int, part: int):
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score, accepted``.

    A quarter of the documents is held out from training. ``und`` marks texts
    that are null or have no letter.
    """
    docs = load(spark, tables_dir, "documents").withColumn("held_out", _held_out(4, 2))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs, model, output="found").select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability that a reader would call the text good, and
    ``predicted`` is 1 from 0.3 on. A fifth of the documents is held out from
    training.
    """
    docs = load(spark, tables_dir, "documents")
    docs = materialize(docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality.text_statistics("text").alias("statistics")))
    labels = load(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = quality.fit(docs.where(~F.col("held_out")).join(labels, "doc_id"), "statistics", "quality", "doc_id")
    return quality.score(docs, model, "statistics").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are toxic: ``doc_id, junk, toxic``, the latter two as probabilities.

    The chain first tells junk from prose, then toxic texts from others.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (
        load(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg((1 - F.max("quality")).alias("junk"), F.max("toxic").alias("toxic"))
    )
    model = toxicity.fit(docs.join(labels, "doc_id"), ["junk", "toxic"])
    if model is None:
        return docs.limit(0).select("doc_id", F.lit(0.0).alias("junk"), F.lit(0.0).alias("toxic"))
    found = toxicity.predict(docs, model, output="found")
    return found.where("found.is_toxic").select("doc_id", "found.junk", "found.toxic")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens, one row per piece.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the
    environment variable ``TOKENIZER_DIR``. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    return with_checksums(packing.pack(load(spark, tables_dir, "documents"), byte_bpe_ranks(tokenizer_dir), special=BYTE_BPE_SPECIAL))


# Texts that the byte-level vocabulary holds as one token.
BYTE_BPE_SPECIAL = (("<|endoftext|>", 50256),)


def byte_bpe_ranks(tokenizer_dir: str | None = None) -> bytes:
    return _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated lines are gone: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    found = line_dedup.drop_repeated_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("lines.text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", kept.alias("kept_sha256"))


def page_archive(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write all pages as WARC archives and read them back, one row per page.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Archives
    go to a new folder under ``output`` or the shared tables folder. Length and
    digest of a response come from the payload read back, those of a revisit
    from its headers.
    """
    path = run_dir(job_dir(spark, "page_archive", tables_dir, output))
    archive.write(archive.to_records(load(spark, tables_dir, "pages")), path)
    records = archive.read(spark, path).where(F.col("record_type").isin("response", "revisit"))

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, relax: float = 1.0) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: ``query_id, rank, vec_id, score``."""
    return neighbours.nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, relax=relax)


URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: ``page_id, host, path, rule, verdict``."""
    return url_filter.judge(load(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, position, matched, words``."""
    return decontaminate.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.8 or more: ``doc_id, n_shingles, component_id``."""
    return jaccard_join.link_near_duplicates(load(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each text stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact_dedup.find_copies(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, and proof that nothing was lost.

    ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``:
    the last is the digest of the text put together again from the output.
    """
    docs = infill.fill_in_middle(load(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = infill.restore(F.col("infill.text"), F.col("infill.form"))
    return docs.select(
        "doc_id",
        F.col("infill.n_lines").alias("n"),
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2(F.col("infill.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` and
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    vocabularies = byte_bpe_ranks(tokenizer_dir), _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    aligned = alignment.align(load(spark, tables_dir, "documents"), *vocabularies)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *vocabularies)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
