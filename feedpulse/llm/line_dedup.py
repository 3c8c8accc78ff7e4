"""Removal of lines that repeat across documents.

A pair of Bloom filters finds the lines worth a closer look: the first holds the
hashes seen once, the second those seen again. Both have a fixed size. Only
lines in the second one are shuffled, as text, to count their documents exactly
and to choose the one that keeps them. A full filter lets more lines through to
that count, but never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.memory import release, released, short_batches
from feedpulse.llm.skew import join_groups
from feedpulse.sinks.storage import materialize

_BLANKS = b" \t\n\x0b\x0c\r"
_PROBES = ((0, 0x9E3779B97F4A7C15), (7, 0xC2B2AE3D27D4EB4F), (19, 0x165667B19E3779F9))


def line_keys(text: bytes, min_length: int) -> list[bytes | None]:
    """The key of each line: blanks stripped, ASCII lower-cased; ``None`` if it is too short."""
    keys = [line.strip(_BLANKS).lower() for line in text.split(b"\n")]
    return [
        k if len(k) >= min_length and (len(k) >= 4 * min_length or len(k.decode()) >= min_length) else None
        for k in keys
    ]


def _positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Three places in a segment of ``bits`` bits for each hash."""
    return [(((hashes ^ (hashes >> np.uint64(r + 1))) * np.uint64(m)) >> np.uint64(24)) % np.uint64(bits) for r, m in _PROBES]


def _hashes(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)


def _segments(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _seen_again(docs: DataFrame, text: str, min_length: int, segments: int, segment_bits: int) -> dict[int, bytes]:
    """Segments of the filter of hashes seen in two documents or more, as compressed bits."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(found: list[np.ndarray]) -> pa.RecordBatch:
            hashes, count = np.unique(np.concatenate(found), return_counts=True)
            hashes = np.concatenate([hashes, hashes[count > 1]])  # twice at most, however common
            segment = _segments(hashes, segments)
            order = np.argsort(segment, kind="stable")
            parts = np.split(hashes[order], np.searchsorted(segment[order], np.arange(1, segments)))
            return pa.RecordBatch.from_arrays(
                [pa.array(range(segments), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["segment", "hashes"],
            )

        found, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                found.append(_hashes({k for k in line_keys(value.as_py() or b"", min_length) if k is not None}))
                size += len(found[-1])
                if size > 1_000_000:
                    yield flush(found)
                    found, size = [np.zeros(0, np.uint64)], 0
        yield flush(found)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen = once.setdefault(segment, np.zeros(segment_bits, bool))
                twice = again.setdefault(segment, np.zeros(segment_bits, bool))
                hashes = np.frombuffer(packed, np.uint64)
                # The part repeats within itself only what one task saw more than once.
                values, first = np.unique(hashes, return_index=True)
                repeats = np.delete(hashes, first)
                for part in (values, repeats):
                    places = _positions(part, segment_bits)
                    known = seen[places[0]] & seen[places[1]] & seen[places[2]]
                    for p in places:
                        twice[p[known]] = True
                        seen[p] = True
        for segment, bits in again.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([zlib.compress(np.packbits(bits), 1)], pa.binary())],
                ["segment", "bits"],
            )

    parts = docs.select(text).mapInArrow(released(collect), "segment int, hashes binary")
    rows = parts.repartition(segments, "segment").mapInArrow(released(build), "segment int, bits binary").collect()
    return {r["segment"]: r["bits"] for r in rows}


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    min_length: int = 20,
    min_documents: int = 3,
    filter_bits: int = 1 << 28,
    output: str = "lines",
) -> DataFrame:
    """Drop each line found in ``min_documents`` or more documents, but for the largest ``key`` holding it.

    Lines are compared without blanks at their ends and without regard to the
    case of ASCII letters; keys shorter than ``min_length`` characters always
    stay. Adds ``output`` with ``text`` (the kept lines), ``n_lines`` and
    ``n_dropped``; an existing column of that name is replaced. A null text
    stays null and counts as one empty line. Rows that repeat a ``key`` are one
    document with several texts. Rows with a null ``key`` stay as they are. The filter takes ``filter_bits / 8`` bytes on every worker.
    """
    short_batches(docs)
    spark = docs.sparkSession
    segments = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))  # as many tasks build the filter
    segment_bits = filter_bits // segments
    again = _seen_again(docs.where(F.col(key).isNotNull()), text, min_length, segments, segment_bits)
    shared = spark.sparkContext.broadcast(again)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {s: np.frombuffer(zlib.decompress(b), np.uint8) for s, b in shared.value.items()}
        for batch in batches:
            rows, lines = [], []
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                keys = list({k for k in line_keys(value.as_py() or b"", min_length) if k is not None})
                rows += [i] * len(keys)
                lines += keys
            hashes = _hashes(lines)
            segment = _segments(hashes, segments)
            kept = np.zeros(len(lines), bool)
            for s in np.unique(segment):
                own = np.flatnonzero(segment == s)
                places = _positions(hashes[own], segment_bits)
                hit = [bits[s][p >> np.uint64(3)] >> (np.uint64(7) - (p & np.uint64(7))).astype(np.uint8) & 1 for p in places]
                kept[own] = (hit[0] & hit[1] & hit[2]).astype(bool)
            kept = np.flatnonzero(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.array(rows, np.int64)[kept])), pa.array([lines[i].decode() for i in kept], pa.string())],
                ["document", "line"],
            )

    kind = docs.schema[key].dataType.simpleString()
    found = materialize(
        docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(released(suspects), f"document {kind}, line string")
    )
    repeated = materialize(
        found.groupBy("line")
        .agg(F.count_distinct("document").alias("documents"), F.max("document").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    drops = (
        join_groups(found, repeated, "line", "documents")
        .where(F.col("document") != F.col("keeper"))
        .groupBy("document")
        .agg(F.collect_set("line").alias("__line_drop"))
    )

    @F.arrow_udf("text string, n_dropped long")
    def clean(column: pa.Array, drop: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for value, lines in zip(column, drop, strict=True):
            if not value.is_valid:
                kept.append(None)
                dropped.append(0)
                continue
            gone = {x.encode() for x in lines.as_py()}
            text = value.as_py()
            keys = line_keys(text.encode(), min_length)
            left = [line for line, k in zip(text.split("\n"), keys, strict=True) if k not in gone]
            kept.append("\n".join(left))
            dropped.append(len(keys) - len(left))
        release()
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"])

    joined = docs.join(drops.withColumnRenamed("document", "__line_document"), F.col(key) == F.col("__line_document"), "left")
    joined = joined.withColumn("__line_clean", clean(F.when(F.col("__line_drop").isNotNull(), F.col(text)), "__line_drop"))
    lines = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) + 1
    return joined.withColumn(
        output,
        F.struct(
            F.coalesce("__line_clean.text", text).alias("text"),
            F.coalesce(lines, F.lit(1)).cast("long").alias("n_lines"),
            F.col("__line_clean.n_dropped").alias("n_dropped"),
        ),
    ).drop("__line_document", "__line_drop", "__line_clean")
