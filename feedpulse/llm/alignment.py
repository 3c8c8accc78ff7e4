"""Which tokens of one tokenizer correspond to which of another.

Two token sequences of the same text are cut into groups at the byte offsets
where tokens of both end. Most groups hold one token of each with the same
bytes. A table from first to second ids, made once from the vocabularies,
names these, so a task counts them in a vector as long as the vocabulary. Only
pairs from the other, irregular groups are shuffled to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm import tokenizing
from feedpulse.llm.memory import short_batches
from feedpulse.sinks.storage import materialize

BLOCK_CHARACTERS = 1 << 20


def same_bytes(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """For each token of ``first`` the id of the token of ``second`` with the same bytes, or -1."""
    ids = {token: i for i, token in enumerate(second)}  # of two, the later: the others stand for lone bytes
    return np.array([ids.get(token, -1) for token in first], np.int64)


class _Aligner:
    def __init__(self, ranks: bytes, model: bytes):
        self.first, self.second = tokenizing.byte_pair(ranks), tokenizing.pieces(model)
        self.same = same_bytes(self.first.tokens, self.second.tokens)
        self.lengths = [np.array([len(t) for t in x.tokens], np.int64) for x in (self.first, self.second)]
        # How each id is written within and at the end of its side of a group.
        self.names = [
            np.array([f"{i}{mark}" for mark in marks for i in range(len(x.tokens))], object)
            for x, marks in ((self.first, ",|"), (self.second, ",;"))
        ]
        self.kinds = [np.min_scalar_type(len(x.tokens)) for x in (self.first, self.second)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, none if they don't spell a space and the text."""
        if text:
            spelled = b" " + text.encode()
            found = self.first.encode(" " + text), self.second.encode(text)
            if self.first.decode(found[0]) == self.second.decode(found[1]) == spelled:
                return found
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """One row for each text; see ``align``."""
        found = [self.tokens(text) for text in texts]
        counts = [np.array([len(pair[side]) for pair in found], np.int64) for side in (0, 1)]
        a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[side] for pair in found)]).astype(np.int64) for side in (0, 1))
        # Both sides of every text have the same bytes, so all texts together are like one.
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        place = np.searchsorted(end_b, end_a)
        last_a = end_b[place] == end_a
        last_b = np.zeros(len(b), bool)
        last_b[place[last_a]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        size_a, size_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)

        # Between two neighbouring ends, of either side, lies the overlap of one pair.
        ends = np.sort(np.concatenate([end_a, end_b[~last_b]]), kind="stable")
        of_a, of_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        left, right = a[of_a], b[of_b]
        plain = (size_a[group_a[of_a]] == 1) & (size_b[group_a[of_a]] == 1) & (self.same[left] == right)

        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = self.names[0][a + last_a * len(self.first.tokens)]
        written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = self.names[1][b + last_b * len(self.second.tokens)]

        until = np.concatenate([[0], np.cumsum(counts[0])])
        cut = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        links = np.searchsorted(of_a, until)
        irregular = np.concatenate([[0], np.cumsum(~plain)])
        regular = np.concatenate([[0], np.cumsum(plain)])
        same = left[plain].astype(self.kinds[0])
        pairs = [x[~plain].astype(kind) for x, kind in zip((left, right), self.kinds, strict=True)]

        def packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
            return pa.array([values[s:e].tobytes() for s, e in zip(at[:-1], at[1:], strict=True)], pa.binary())

        return {
            "n_a": pa.array(counts[0]),
            "n_b": pa.array(counts[1]),
            "n_groups": pa.array(np.diff(np.concatenate([[0], np.cumsum(last_a)])[until])),
            "n_links": pa.array(np.diff(links)),
            "groups": pa.array(["".join(written[s:e].tolist())[:-1] for s, e in zip(cut[:-1], cut[1:], strict=True)], pa.string()),
            "same": packed(same, regular[links]),
            "left": packed(pairs[0], irregular[links]),
            "right": packed(pairs[1], irregular[links]),
        }


_ALIGNERS: dict[int, _Aligner] = {}


def _aligner(shared) -> _Aligner:
    """The aligner of a broadcast pair of vocabularies, built once in every worker process."""
    if shared.value["id"] not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[shared.value["id"]] = _Aligner(shared.value["ranks"], shared.value["model"])
    return _ALIGNERS[shared.value["id"]]


def _vocabularies(docs: DataFrame, ranks: bytes, model: bytes):
    return docs.sparkSession.sparkContext.broadcast({"id": hash((ranks, model)), "ranks": ranks, "model": model})


def align(docs: DataFrame, ranks: bytes, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token groups of every text by byte-level BPE (``ranks``) and by sentencepiece (``model``).

    The first gets a space and the text, as the second adds that space itself.
    Returns one row for each input row: ``key``, tokens of both (``n_a``,
    ``n_b``), ``n_groups``, ``n_links`` (overlapping pairs) and ``groups``, the
    ids written as ``1,2|7;3|8``. ``same``, ``left`` and ``right`` hold the links
    in packed form for ``count_links``. Null and empty texts, and those that a
    tokenizer can't spell exactly, have no tokens. Special tokens are never
    recognised in a text. Repeated rows are aligned and counted as often as they occur.
    """
    short_batches(docs)
    shared = _vocabularies(docs, ranks, model)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "same", "left", "right"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared)
        for batch in batches:
            texts, size, first = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARACTERS or i == len(batch) - 1:
                    found = aligner.align(texts)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *(found[c] for c in columns)], [key, *columns])
                    texts, size, first = [], 0, i + 1

    kind = docs.schema[key].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    return docs.select(key, text).mapInArrow(task, f"`{key}` {kind}, {counts}, groups string, same binary, left binary, right binary")


def count_links(aligned: DataFrame, ranks: bytes, model: bytes, broadcast_pairs: int = 500_000) -> DataFrame:
    """Add how common the links of each row are among all rows: ``n_best`` and ``count_sum``.

    A pair of ids counts once for each link that holds it. ``n_best`` is the
    number of a row's links whose pair is the most common one of its second id,
    ties included, and ``count_sum`` adds up the counts over the links. The packed
    columns are dropped. Pairs with more than 1/``broadcast_pairs`` of all
    irregular links, of which there are fewer than ``broadcast_pairs``, are looked
    up in the task. The links of rarer pairs are joined.
    """
    spark = aligned.sparkSession
    shared = _vocabularies(aligned, ranks, model)
    aligner = _aligner(shared)
    same, width = aligner.same, len(aligner.second.tokens)
    packed = ["same", "left", "right"]
    others = [c for c in aligned.columns if c not in packed]
    aligned = materialize(aligned.select(*packed, F.monotonically_increasing_id().alias("__row"), *others))

    def links_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each row the first ids of its regular links, and the pairs of the irregular ones as numbers."""
        kinds = _aligner(shared).kinds
        for own, left, right in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            yield np.frombuffer(own, kinds[0]), np.frombuffer(left, kinds[0]).astype(np.int64) * width + np.frombuffer(right, kinds[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(pairs: np.ndarray, links: np.ndarray, regular: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links), pa.array(np.full(len(pairs), regular))], ["pair", "links", "regular"])

        regular, irregular, size = np.zeros(len(same), np.int64), [], 0
        for batch in batches:
            found = list(links_of(batch))
            regular += np.bincount(np.concatenate([own for own, _ in found]), minlength=len(same))
            irregular += [pairs for _, pairs in found]
            size += sum(len(pairs) for _, pairs in found)
            if size > 4_000_000:
                yield rows(*np.unique(np.concatenate(irregular), return_counts=True), False)
                irregular, size = [], 0
        if irregular:
            yield rows(*np.unique(np.concatenate(irregular), return_counts=True), False)
        yield rows(np.flatnonzero(regular), regular[regular > 0], True)

    counted = materialize(aligned.select(*packed).mapInArrow(count, "pair long, links long, regular boolean"))
    counts = counted.groupBy("regular", "pair").agg(F.sum("links").alias("links"))
    regular = np.zeros(len(same), np.int64)
    table = counts.where("regular").toArrow()  # at most one row for each first id
    regular[table["pair"].to_numpy()] = table["links"].to_numpy()

    # Irregular groups can also hold pairs of the same bytes; their links count with the regular ones.
    ids = np.flatnonzero(regular)
    more = spark.createDataFrame(pa.table({"pair": ids * width + same[ids], "more": regular[ids]}))
    irregular = counts.where("not regular").join(F.broadcast(more), "pair", "left")
    irregular = materialize(irregular.select("pair", (F.col("links") + F.coalesce("more", F.lit(0))).alias("links"), "more"))
    table = irregular.where("more is not null").toArrow()
    regular[table["pair"].to_numpy() // width] = table["links"].to_numpy()

    best = np.zeros(width, np.int64)
    np.maximum.at(best, same[ids], regular[ids])
    second = (F.col("pair") % width).alias("second")
    table = irregular.groupBy(second).agg(F.max("links").alias("links")).toArrow()  # at most one row for each second id
    np.maximum.at(best, table["second"].to_numpy(), table["links"].to_numpy())

    rare = irregular.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0] // broadcast_pairs
    table = irregular.where(F.col("links") > rare).select("pair", "links").orderBy("pair").toArrow()
    tables = spark.sparkContext.broadcast((regular, best, table["pair"].to_numpy(), table["links"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular, best, pairs, links = tables.value
        is_best = (same >= 0) & (regular == best[same])
        for batch in batches:
            n_best, count_sum, unknown = [], [], []
            for own, asked in links_of(batch):
                place = np.searchsorted(pairs, asked)
                place[place == len(pairs)] = 0
                there = pairs[place] == asked if len(pairs) else np.zeros(len(asked), bool)
                found = links[place[there]]
                n_best.append(int(is_best[own].sum() + (found == best[asked[there] % width]).sum()))
                count_sum.append(int(regular[own].sum() + found.sum()))
                unknown.append(asked[~there])
            ends = np.cumsum([0] + [len(x) for x in unknown]).astype(np.int32)
            unknown = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(unknown)))
            columns = [*batch.columns[len(packed) :], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), unknown]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[len(packed) :], "n_best", "count_sum", "__pairs"])

    schema = aligned.drop(*packed).schema.add("n_best", "long").add("count_sum", "long")
    schema = schema.add("__pairs", T.ArrayType(T.LongType()))
    scored = materialize(aligned.mapInArrow(score, schema))
    tops = spark.createDataFrame(pa.table({"second": np.arange(width), "best": best}))
    left = irregular.where(F.col("links") <= rare).withColumn("second", second).join(F.broadcast(tops), "second")
    asked = scored.select("__row", F.explode("__pairs").alias("pair")).groupBy("__row", "pair").agg(F.count("*").alias("times"))
    more = asked.join(left, "pair").groupBy("__row").agg(
        F.sum(F.when(F.col("links") == F.col("best"), F.col("times")).otherwise(0)).alias("__best"),
        F.sum(F.col("times") * F.col("links")).alias("__sum"),
    )
    return scored.join(more, "__row", "left").select(
        *others,
        (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"),
    )
