"""An index of the texts in a corpus, by digest, for exact deduplication.

The index is a table with one row for each bucket of digests. A row holds the
bucket's digests, with the largest key and the number of copies of each, and a
cuckoo filter over them. When texts arrive, the filter tells at once that most
of them are new; only its hits are compared with the bucket's digests. Texts can
be removed again, as a cuckoo filter forgets single entries. A filter that runs
full is made anew, at twice the size, from the digests beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import text as texts
from feedpulse.llm.skew import join_groups
from feedpulse.sinks.storage import materialize

INDEX_SCHEMA = "bucket long, buckets long, live long, filter binary, digests binary, keys binary, copies binary"
NO_KEY = -(1 << 63)
CELLS = 4


class CuckooFilter:
    """Sixteen-bit fingerprints of 64-bit hashes; each hash has two slots of four cells."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, CELLS)

    @classmethod
    def sized(cls, hashes: int) -> CuckooFilter:
        """An empty filter with room for that many hashes."""
        slots = 1 << max(1, int(hashes / CELLS / 0.85)).bit_length()
        return cls(np.zeros(slots * CELLS, np.uint16))

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter that holds ``hashes``, enlarged until they fit."""
        found, size = cls.sized(len(hashes)), len(hashes)
        while not found.insert(hashes):
            size = 2 * size + CELLS
            found = cls.sized(size)
        return found

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)  # 0 marks a free cell
        slots = (hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, slots, self._other(slots, prints)

    def _other(self, slots: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return slots ^ (texts.mix(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is in the filter; rarely true for one that isn't."""
        prints, one, two = self._places(hashes)
        return ((self.cells[one] == prints[:, None]) | (self.cells[two] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray, rounds: int = 200) -> bool:
        """Add the hashes all at once. False if they don't fit; the filter is then of no more use."""
        prints, slots, _ = self._places(hashes)
        random = np.random.default_rng(len(self.cells))
        for attempt in range(rounds):
            order = np.argsort(slots, kind="stable")
            prints, slots = prints[order], slots[order]
            turn = np.arange(len(slots)) - np.searchsorted(slots, slots)  # among those that want the same slot
            free = self.cells[slots] == 0
            fits = turn < free.sum(axis=1)
            cell = np.argmax(np.cumsum(free[fits], axis=1) == turn[fits, None] + 1, axis=1)
            self.cells[slots[fits], cell] = prints[fits]
            if fits.all():
                return True
            prints, slots, turn = prints[~fits], slots[~fits], turn[~fits]
            if attempt:  # the first of each full slot takes the place of an entry there, which moves on
                leads = np.concatenate([[True], slots[1:] != slots[:-1]])
                cell = random.integers(0, CELLS, leads.sum())
                moved = self.cells[slots[leads], cell]
                self.cells[slots[leads], cell] = prints[leads]
                prints[leads] = moved
            slots = self._other(slots, prints)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted."""
        prints, one, two = self._places(hashes)
        while len(prints):
            # Equal fingerprints in the same slots take turns.
            turn = np.unique(np.minimum(one, two) << 16 | prints, return_index=True)[1]
            wanted = prints[turn, None]
            slots = np.where((self.cells[one[turn]] == wanted).any(axis=1), one[turn], two[turn])
            self.cells[slots, np.argmax(self.cells[slots] == wanted, axis=1)] = 0
            prints, one, two = (np.delete(x, turn) for x in (prints, one, two))


class _Bucket:
    """One row of the index: live digests and the filter over them."""

    def __init__(self, row: dict | None):
        self.digests = np.frombuffer(row["digests"] if row else b"", "S32")
        self.keys = np.frombuffer(row["keys"] if row else b"", np.int64).copy()
        self.copies = np.frombuffer(row["copies"] if row else b"", np.int64).copy()
        self.filter = CuckooFilter(np.frombuffer(row["filter"], np.uint16).copy()) if row else CuckooFilter.sized(0)

    def _append(self, digests: np.ndarray) -> None:
        """Add new, distinct digests without keys."""
        if not self.filter.insert(_hashes(digests)):
            self.filter = CuckooFilter.of(_hashes(np.concatenate([self.digests, digests])))
        self.digests = np.concatenate([self.digests, digests])
        self.keys = np.concatenate([self.keys, np.full(len(digests), NO_KEY)])
        self.copies = np.concatenate([self.copies, np.zeros(len(digests), np.int64)])

    def _find(self, digests: np.ndarray) -> np.ndarray:
        """Where the index holds each digest, or -1."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        order = np.argsort(self.digests)
        place = order[np.minimum(np.searchsorted(self.digests, digests, sorter=order), len(order) - 1)]
        return np.where(self.digests[place] == digests, place, -1)

    def add(self, digests: np.ndarray, keys: np.ndarray, copies: np.ndarray) -> None:
        hashes = _hashes(digests)
        first = np.unique(hashes, return_index=True)[1]
        new = np.zeros(len(digests), bool)
        new[first] = ~self.filter.contains(hashes[first])
        start = len(self.digests)
        self._append(digests[new])
        self.keys[start:], self.copies[start:] = keys[new], copies[new]
        # The filter has seen all others: most are copies, which a comparison confirms.
        digests, keys, copies = digests[~new], keys[~new], copies[~new]
        place = self._find(digests)
        if (place < 0).any():
            self._append(np.unique(digests[place < 0]))
            place = self._find(digests)
        np.maximum.at(self.keys, place, keys)
        np.add.at(self.copies, place, copies)

    def remove(self, digests: np.ndarray) -> None:
        digests = np.unique(digests)
        place = self._find(digests[self.filter.contains(_hashes(digests))])
        place = place[place >= 0]
        self.filter.delete(_hashes(self.digests[place]))
        self.digests, self.keys, self.copies = (np.delete(x, place) for x in (self.digests, self.keys, self.copies))

    def row(self, bucket: int, buckets: int) -> pa.Table:
        values = [self.filter.cells, self.digests, self.keys, self.copies]
        columns = [[bucket], [buckets], [len(self.digests)], *([x.tobytes()] for x in values)]
        return pa.table(dict(zip(_names(), columns, strict=True)))


def _names() -> list[str]:
    return [column.split()[0] for column in INDEX_SCHEMA.split(", ")]


def _hashes(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view(np.uint64).reshape(-1, 4)[:, 1].copy()


def _fixed(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "S32")


def _bucket(digests: np.ndarray, buckets: int) -> np.ndarray:
    return (digests.view(np.uint64).reshape(-1, 4)[:, 0] & np.uint64(buckets - 1)).astype(np.int64)


def digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``digest`` (32 bytes, SHA-256) and ``key`` of every row; a null text counts as an empty one."""
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))
    return docs.select(digest.alias("digest"), F.col(key).cast("long").alias("key"))


def _combined(found: DataFrame, buckets: int, rows: int = 500_000) -> DataFrame:
    """``found`` by bucket, with equal digests of ``rows`` rows at a time made one."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            names, place = np.unique(_fixed(table["digest"]), return_inverse=True)
            keys = np.full(len(names), NO_KEY)
            np.maximum.at(keys, place, table["key"].fill_null(NO_KEY).to_numpy())
            columns = [_bucket(names, buckets), names.view("V32").tolist(), keys, np.bincount(place, minlength=len(names))]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "digest", "key", "copies"])

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= rows:
                yield flush(waiting)
                waiting, size = [], 0
        if size:
            yield flush(waiting)

    return found.select("digest", "key").mapInArrow(combine, "bucket long, digest binary, key long, copies long")


def _split(index: DataFrame, buckets: int) -> DataFrame:
    """The same index with more buckets, for when the present ones get too large."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                old = _Bucket(row)
                target = _bucket(old.digests, buckets)
                for bucket in np.unique(target):
                    new, own = _Bucket(None), target == bucket
                    new.add(old.digests[own], old.keys[own], old.copies[own])
                    yield from new.row(bucket, buckets).to_batches()

    return index.mapInArrow(split, INDEX_SCHEMA)


def update(found: DataFrame, index: DataFrame | None = None, remove: bool = False, bucket_digests: int = 200_000) -> DataFrame:
    """The index after adding, or removing, the digests of ``found``; see ``digests``.

    Without ``index`` it is a new one. Digests to remove are forgotten with all
    their copies; unknown ones change nothing. Buckets are split before they
    hold more than about ``bucket_digests`` digests. An index is a plain table: store
    it to go on with it later.
    """
    spark = found.sparkSession
    live, buckets = index.agg(F.sum("live"), F.max("buckets")).first() if index is not None else (None, None)
    live, buckets = live or 0, buckets or 1
    if not remove:
        wanted = 1 << max(0, -(-(live + found.count()) // bucket_digests) - 1).bit_length()
        if wanted > buckets:
            index, buckets = _split(index, wanted) if live else None, wanted

    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        rows = old.to_pylist()
        bucket = _Bucket(rows[0] if rows else None)
        if len(new):
            names = _fixed(new["digest"])
            if remove:
                bucket.remove(names)
            else:
                bucket.add(names, new["key"].to_numpy(), new["copies"].to_numpy())
        return bucket.row((rows or new.slice(0, 1).to_pylist())[0]["bucket"], buckets)

    old = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    return old.groupBy("bucket").cogroup(_combined(found, buckets).groupBy("bucket")).applyInArrow(change, INDEX_SCHEMA)


def repeated(index: DataFrame) -> DataFrame:
    """``digest, keep, copies`` of all texts that the index holds more than once."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digests, keys, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                copies = np.frombuffer(copies, np.int64)
                more = np.flatnonzero(copies > 1)
                columns = [np.frombuffer(digests, "V32")[more].tolist(), np.frombuffer(keys, np.int64)[more], copies[more]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["digest", "keep", "copies"]
                )

    return index.select("digests", "keys", "copies").mapInArrow(unpack, "digest binary, keep long, copies long")


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Which row of each text stays: ``key, keep_id, group_size, kept, digest`` for every row.

    Of equal texts the row with the largest ``key`` stays. Null texts count as
    empty ones, so all of them are copies of each other. A null key is below all
    others. Rows that share both text and key can't be told apart: all of them
    are kept or none.
    """
    found = materialize(digests(docs, text, key))
    groups = materialize(repeated(update(found)))
    keep = F.when(F.col("copies").isNull(), F.col("key")).otherwise(F.nullif("keep", F.lit(NO_KEY)))
    return join_groups(found, groups, "digest", "copies", how="left").select(
        F.col("key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("key")).alias("kept"),
        "digest",
    )
