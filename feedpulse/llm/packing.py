"""Packing of tokenised documents into training sequences of a fixed length.

A document longer than a window fills whole windows first; what remains is one
piece shorter than a window. For these pieces, combinations of two or three
lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the
histogram of lengths. The repeats are rounded, and the pieces left over are laid
end to end, longest first, and cut at the window's edge.

Every task packs its own documents, a bounded number of tokens at a time, so no
text is shuffled and no task holds more than one such bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedpulse.llm import tokenizing
from feedpulse.llm.memory import released, short_batches


@lru_cache(maxsize=4)
def _combinations(window: int, lengths: bytes) -> np.ndarray:
    """Rows of three lengths (0: none) among ``lengths`` that add up to the window."""
    present = np.frombuffer(lengths, bool)
    usable = np.flatnonzero(present)
    a, b = np.meshgrid(usable, np.concatenate([[0], usable]), indexing="ij")
    c = window - a - b
    fits = (a >= b) & (c > 0) & (c < window) & (c <= np.where(b > 0, b, a))
    fits[fits] = present[c[fits]]
    return np.column_stack([a[fits], b[fits], c[fits]])


def solve_repeats(histogram: np.ndarray, combinations: np.ndarray, steps: int = 100) -> np.ndarray:
    """How often to repeat each combination: non-negative least squares against the histogram.

    Accelerated projected gradient steps; slot 0 of the histogram stands for
    "no piece" and carries no weight.
    """
    size = len(histogram)
    target = histogram.astype(np.float64)
    target[0] = 0
    use = np.bincount(combinations.ravel(), minlength=size).astype(np.float64)
    use[0] = 0
    step = 1 / max(1.0, 3 * use.max())
    x = ahead = np.zeros(len(combinations))
    for k in range(steps):
        made = sum(np.bincount(part, weights=ahead, minlength=size) for part in combinations.T)
        missing = target - made
        missing[0] = 0
        new = np.maximum(0, ahead + step * missing[combinations].sum(axis=1))
        ahead, x = new + k / (k + 3) * (new - x), new
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Place pieces shorter than a window: rows of ``piece, start, length, sequence, offset``.

    Each piece lies whole in one sequence, but for those cut in the last step.
    """
    histogram = np.bincount(lengths, minlength=window)
    order = np.argsort(lengths, kind="stable")
    queue = np.concatenate([[0], np.cumsum(histogram)])[:-1]  # the next unplaced piece of each length
    left = histogram.copy()
    left[0] = 0
    rows, sequence = [], 0
    combinations = _combinations(window, (left > 0).tobytes())
    if len(combinations):
        repeats = solve_repeats(histogram, combinations)
        likely = np.argsort(-repeats, kind="stable")
        for (a, b, c), times in zip(combinations[likely].tolist(), np.ceil(repeats[likely]).astype(int).tolist(), strict=True):
            parts = [p for p in (a, b, c) if p]
            times = min([max(times, 1), *(left[p] // parts.count(p) for p in parts)])
            for _ in range(times):
                offset = 0
                for p in parts:
                    rows.append((order[queue[p]], 0, p, sequence, offset))
                    queue[p] += 1
                    offset += p
                sequence += 1
            for p in parts:
                left[p] -= times
    offset = 0
    for p in np.flatnonzero(left)[::-1].tolist():
        for piece in order[queue[p] : queue[p] + left[p]]:
            start = 0
            while start < p:
                length = min(p - start, window - offset)
                rows.append((piece, start, length, sequence, offset))
                start += length
                offset += length
                if offset == window:
                    sequence, offset = sequence + 1, 0
    return np.array(rows, np.int64).reshape(-1, 5)


def _pack_bundle(ids: list[np.ndarray], window: int) -> np.ndarray:
    """Rows of ``document, start, length, sequence, offset`` for whole documents."""
    sizes = np.array([len(x) for x in ids])
    full = sizes // window
    document = np.repeat(np.arange(len(ids)), full)
    within = np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.column_stack([document, within * window, np.full_like(document, window), np.arange(len(document)), 0 * document])
    rest = np.flatnonzero(sizes % window)
    placed = pack_lengths(sizes[rest] % window, window)
    placed[:, 0] = rest[placed[:, 0]]
    placed[:, 1] += full[placed[:, 0]] * window
    placed[:, 3] += len(document)
    return np.concatenate([whole, placed])


def pack(
    docs: DataFrame,
    ranks: bytes,
    text: str = "text",
    key: str = "doc_id",
    window: int = 1024,
    end_id: int = 0,
    special: tuple[tuple[str, int], ...] = (),
    bundle_tokens: int = 4_000_000,
    bundle_documents: int = 100_000,
) -> DataFrame:
    """Pack every text, tokenised and followed by ``end_id``, into sequences of ``window`` ids.

    ``ranks`` is the content of a byte-level BPE rank file; ``special`` lists texts
    that are one token, with their ids. Returns one row per piece: ``key``, ``start`` and ``length`` within the document, ``ids`` (packed
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Only the last sequence of a bundle can be shorter than the
    window. A null text counts as an empty one, whose only id is ``end_id``.
    Repeated rows are packed as often as they occur.
    """
    short_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema(
        [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
        + [("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def packed(keys: list[pa.Array], ids: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch]:
        rows = _pack_bundle(ids, window)
        keys = pa.concat_arrays(keys)
        for part in np.array_split(rows, max(1, len(rows) // 4000)):
            document, start, length, sequence, offset = part.T
            values = [ids[d][s : s + n].tobytes() for d, s, n in zip(document, start, length, strict=True)]
            sizes = np.array([len(ids[d]) for d in document], np.int64)
            columns = [start, length, pa.array(values, pa.binary()), sizes, sequence + first, offset]
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(document)), *(pa.array(c) for c in columns)], [key, *schema.names]
            )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizing.byte_pair(shared.value, special)
        end = np.array([end_id], np.uint32)
        first = TaskContext.get().partitionId() << 36  # sequences are numbered within their task
        keys, ids, tokens = [], [], 0
        for batch in batches:
            done = 0
            for i, value in enumerate(batch.column(1)):
                found = tokenizer.encode(value.as_py() or "")
                ids.append(np.concatenate([found.astype(np.uint32), end]))
                tokens += len(ids[-1])
                if tokens >= bundle_tokens or len(ids) >= bundle_documents:
                    keys.append(batch.column(0).slice(done, i + 1 - done))
                    yield from packed(keys, ids, first)
                    first += tokens  # more than the sequences used
                    keys, ids, tokens, done = [], [], 0, i + 1
            keys.append(batch.column(0).slice(done))
        if ids:
            yield from packed(keys, ids, first)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        released(task),
        f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
