"""Toxicity by a classifier chain over the words of a text.

Each category has a logistic model over how densely hashed words and word
beginnings stand in a text, so a word that a long text holds once by chance
counts little. Categories are predicted in order, and each model also sees the
probabilities of the categories before it. In training these come from models
that had not seen the row (out-of-fold), so later models learn how far they can
be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm import text as texts

BUCKETS = 1 << 20
STEM_BYTES = (4, 6, 8)
# A word found once in so many words, or more often, counts in full.
DENSE = 50


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words without the punctuation at their end and of their beginnings, each one's row, and words a row."""
    starts, ends, first = texts.words(data, offsets)
    for _ in range(2):
        last = data[np.maximum(ends - 1, 0)] if len(ends) else np.zeros(0, np.uint8)
        ends = ends - (np.isin(last, np.frombuffer(b".,;:!?\"'&#$%*)", np.uint8)) & (ends - starts > 1))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found = [texts.word_hashes(data, starts, ends)]
    for size in STEM_BYTES:
        found.append(texts.word_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(size))
    return np.concatenate(found).astype(np.int64) & (BUCKETS - 1), np.tile(rows, len(found)), np.diff(first)


def _density(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """From 0 for a word that is missing to 1 for a dense one."""
    return np.sqrt(np.minimum(1, DENSE * count / np.maximum(words, 1)))


@F.arrow_udf(T.BinaryType())
def word_buckets(column: pa.Array) -> pa.Array:
    """The distinct buckets of each text as 32-bit integers: 12 bits of density, then the bucket."""
    out = []
    for _, _, data, offsets in texts.blocks(column):
        buckets, rows, words = _buckets(data, offsets)
        found, count = np.unique(rows * BUCKETS + buckets, return_counts=True)
        level = np.ceil(4095 * _density(count, words[found // BUCKETS])).astype(np.int64)
        cuts = np.searchsorted(found, np.arange(1, len(offsets) - 1) * BUCKETS)
        out += [x.tobytes() for x in np.split((level * BUCKETS + found % BUCKETS).astype(np.uint32), cuts)]
    return pa.array(out, pa.binary())


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps a bucket to its feature (0: none); ``weights`` has a row per category."""

    categories: tuple[str, ...]
    slots: np.ndarray
    weights: list[np.ndarray]
    thresholds: tuple[float, ...]

    def probabilities(self, density: np.ndarray) -> np.ndarray:
        out = np.zeros((len(density), 0))
        for w in self.weights:
            out = np.column_stack([out, _sigmoid(np.column_stack([density, out]) @ w[:-1] + w[-1])])
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 200) -> np.ndarray:
    """L2-penalised logistic regression by accelerated gradient steps; the last weight is the intercept."""
    design = np.column_stack([x, np.ones(len(x), x.dtype)])
    v = np.ones(design.shape[1], design.dtype)
    for _ in range(15):  # the largest curvature bounds the step
        v = design.T @ (design @ v)
        v /= np.linalg.norm(v)
    step = 1 / (np.linalg.norm(design @ v) ** 2 / 4 + penalty)
    w = ahead = np.zeros(design.shape[1], design.dtype)
    y = y.astype(design.dtype)
    step = design.dtype.type(step)
    ridge = np.full(len(w), penalty, design.dtype)
    ridge[-1] = 0
    for k in range(steps):
        new = ahead - step * (design.T @ (_sigmoid(design @ ahead) - y) + ridge * ahead)
        ahead, w = new + design.dtype.type(k / (k + 3)) * (new - w), new
    return w


def _entries(found: list[np.ndarray], size: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, bucket and density of all that :func:`word_buckets` packed, ``size`` texts at a time to save memory."""
    for first in range(0, len(found), size):
        part = found[first : first + size]
        packed = np.concatenate(part)
        row = np.repeat(np.arange(first, first + len(part)), [len(b) for b in part])
        yield row, (packed % BUCKETS).astype(np.int64), (packed // BUCKETS) / 4095


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which calling a row positive gives the best F1, halfway to the next lower one."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(p) + 1) + y.sum())))
    below = p[order[best + 1]] if best + 1 < len(p) else 0.0
    return float((p[order[best]] + below) / 2)


def fit(
    labelled: DataFrame,
    categories: list[str],
    text: str = "text",
    key: str = "doc_id",
    sample_rows: int = 12_000,
    features: int = 768,
    folds: int = 4,
) -> ToxicityModel | None:
    """Learn 0/1 ``categories`` in the order given; ``None`` if no row has them all.

    At most ``sample_rows`` rows are read, those first in the order of a hash of
    ``key``, one for each key; their texts are read whole. The ``features`` buckets whose density
    differs most between a category's rows and the others become features.
    """
    known = F.lit(True)
    for c in categories:
        known &= F.col(c).isin(0, 1)
    usable = labelled.where(known & F.col(text).isNotNull())
    order = [F.xxhash64(F.lit("toxicity sample"), key), F.col(key)]
    # The sample is chosen by keys alone, so only its own texts are ever moved.
    chosen = usable.select(key).distinct().orderBy(*order).limit(sample_rows)
    rows = (
        usable.join(F.broadcast(chosen), key, "left_semi")
        .select(key, word_buckets(text).alias("buckets"), *categories)
        .dropDuplicates([key])
        .orderBy(*order)
        .toArrow()
    )
    if not len(rows):
        return None
    labels = np.column_stack([np.array(rows[c].to_pylist(), np.float64) for c in categories])
    found = [np.frombuffer(b, np.uint32) for b in rows["buckets"].to_pylist()]
    texts_with, total, squares = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS), np.zeros(BUCKETS)
    positive = np.zeros((len(categories), BUCKETS))
    for row, bucket, density in _entries(found):
        texts_with += np.bincount(bucket, minlength=BUCKETS)
        total += np.bincount(bucket, weights=density, minlength=BUCKETS)
        squares += np.bincount(bucket, weights=density**2, minlength=BUCKETS)
        for k, y in enumerate(labels.T):
            positive[k] += np.bincount(bucket, weights=y[row] * density, minlength=BUCKETS)
    variance = np.maximum(squares / len(found) - (total / len(found)) ** 2, 0)
    strength = np.zeros(BUCKETS)
    for y, own in zip(labels.T, positive, strict=True):
        n1, n0 = max(1.0, y.sum()), max(1.0, (1 - y).sum())
        noise = np.sqrt(variance * (1 / n1 + 1 / n0)) + 1e-9
        strength = np.maximum(strength, np.where(texts_with > 2, np.abs(own / n1 - (total - own) / n0) / noise, 0))
    chosen = np.argsort(-strength, kind="stable")[:features]
    slots = np.zeros(BUCKETS, np.int16)
    slots[chosen] = np.arange(1, len(chosen) + 1)
    x = np.zeros((len(found), len(chosen)), np.float32)
    for row, bucket, density in _entries(found):
        seen = slots[bucket] > 0
        x[row[seen], slots[bucket[seen]] - 1] = density[seen]
    fold = np.arange(len(x)) % folds
    weights, thresholds, earlier = [], [], np.zeros((len(x), 0), np.float32)
    for y in labels.T:
        design = np.column_stack([x, earlier])
        outside = np.zeros(len(x))
        for k in range(folds):
            w = _logistic(design[fold != k], y[fold != k])
            outside[fold == k] = _sigmoid(design[fold == k] @ w[:-1] + w[-1])
        weights.append(_logistic(design, y))
        thresholds.append(_best_threshold(outside, y) if y.any() else 1.1)
        earlier = np.column_stack([earlier, outside.astype(np.float32)])
    return ToxicityModel(tuple(categories), slots, weights, tuple(thresholds))


def predict(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``: per category its probability and, as ``is_<category>``, the decision.

    Null and empty texts have no words and get the probabilities of such texts.
    An existing column named ``output`` is replaced.
    """
    kinds = ", ".join([f"{c} double" for c in model.categories] + [f"is_{c} boolean" for c in model.categories])

    @F.arrow_udf(kinds)
    def judge(column: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(model.categories)))]
        for _, _, data, offsets in texts.blocks(column):
            buckets, rows, words = _buckets(data, offsets)
            slot = model.slots[buckets].astype(np.int64)
            width = int(model.slots.max()) + 1  # the first column takes what is no feature
            count = np.bincount(rows * width + slot, minlength=len(words) * width).reshape(-1, width)[:, 1:]
            found.append(model.probabilities(_density(count, words[:, None])))
        p = np.concatenate(found)
        values = [pa.array(x) for x in p.T] + [pa.array(x >= t) for x, t in zip(p.T, model.thresholds, strict=True)]
        return pa.StructArray.from_arrays(values, [*model.categories, *(f"is_{c}" for c in model.categories)])

    return docs.withColumn(output, judge(text))
