"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, followed by a
linear softmax over the languages seen in training. Embeddings and softmax are
trained together by stochastic gradient descent. Embedding and softmax are both
linear, so prediction uses their product: one row of language scores a subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import text as texts
from feedpulse.llm.memory import short_batches

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language scores per subword bucket, and what calibration found."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        return _softmax((profiles @ self.scores + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _profile_column(buckets: int):
    @F.arrow_udf("binary")
    def profile(column: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in texts.blocks(column):
            out += [x.tobytes() for x in texts.subword_profiles(data, offsets, buckets).astype(np.float16)]
        return pa.array(out, pa.binary())

    return profile


def _train(x: np.ndarray, y: np.ndarray, classes: int, dim: int, epochs: int, rate: float) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(7)
    scale = np.float32(np.sqrt(x.shape[1]))  # profiles sum to one, which leaves single shares tiny
    embeddings = rng.normal(0, 0.1, (x.shape[1], dim)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dim, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 32)):
            batch = x[rows] * scale
            hidden = batch @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ softmax.T
            softmax -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embeddings -= step * (batch.T @ back)
    return embeddings @ softmax * scale, bias


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 2400,
    least_rows: int = 12,
    buckets: int = 4096,
    dim: int = 16,
    epochs: int = 12,
    rate: float = 0.5,
) -> LanguageModel | None:
    """Learn the languages of ``labelled``; ``None`` if no row has a text and a label.

    Training reads a sample of about ``sample_rows`` rows, shared out evenly
    over all languages and picked by a hash of ``key``; with many languages it
    grows, so that each has about ``least_rows`` rows, or all that there are. A
    fifth of it is held back to calibrate the probabilities, and to set the
    rejection threshold: at most one half, and low enough to keep 999 in 1000 of
    the rows that were predicted rightly.
    """
    short_batches(labelled)
    labelled = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return None
    languages = tuple(sorted(r[label] for r in counts))
    share = max(sample_rows / len(counts), least_rows)
    draws = [(r[label], int(1e6 * min(1.0, share / r["count"])) + 1) for r in counts]
    draws = F.broadcast(labelled.sparkSession.createDataFrame(draws, "language string, draws long"))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1_000_000))
    picked = labelled.select(F.col(label).alias("language"), F.col(text).alias("text"), draw.alias("draw"))
    picked = picked.join(draws, "language").where("draw < draws")
    rows = picked.select("language", _profile_column(buckets)("text").alias("profile")).toArrow()
    x = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float16).reshape(-1, buckets).astype(np.float32)
    if not len(x):
        return None
    y = np.searchsorted(languages, rows["language"].to_pylist())
    order = np.random.default_rng(5).permutation(len(x))
    _, last = np.unique(y[order][::-1], return_index=True)  # one row of each language is never held back
    back = np.setdiff1d(np.arange(len(x) // 5), len(x) - 1 - last)
    held, kept = order[back], np.delete(order, back)
    scores, bias = _train(x[kept], y[kept], len(languages), dim, epochs, rate)
    temperature, threshold = 1.0, 0.0
    if len(held):
        logits = x[held] @ scores + bias
        right = np.arange(len(held)), y[held]
        loss = {t: -np.log(_softmax(logits / t)[right] + 1e-12).mean() for t in np.geomspace(0.2, 5, 40)}
        temperature = float(min(loss, key=loss.get))
        found = _softmax(logits / temperature)
        sure = found.max(axis=1)[found.argmax(axis=1) == y[held]]
        threshold = float(min(0.5, np.quantile(sure, 0.001))) if len(sure) else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, temperature, threshold)


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text", output: str = "language") -> DataFrame:
    """Add a column ``output`` with ``lang``, ``score`` and ``accepted`` of each text.

    A null text, an empty one and one without any letter are ``und`` with score
    0 and aren't accepted; so is every text without a model. An existing column
    named ``output`` is replaced; all others stay as they are.
    """
    short_batches(docs)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def identify(column: pa.Array) -> pa.Array:
        names, best = [], []
        for _, _, data, offsets in texts.blocks(column):
            found = model.probabilities(texts.subword_profiles(data, offsets, len(model.scores)))
            names += [model.languages[i] for i in found.argmax(axis=1)]
            best.append(found.max(axis=1).astype(np.float64))
        best = np.concatenate(best) if best else np.zeros(0)
        columns = [pa.array(names, pa.string()), pa.array(best), pa.array(best >= model.threshold)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return docs.withColumn(output, unknown)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(output, identify(text)).withColumn(output, F.when(lettered, F.col(output)).otherwise(unknown))
