"""Document quality by a regularised quadratic discriminant over text statistics.

Each text becomes a few statistics (length, kinds of characters, repetition),
transformed so that they are roughly normal. Each class has a mean and a
shrunken covariance, whose inverse Cholesky factor is kept. The score is the
difference of the classes' log densities, turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm import text as texts

_KINDS = np.full(256, 7, np.int64)  # 7: bytes of letters outside ASCII
_KINDS[:128] = 5  # control characters and symbols
_KINDS[ord("a") : ord("z") + 1] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[[ord(c) for c in " \t"]] = 3
_KINDS[[ord(c) for c in ".,;:'\"-()?"]] = 4
_KINDS[ord("\n")] = 6


def _share(part: float, whole: float) -> float:
    """A share on the scale on which its variance hardly depends on its mean."""
    return float(np.arcsin(np.sqrt(part / whole))) if whole else 0.0


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; nulls count as empty."""
    out = []
    for _, _, data, offsets in texts.blocks(column):
        starts, ends, first = texts.words(data, offsets)
        hashes = texts.word_hashes(data, starts, ends)
        kinds = _KINDS[data]
        for i in range(len(offsets) - 1):
            size = int(offsets[i + 1] - offsets[i])
            count = np.bincount(kinds[offsets[i] : offsets[i + 1]], minlength=8)
            own = hashes[first[i] : first[i + 1]]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            letters = count[0] + count[1] + count[7]
            frequency = np.unique(own, return_counts=True)[1]
            out.append(
                [
                    np.log1p(len(own)),
                    np.log1p(letters / max(1, len(own))),
                    _share(count[1], letters),
                    *(_share(count[k], size) for k in (2, 3, 4, 5, 6)),
                    _share(len(frequency), len(own)),
                    _share(frequency.max(initial=0), len(own)),
                    _share(len(np.unique(pairs)), len(pairs)),
                    _share(np.count_nonzero(own[1:] == own[:-1]), len(pairs)),
                ]
            )
    return np.array(out, np.float64).reshape(len(column), 12)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(column: pa.Array) -> pa.Array:
    values = statistics(column)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """Class means and inverse Cholesky factors, with the calibration of their difference."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    slope: float
    offset: float

    def difference(self, values: np.ndarray) -> np.ndarray:
        """Log density under the good class minus that under the poor class."""
        x = np.clip((values - self.centre) / self.scale, -10, 10)
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            distance = (((x - mean) @ factor.T) ** 2).sum(axis=1)
            density.append(np.log(np.diag(factor)).sum() - distance / 2)
        return density[1] - density[0]

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(values) + self.offset, -50, 50)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, with a slight pull to zero."""
    scale = max(float(np.abs(x).mean()), 1e-9)
    design = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        slope = design.T @ (p - y) + 1e-2 * weights
        weights = weights - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
    return max(0.0, float(weights[0]) / scale), float(weights[1])


def fit(labelled: DataFrame, statistics: str, label: str, key: str, sample_rows: int = 50_000, shrinkage: float = 0.1) -> QualityModel | None:
    """Learn from rows with ``statistics`` and a 0/1 ``label``; ``None`` unless both classes have rows.

    At most ``sample_rows`` rows are read, those first in the order of a hash of
    ``key``. Covariances shrink by ``shrinkage`` towards the identity (the
    statistics are standardised first). A fifth of the rows calibrates.
    """
    rows = (
        labelled.where(F.col(label).isin(0, 1) & F.col(statistics).isNotNull())
        .orderBy(F.xxhash64(F.lit("quality sample"), key), key)
        .limit(sample_rows)
        .select(statistics, F.col(label).alias("label"))
        .toArrow()
    )
    y = np.array(rows["label"].to_pylist(), np.int64)
    x = np.array(rows[statistics].to_pylist(), np.float64).reshape(len(y), -1)
    held = np.arange(len(y)) % 5 == 0
    if len(np.unique(y[~held])) < 2:
        return None
    centre, scale = x[~held].mean(axis=0), np.maximum(x[~held].std(axis=0), 1e-6)
    z = np.clip((x - centre) / scale, -10, 10)
    means, factors = [], []
    for k in (0, 1):
        own = z[~held & (y == k)]
        means.append(own.mean(axis=0))
        spread = (own - means[-1]).T @ (own - means[-1]) / max(1, len(own) - 1)
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * np.eye(z.shape[1]))))
    model = QualityModel(centre, scale, np.array(means), np.array(factors), 1.0, 0.0)
    slope, offset = _calibrate(model.difference(x[held]), y[held])
    return QualityModel(centre, scale, np.array(means), np.array(factors), slope, offset)


def score(docs: DataFrame, model: QualityModel | None, statistics: str, output: str = "score") -> DataFrame:
    """Add ``output``, the probability that a text is good; 0.5 without a model."""

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.array(model.score(values)) if len(column) else pa.array([], pa.float64())

    return docs.withColumn(output, F.lit(0.5) if model is None else judge(statistics))
