"""Fill-in-the-middle training texts: a text cut at line ends into prefix, middle and suffix.

To cut a text after so many lines, one needs the place where that line ends.
A learned index answers this: straight segments, none off by more than a fixed
bound, predict the end of a line from its number, and stored residuals make the
prediction exact. One index serves all the texts of a block, however many lines
they have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import text as texts
from feedpulse.llm.memory import short_batches

SENTINELS = ("<P>", "<S>", "<M>")


class RankIndex:
    """The offset of every boundary by its rank, from ascending ``offsets``."""

    def __init__(self, offsets: np.ndarray, error: int = 4096):
        firsts, bases, slopes, start = [], [], [], 0
        while start < len(offsets):
            end, slope = self._segment(offsets[start:], error)
            firsts.append(start)
            bases.append(offsets[start])
            slopes.append(slope)
            start += end
        self.firsts, self.bases, self.slopes = (np.array(x) for x in (firsts, bases, slopes))
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int16)

    @staticmethod
    def _segment(offsets: np.ndarray, error: int) -> tuple[int, float]:
        """How many boundaries one line from the first one predicts within ``error``, and its slope."""
        low, high, start, size = 0.0, np.inf, 1, 256
        while start < len(offsets):
            steps = np.arange(start, min(start + size, len(offsets)))
            rise = offsets[steps] - offsets[0]
            lows = np.maximum(low, np.maximum.accumulate((rise - error) / steps))
            highs = np.minimum(high, np.minimum.accumulate((rise + error) / steps))
            fits = int(np.argmin(np.append(lows <= highs, False)))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            if fits < len(steps):
                return start + fits, low if np.isinf(high) else (low + high) / 2
            start, size = start + size, 2 * size
        return len(offsets), low if np.isinf(high) else (low + high) / 2

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks] if len(ranks) else np.zeros(0, np.int64)


def cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text, and the two places where its draws cut it.

    ``data`` holds the texts end to end, ``offsets`` their limits. A line ends
    after a line feed or at the end of its text.
    """
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
    index = RankIndex(ends)
    before = np.searchsorted(ends, offsets, side="right")
    lines = np.diff(before)
    units = np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1)
    places = np.repeat(offsets[:-1, None], 2, axis=1)
    places[units > 0] = index.offsets((before[:-1, None] + units - 1)[units > 0])
    return lines, places


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50, output: str = "infill"
) -> DataFrame:
    """Add ``output``: each text with its middle moved to the end, for training to fill gaps.

    The struct holds ``text`` (the new text), ``form``, ``n_lines``,
    ``prefix_chars`` and ``middle_chars``. ``percent`` of the texts are cut at two
    line ends drawn from ``seed`` and ``key``; of these, ``suffix_first`` % have the
    form ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle), the others ``psm``
    (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). The rest, empty texts and those
    that already hold such a mark stay as they are, in the form ``plain``, with
    null lengths. A null text counts as an empty one and a null key as an empty
    string. Rows that repeat a key are cut by the same draws. An existing column
    named ``output`` is replaced.
    """
    short_batches(docs)

    @F.arrow_udf("text string, form string, n_lines long, prefix_chars long, middle_chars long")
    def transform(column: pa.Array, drawn: pa.Array) -> pa.Array:
        draws = np.frombuffer(b"".join(drawn.to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
        marks = [m.encode() for m in SENTINELS]
        rows = []
        for first, last, data, offsets in texts.blocks(column):
            own = draws[first:last]
            lines, places = cuts(data, offsets, own)
            starts = (data & 0xC0) != 0x80  # bytes that begin a character
            for (a, b), n, (x, y), (_, _, chosen, order) in zip(
                zip(offsets[:-1], offsets[1:], strict=True), lines.tolist(), places.tolist(), own.tolist(), strict=True
            ):
                whole = data[a:b].tobytes()
                if not whole or chosen % 100 >= percent or any(m in whole for m in marks):
                    rows.append((whole, "plain", n, None, None))
                    continue
                prefix, middle, suffix = whole[: x - a], whole[x - a : y - a], whole[y - a :]
                p, s, m = marks
                suffix_leads = order % 100 < suffix_first
                new = [s, suffix, p, prefix, m, middle] if suffix_leads else [p, prefix, s, suffix, m, middle]
                chars = [int(np.count_nonzero(starts[i:j])) for i, j in ((a, x), (x, y))]
                rows.append((b"".join(new), "spm" if suffix_leads else "psm", n, *chars))
        parts = list(zip(*rows, strict=True)) or [()] * 5
        kinds = {"text": pa.binary(), "form": pa.string(), "n_lines": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
        arrays = [pa.array(part, kind) for part, kind in zip(parts, kinds.values(), strict=True)]
        return pa.StructArray.from_arrays([arrays[0].cast(pa.string()), *arrays[1:]], list(kinds))

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return docs.withColumn(output, transform(F.col(text), F.unhex(F.substring(drawn, 1, 32))))


def restore(text: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``text``."""
    prefix, suffix, middle = SENTINELS

    def between(left: str, right: str) -> Column:
        rest = F.substring(text, F.locate(left, text) + len(left), F.length(text))
        return F.substring_index(rest, right, 1)

    last = F.substring_index(text, middle, -1)
    psm = F.concat(between(prefix, suffix), last, between(suffix, middle))
    spm = F.concat(between(prefix, middle), last, between(suffix, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
