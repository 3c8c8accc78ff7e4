"""Reproducible randomness derived from keys, not from partition layout.

``rand(seed)`` depends on how rows are split into partitions, so a recomputed
task or a different cluster size would draw different numbers. Here every draw
is a hash of ``(seed, key columns)``: the same inputs give the same draw on any
partitioning, and recomputing a lost task reproduces it exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.core import col

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *keys) -> Column:
    """A uniform draw in ``[0, 1)`` fixed by the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, *keys) -> Column:
    """A standard normal draw fixed by the seed and the key columns (Box-Muller)."""
    u1 = F.lit(1.0) - uniform(seed, F.lit(1), *keys)
    u2 = uniform(seed, F.lit(2), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def poisson_cdf(mean: float = 1.0, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until the
    remaining tail is below ``tail``."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        out.append(total)
        if 1.0 - total < tail or k > 200:
            return out
        k += 1
        term *= mean / k


def poisson_weight(u: Column, mean: float = 1.0) -> Column:
    """Inverse-CDF Poisson draw from a uniform: the number of CDF levels passed."""
    levels = poisson_cdf(mean)
    w = F.lit(0)
    for c in levels:
        w = w + F.when(u >= F.lit(c), 1).otherwise(0)
    return w


def hash_bucket(c, buckets: int, portable: bool = False) -> Column:
    """A fixed pseudo-random bucket ``0..buckets-1`` of a key.

    The default uses Spark's ``xxhash64``. ``portable=True`` uses the first 32
    bits of the key's MD5 digest instead, which any SQL engine can compute
    (for example ``('0x' || substr(md5(key), 1, 8))::bigint % n``), so bucket
    membership can be reproduced outside Spark.
    """
    if portable:
        digest = F.conv(F.substring(F.md5(col(c).cast("string")), 1, 8), 16, 10).cast("long")
        return F.pmod(digest, F.lit(buckets)).cast("int")
    return F.pmod(F.xxhash64(col(c)), F.lit(buckets)).cast("int")
