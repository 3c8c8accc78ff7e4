"""Resampling for experiments: exact-size random subsamples for repeated A/A
tests and the Poisson bootstrap of pooled CTR.

Both draw their randomness from the unit keys and a seed, never from row
order, so results do not depend on partitioning and a recomputed task
reproduces its draws.

Subsamples. Taking ``k`` distinct units uniformly from an arm of ``n`` equals
keeping the ``k`` smallest of ``n`` independent uniform keys. Generating a key
for every (replicate, unit) pair would cost ``R * n`` rows, so each unit draws
directly the replicates where its key falls below a threshold ``t`` (the gaps
between them are geometric) and a key uniform on ``[0, t)`` for each: the same
distribution as the full draw, restricted to the keys that can matter. ``t`` leaves a six-sigma margin above ``k / n``, so the work
is about ``R * (k + 6 sqrt(k))`` rows per arm whatever ``n`` is. Any
(replicate, arm) left with fewer than ``k`` keys below ``t`` is redrawn
exactly from all of its arm's units, so every sample has exactly ``k`` units.

Bootstrap. Each unit contributes ``w * likes`` and ``w * views`` to every
replicate with a Poisson(1) weight ``w`` taken from a hash of
``(seed, replicate, user_id)``; the sums are combined map-side, so the shuffle
carries one row per (replicate, arm) per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.random import poisson_weight, uniform
from feedpulse.sinks.storage import materialize

DRAW_SCHEMA = "replicate int, arm int, exp_group int, user_id long, ctr double, key double"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def spread(units: DataFrame) -> DataFrame:
    """Hash-partition units over at least every core before a step that
    multiplies each unit into many rows.

    The unit table is small after aggregation, and adaptive execution would
    otherwise merge it into a single task; an explicit partition count keeps
    the expansion parallel.
    """
    spark = units.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return units.repartition(n, "user_id")


def threshold(k: int, n: int) -> float:
    """Key threshold that leaves ``k`` keys below it with a wide margin."""
    if n <= 0:
        return 1.0
    return min(1.0, (k + 6.0 * math.sqrt(k) + 20.0) / n)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniforms(stream: np.ndarray, first: int, count: int) -> np.ndarray:
    """Draws ``first`` to ``first + count - 1``, in ``(0, 1]``, of every stream: one row for each."""
    turns = (np.arange(first, first + count, dtype=np.uint64) + np.uint64(1)) * _STEP
    return ((_mix(stream[:, None] + turns) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def _below(stream: np.ndarray, t: float, replicates: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``(unit, replicate)`` pairs whose key is below ``t``, and these keys.

    Whether a key is below is an independent chance of ``t`` for each replicate,
    so all units of a batch step from one such replicate to the next together.
    """
    units, at, first = np.arange(len(stream)), np.zeros(len(stream), np.int64), 0
    count = int(replicates * t + 4 * math.sqrt(replicates * t)) + 8  # seldom too few
    found = []
    with np.errstate(divide="ignore"):
        miss = np.log1p(-t)
    while len(units):
        gaps = np.minimum(np.log(_uniforms(stream[units], first, count)) / miss, replicates).astype(np.int64) + 1
        places = at[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(places <= replicates)
        found.append((units[row], places[row, column]))
        going = places[:, -1] < replicates
        units, at, first = units[going], places[going, -1], first + count
    unit, replicate = (np.concatenate(x) for x in zip(*found, strict=True))
    keys = (_mix(_mix(stream[unit] ^ _STEP) + replicate.astype(np.uint64) * _STEP) >> np.uint64(11)) * 2.0**-53 * t
    return unit, replicate, keys


def _candidate_draws(seed: int, replicates: int, thresholds: dict):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arms, groups, users = (batch[c].to_numpy().astype(np.int64) for c in ("arm", "exp_group", "user_id"))
            stream = np.full(len(batch), seed, np.int64).astype(np.uint64)
            for part in (groups, users, arms):
                stream = _mix((stream ^ part.astype(np.uint64)) + _STEP)
            for arm, t in thresholds.items():
                own = np.flatnonzero(arms == arm)
                size = max(1, int(500_000 / (replicates * t + 1)))  # units at a time, to bound memory
                for members in (own[i : i + size] for i in range(0, len(own), size)):
                    unit, replicate, keys = _below(stream[members], t, replicates)
                    row = members[unit]
                    columns = [replicate.astype(np.int32), *(batch[c].take(pa.array(row)) for c in ("arm", "exp_group", "user_id", "ctr")), keys]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["replicate", "arm", "exp_group", "user_id", "ctr", "key"])

    return draw


def _smallest(draws: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("replicate", "role").orderBy("key", "user_id")
    return draws.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _thresholds(k: int, sizes: dict) -> dict[int, float]:
    if any(k > n for n in sizes.values()):
        raise ValueError("sample size larger than an arm")
    return {0: threshold(k, sizes["a"]), 1: threshold(k, sizes["b"])}


def _coded(units: DataFrame) -> DataFrame:
    arm = F.when(F.col("role") == "a", 0).otherwise(1)
    return spread(units).select(arm.alias("arm"), F.col("exp_group").cast("int").alias("exp_group"), "user_id", "ctr")


def _exact_redraw(units: DataFrame, redo, k: int, seed: int) -> DataFrame:
    """Samples for the listed (replicate, role) pairs from full key draws over the arm."""
    exact = None
    for role in sorted({r for _, r in redo}):
        reps = [rep for rep, r in redo if r == role]
        full = units.where(F.col("role") == role).select(
            F.explode(F.array(*[F.lit(int(x)) for x in reps])).alias("replicate"),
            "role", "exp_group", "user_id", "ctr",
        ).withColumn("key", uniform(seed + 1, "replicate", "exp_group", "user_id"))
        exact = full if exact is None else exact.unionByName(full)
    return _smallest(exact, k)


def subsample(units: DataFrame, replicates: int, k: int, seed: int, sizes: dict) -> DataFrame:
    """``replicates`` samples of exactly ``k`` distinct units per arm role.

    ``units`` has ``role, exp_group, user_id, ctr`` (one row per unit);
    ``sizes`` maps role to its unit count. Returns
    ``(replicate, role, exp_group, user_id, ctr)``, materialised.
    """
    draws = _coded(units).mapInArrow(_candidate_draws(seed, replicates, _thresholds(k, sizes)), DRAW_SCHEMA)
    draws = draws.withColumn("role", F.when(F.col("arm") == 0, "a").otherwise("b")).drop("arm")
    # Dealt out by sample before the ranking, so that each sample is sorted once.
    picked = materialize(_smallest(draws.repartition("replicate", "role"), k))
    short = (
        picked.groupBy("replicate", "role").count().where(F.col("count") < k)
        .unionByName(_missing_groups(picked, replicates, list(sizes)))
    )
    redo = [(r.replicate, r.role) for r in short.collect()]
    if not redo:
        return picked.drop("key")
    keep = picked.join(
        units.sparkSession.createDataFrame(redo, "replicate int, role string"), ["replicate", "role"], "left_anti"
    )
    return keep.unionByName(_exact_redraw(units, redo, k, seed)).drop("key")


_PACKED = np.dtype([("sample", np.int64), ("ctr", np.float64), ("key", np.float64)])


def _sample_moments(units: DataFrame, replicates: int, k: int, seed: int, sizes: dict, block_draws: int = 250_000) -> DataFrame:
    """Count, mean and variance of ``ctr`` over the ``k`` smallest keys of each replicate and arm.

    Draws travel packed, by blocks of replicates with about ``block_draws`` draws,
    and a block is sorted at once.
    """
    draw = _candidate_draws(seed, replicates, _thresholds(k, sizes))
    size = max(1, int(block_draws / (2 * k + 12 * math.sqrt(k) + 40)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in draw(batches):
            replicate, arm, ctr, key = (batch[c].to_numpy() for c in ("replicate", "arm", "ctr", "key"))
            draws = np.empty(len(batch), _PACKED)
            draws["sample"], draws["ctr"], draws["key"] = 2 * replicate.astype(np.int64) + arm, ctr, key
            order = np.argsort(replicate // size, kind="stable")
            blocks, first = np.unique((replicate // size)[order], return_index=True)
            parts = [part.tobytes() for part in np.split(draws[order], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(parts, pa.binary())], ["block", "draws"])

    def moments(table: pa.Table) -> pa.Table:
        draws = np.frombuffer(b"".join(table["draws"].to_pylist()), _PACKED)
        draws = draws[np.lexsort((draws["key"], draws["sample"]))]
        samples, first, sample = np.unique(draws["sample"], return_index=True, return_inverse=True)
        chosen = np.arange(len(draws)) - first[sample] < k
        sample, ctr = sample[chosen], draws["ctr"][chosen]
        n = np.bincount(sample)
        mean = np.bincount(sample, ctr) / n
        variance = np.bincount(sample, (ctr - mean[sample]) ** 2) / np.maximum(n - 1, 1)
        columns = [(samples // 2).astype(np.int32), (samples % 2).astype(np.int32), n, mean, pa.array(variance, mask=n < 2)]
        return pa.table([pa.array(c) for c in columns], ["replicate", "arm", "n", "mean", "var"])

    packed = _coded(units).mapInArrow(pack, "block int, draws binary")
    sides = packed.groupBy("block").applyInArrow(moments, "replicate int, arm int, n long, mean double, var double")
    columns = [
        F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{name}") for arm, name in enumerate("ab") for c in ("n", "mean", "var")
    ]
    return sides.groupBy("replicate").agg(*columns)


def replicate_moments(units: DataFrame, replicates: int, k: int, seed: int, sizes: dict) -> DataFrame:
    """Per replicate: count, mean and variance of ``ctr`` in each arm's sample.

    Only the per-replicate moments are kept (materialised, one row per
    replicate); a replicate whose sample fell short of ``k`` is recomputed
    from an exact redraw, so every row describes two samples of exactly ``k``.
    """
    from feedpulse.operators.experiments import two_sample_moments

    moments = materialize(_sample_moments(units, replicates, k, seed, sizes))
    spark = units.sparkSession
    grid = spark.range(1, replicates + 1).select(F.col("id").cast("int").alias("replicate"))
    short = grid.join(moments.where((F.col("n_a") == k) & (F.col("n_b") == k)), "replicate", "left_anti")
    redo = [(r.replicate, role) for r in short.collect() for role in ("a", "b")]
    if not redo:
        return moments
    keep = moments.join(spark.createDataFrame(sorted({(r,) for r, _ in redo}), "replicate int"), "replicate", "left_anti")
    fixed = two_sample_moments(_exact_redraw(units, redo, k, seed), "ctr", by=["replicate"])
    return keep.unionByName(fixed)


def _missing_groups(picked: DataFrame, replicates: int, roles) -> DataFrame:
    """(replicate, role) pairs with no draws at all, reported with count 0."""
    spark = picked.sparkSession
    present = picked.select("replicate", "role").distinct()
    all_pairs = (
        spark.range(1, replicates + 1)
        .select(F.col("id").cast("int").alias("replicate"))
        .withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
    )
    return all_pairs.join(present, ["replicate", "role"], "left_anti").withColumn("count", F.lit(0).cast("long"))


def poisson_bootstrap(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Per (replicate, role, exp_group): Poisson(1)-weighted likes, views and CTR."""
    x = spread(units).select(
        "role", "exp_group", "user_id", "likes", "views",
        F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate"),
    )
    w = poisson_weight(uniform(seed, "replicate", "user_id"))
    return (
        x.withColumn("w", w)
        .groupBy("replicate", "role", "exp_group")
        .agg(F.sum(F.col("w") * F.col("likes")).alias("likes_w"), F.sum(F.col("w") * F.col("views")).alias("views_w"))
        .withColumn("ctr", F.try_divide(F.col("likes_w").cast("double"), F.col("views_w").cast("double")))
    )
