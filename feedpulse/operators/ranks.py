"""Rank statistics without moving a whole group into one task.

Rank tests and exact percentiles need, for every distinct value, how many
values of a group lie below it. A window ordered over a whole group would put
that group (an experiment arm may hold a third of all users) into a single
task. Instead:

1. collapse units to one row per ``(group, value)`` with counts;
2. cut each group's value range into slices at approximate quantiles, so
   slices are about equally large; the cut points are materialised once so
   every branch of the plan sees the same ones;
3. total each slice, turn the slice totals into offsets with a window over the
   few slice rows of a group;
4. add a window prefix sum inside each ``(group, slice)``.

All steps are partitioned aggregates, joins and windows whose partitions are
bounded by slice size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.sinks.storage import materialize

DEFAULT_SLICES = 64
_ACCURACY = 10000


def below_sums(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Add ``<w>_below``: the sum of ``w`` over rows of the same ``by`` group
    whose ``value`` is strictly smaller. ``df`` has one row per ``(by, value)``."""
    by = list(by)
    if not by:
        raise ValueError("below_sums needs at least one grouping column")
    fractions = [i / slices for i in range(1, slices)]
    if fractions:
        cuts = materialize(
            df.groupBy(*by).agg(F.percentile_approx(value, fractions, _ACCURACY).alias("_cuts"))
        )
        sliced = df.join(cuts, by).withColumn(
            "_slice", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))), F.lit(0))
        ).drop("_cuts")
    else:
        sliced = df.withColumn("_slice", F.lit(0))
    totals = sliced.groupBy(*by, "_slice").agg(*[F.sum(w).alias(f"_{w}_slice") for w in weights])
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_slice",
        *[F.coalesce(F.sum(f"_{w}_slice").over(before), F.lit(0)).alias(f"_{w}_off") for w in weights],
    )
    inside = (
        Window.partitionBy(*by, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    )
    out = sliced.join(offsets, [*by, "_slice"])
    for w in weights:
        out = out.withColumn(
            f"{w}_below", F.col(f"_{w}_off") + F.coalesce(F.sum(w).over(inside), F.lit(0))
        )
    return out.drop("_slice", *[f"_{w}_off" for w in weights])


def exact_percentiles(
    units: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Linearly interpolated percentiles (position ``p*(n-1)`` counting from 0)
    of ``value`` per ``by`` group, one column ``p_<i>`` per requested ``p``,
    plus ``n``. NULL values are ignored; ties count each unit."""
    by = list(by)
    counts = units.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("c"))
    return percentiles_of_counts(counts, by, value, probs, slices)


def percentiles_of_counts(
    counts: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], slices: int = DEFAULT_SLICES
) -> DataFrame:
    """:func:`exact_percentiles` from the number ``c`` of units at each distinct value."""
    by = list(by)
    ranked = below_sums(counts, by, value, ["c"], slices)
    sizes = counts.groupBy(*by).agg(F.sum("c").alias("n"))
    ranked = ranked.join(sizes, by)
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("c_below") <= rank) & (rank < F.col("c_below") + F.col("c"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}_{i}"))
    picked = ranked.groupBy(*by, "n").agg(*aggs)
    cols = [*by, "n"]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        cols.append((lo + frac * (hi - lo)).alias(f"p_{i}"))
    return picked.select(*cols)


def mann_whitney(
    units: DataFrame,
    by: Sequence[str],
    value: str,
    arm: str = "role",
    a: str = "a",
    b: str = "b",
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Per ``by`` group: ``n_a, n_b, u, z, p_value, gt, eq`` for the two-sided
    Mann-Whitney test of arm ``a`` against ``b`` with tie and continuity
    corrections (normal approximation). ``gt`` and ``eq`` count the (a, b)
    pairs where a is strictly greater or tied, for the superiority share."""
    from feedpulse.functions import stats

    by = list(by)
    counts = (
        units.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(
            F.count_if(F.col(arm) == a).alias("c_a"),
            F.count_if(F.col(arm) == b).alias("c_b"),
        )
    )
    ranked = below_sums(counts, by, value, ["c_b"], slices)
    c = (F.col("c_a") + F.col("c_b")).cast("double")
    agg = ranked.groupBy(*by).agg(
        F.sum("c_a").alias("n_a"),
        F.sum("c_b").alias("n_b"),
        F.sum(F.col("c_a") * (F.col("c_b_below") + F.col("c_b") / 2.0)).cast("double").alias("u"),
        F.sum(F.col("c_a").cast("double") * F.col("c_b_below")).alias("gt"),
        F.sum(F.col("c_a").cast("double") * F.col("c_b")).alias("eq"),
        F.sum(c * c * c - c).alias("tie_sum"),
    )
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    nab = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    sigma2 = nab / 12.0 * (n + 1 - F.try_divide(F.col("tie_sum"), n * (n - 1)))
    defined = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (sigma2 > 0)
    z = F.when(defined, (F.abs(F.col("u") - nab / 2.0) - 0.5) / F.sqrt(sigma2))
    return agg.select(
        *by,
        "n_a",
        "n_b",
        F.when(defined, F.col("u")).alias("u"),
        z.alias("z"),
        stats.normal_two_sided_p(z).alias("p_value"),
        F.when(nab > 0, F.col("gt") / nab).alias("share_greater"),
        F.when(nab > 0, F.col("eq") / nab).alias("share_tied"),
    )


def box_summary(units: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers at 1.5 interquartile ranges, extremes and outliers of ``value`` per ``by`` group.

    Everything comes from the number of units at each distinct value, so the
    units are read once and never joined. NULL values are ignored.
    """
    by = list(by)
    counts = materialize(units.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("c")))
    quartiles = percentiles_of_counts(counts, by, value, [0.25, 0.5, 0.75]).select(
        *by, F.col("n").alias("users"), F.col("p_0").alias("q1"), F.col("p_1").alias("median"), F.col("p_2").alias("q3")
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col(value).between(F.col("q1") - reach, F.col("q3") + reach)
    return (
        counts.join(F.broadcast(quartiles), by)  # one row per group
        .groupBy(*by, "users", "q1", "median", "q3")
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.min(F.when(inside, F.col(value))).alias("whisker_low"),
            F.max(F.when(inside, F.col(value))).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).alias("outliers"),
        )
    )
