"""Distribution tails as column expressions.

Spark SQL has no beta or error function, but the commons-math3 library that
ships with Spark does, and ``java_method`` calls it per row. These run only on
aggregated rows (one per test or replicate), never per event. Every call is
guarded so that NULL or out-of-domain inputs give NULL instead of an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.core import col

# 97.5th percentile of the standard normal, for 95% two-sided intervals.
Z_975 = 1.959964

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def t_two_sided_p(t, dof) -> Column:
    """Two-sided tail of Student's t: ``I_x(dof/2, 1/2)`` at ``x = dof/(dof+t^2)``."""
    t, dof = col(t).cast("double"), col(dof).cast("double")
    x = dof / (dof + t * t)
    p = F.java_method(F.lit(_BETA), F.lit("regularizedBeta"), x, dof / F.lit(2.0), F.lit(0.5))
    return F.when(_finite(t) & _finite(dof) & (dof > 0), p.cast("double"))


def erfc(x) -> Column:
    x = col(x).cast("double")
    return F.when(_finite(x), F.java_method(F.lit(_ERF), F.lit("erfc"), x).cast("double"))


def normal_two_sided_p(z) -> Column:
    """``min(1, 2 * (1 - Phi(z)))``."""
    tail = erfc(col(z) / F.lit(math.sqrt(2.0)))
    return F.when(tail.isNotNull(), F.least(F.lit(1.0), tail))


def normal_upper_tail(x) -> Column:
    """``1 - Phi(x)``."""
    return F.lit(0.5) * erfc(col(x) / F.lit(math.sqrt(2.0)))
