"""Distribution tails for the independence test.

Spark SQL has no gamma function, but it ships Apache Commons Math. The upper
tail of the chi-squared distribution with ``k`` degrees of freedom at ``x`` is
the regularised upper incomplete gamma function ``Q(k / 2, x / 2)``. ``reflect``
is treated as non-deterministic, so apply this in a projection after the
aggregation, never inside one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X ~ chi-squared(dof); null unless dof > 0."""
    a = dof.cast("double") / F.lit(2.0)
    x = F.greatest(statistic.cast("double"), F.lit(0.0)) / F.lit(2.0)
    q = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a,
        x,
    ).cast("double")
    clamped = F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))
    return F.when((dof > 0) & statistic.isNotNull(), clamped)
