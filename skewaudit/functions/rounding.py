"""Half-to-even rounding of doubles.

Spark's ``round`` rounds half up and ``bround`` rounds the decimal form of the
double. The audit rounds the way NumPy does: scale, round to the nearest
integer with ties to even (``rint``), and scale back. Every threshold that
compares a rounded figure (p-value, Cramér's V, outcome gap) uses this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, digits: int) -> Column:
    """Round ``col`` to ``digits`` decimals, ties to even, as NumPy's ``round``."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
