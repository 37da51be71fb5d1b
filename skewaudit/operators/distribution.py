"""Approximate views of skew for very large tables.

* :func:`approx_top_values` finds the frequent values of high-cardinality
  text columns with a mergeable frequent-items sketch instead of counting
  every distinct value.
* :func:`quick_skew_estimate` estimates each column's dominant share from a
  uniform Bernoulli sample whose size is chosen for a fixed error bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewaudit.functions.rounding import rnd
from skewaudit.operators.cells import count_cells
from skewaudit.operators.measures import DEFAULT_THRESHOLD, column_measures

# Sketch size: the frequent-items sketch over-counts by at most about
# 3.5 / SKETCH_ITEMS of the rows, well inside the error allowed at a 0.5% share.
SKETCH_ITEMS = 16384


def approx_top_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    max_items: int = SKETCH_ITEMS,
) -> DataFrame:
    """Values holding at least about ``min_share`` of a column's non-null rows.

    Returns ``column_name, value, approx_share``. The sketches are built
    per partition and merged, so the work is one scan with no shuffle of
    values. Reported values are those whose estimated share reaches
    ``0.75 * min_share``: every value at ``min_share`` or above is kept, and
    none under half of it.
    """
    keep = min(max_items, max(1, int(math.ceil(1.0 / (0.75 * min_share))) * 2))
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`").cast("string")
        aggs.append(F.count(col).alias(f"n{i}"))
        aggs.append(F.expr(f"approx_top_k(`{c}`, {keep}, {max_items})").alias(f"k{i}"))
    row = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_nonnull"), F.col(f"k{i}").alias("items"))
            for i, c in enumerate(columns)
        ]
    )
    exploded = row.select(F.inline(per_column)).select(
        "column_name", "n_nonnull", F.explode("items").alias("item")
    )
    share = F.col("item.count") / F.col("n_nonnull").cast("double")
    return (
        exploded.where(F.col("item.item").isNotNull() & (F.col("n_nonnull") > 0))
        .select("column_name", F.col("item.item").cast("string").alias("value"), share.alias("approx_share"))
        .where(F.col("approx_share") >= F.lit(0.75 * min_share))
    )


def sample_fraction(n_rows: int, error: float = 0.01, confidence: float = 0.99, columns: int = 1) -> float:
    """Bernoulli fraction giving ``|share error| <= error`` with the given confidence.

    Uses the normal bound with the worst-case variance 1/4, a Bonferroni
    split over the values of a column (at most 1 / error values can compete
    for the top), and a margin for the randomness of Bernoulli sample sizes.
    """
    if n_rows <= 0:
        return 1.0
    tail = (1.0 - confidence) / max(1, columns)
    z = NormalDist().inv_cdf(1.0 - tail / 2.0)
    needed = 1.5 * z * z * 0.25 / (error * error)
    return min(1.0, needed / n_rows)


def quick_skew_estimate(
    df: DataFrame,
    columns: Sequence[str],
    error: float = 0.01,
    confidence: float = 0.99,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 17,
) -> DataFrame:
    """Estimated dominant share per column from a uniform row sample.

    Returns ``column_name, est_share, est_biased, sample_rows``. The row count
    comes from Parquet metadata, the sample is a Bernoulli filter applied in
    the scan, and the shares are measured on the sample with the same
    operators as the exact audit.
    """
    n_rows = df.count()
    fraction = sample_fraction(n_rows, error, confidence, columns=int(math.ceil(1.0 / error)))
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    cells = count_cells(sample.select(*[F.col(f"`{c}`") for c in columns]), list(columns))
    m = column_measures(cells, threshold=threshold)
    return m.select(
        "column_name",
        F.coalesce(rnd(F.col("max_share"), 4), F.lit(0.0)).alias("est_share"),
        F.coalesce(F.col("max_share") > F.lit(threshold), F.lit(False)).alias("est_biased"),
        F.col("n_rows").alias("sample_rows"),
    )
