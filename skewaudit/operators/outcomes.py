"""Outcome disparities across groups: per branch, per month, and across two columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.functions.rounding import rnd
from skewaudit.operators.cells import count_cells
from skewaudit.operators.measures import column_measures


def grouped_outcome_gaps(
    df: DataFrame,
    groups: Sequence[str] | dict[str, Column],
    columns: Sequence[str],
    target: str,
) -> DataFrame:
    """Per group and column: ``n_rows, n_values, dominant_share, outcome_gap``.

    Only rows where the column value and the target are both present count.
    ``groups`` are column names, or a mapping of output name to expression
    (such as a month derived from a timestamp). Hot groups are harmless:
    counts are partially aggregated before the shuffle.
    """
    if isinstance(groups, dict):
        group_names = list(groups)
        base = df.select(*[e.alias(k) for k, e in groups.items()], *[F.col(f"`{c}`") for c in columns], F.col(f"`{target}`"))
    else:
        group_names = list(groups)
        base = df.select(*[F.col(f"`{c}`") for c in [*group_names, *columns, target]])
    cells = count_cells(base, list(columns), target, scope=group_names)
    present = cells.where(F.col("value").isNotNull() & F.col("target_value").isNotNull())
    m = column_measures(present, scope=group_names)
    return m.where(F.col("n_nonnull") > 0).select(
        *[F.col(f"`{g}`") for g in group_names],
        "column_name",
        F.col("n_nonnull").alias("n_rows"),
        F.col("n_values").cast("bigint").alias("n_values"),
        "dominant_share",
        "outcome_gap",
    )


def intersectional_outcome_rates(df: DataFrame, col_a: str, col_b: str, target: str) -> DataFrame:
    """Outcome rate and share of every combination of two columns.

    Rows with a missing value in either column or the target are left out.
    The grand total is a scalar subquery, evaluated once and broadcast.
    """
    a, b, t = (F.col(f"`{x}`") for x in (col_a, col_b, target))
    used = df.where(a.isNotNull() & b.isNotNull() & t.isNotNull())
    combos = used.groupBy(a.alias(col_a), b.alias(col_b)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(t.cast("double")).alias("_sum")
    )
    total = used.agg(F.count(F.lit(1)).cast("double")).scalar()
    return combos.select(
        F.col(f"`{col_a}`"),
        F.col(f"`{col_b}`"),
        "n_rows",
        rnd(F.col("_sum") / F.col("n_rows").cast("double"), 3).alias("outcome_rate"),
        rnd(F.col("n_rows") / total, 4).alias("share"),
    )
