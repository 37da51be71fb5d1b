"""Per-value and per-column measures derived from the cells table.

One aggregation by ``(column_name, value)`` and one by ``column_name`` give
every per-column figure of the audit: distribution, dominant value, imbalance
flag and ratio, severity, outcome rates and gap, missing rate and the
chi-squared test of independence against the outcome.

The test works on sparse counts. With value totals ``R``, outcome totals
``C`` and ``N`` rows, Pearson's statistic over the full table, empty cells
included, is ``N * (sum over observed cells of O^2 / (R * C) - 1)``. On a
2 x 2 table the continuity correction shrinks every ``|O - E|`` by 0.5 (not
below zero); ``|O - E|`` is then the same ``d`` in all four cells and the
corrected statistic is ``max(d - 0.5, 0)^2 * N * (1/R1 + 1/R2) * (1/C1 + 1/C2)``.
Neither form needs the empty cells to exist, so high-cardinality columns are
never densified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.functions.rounding import rnd
from skewaudit.functions.stats import chi2_upper_tail

DEFAULT_THRESHOLD = 0.70
ALPHA = 0.05


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def outcome_totals(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(column_name, target_value)`` where both sides are present."""
    return (
        cells.where(F.col("value").isNotNull() & F.col("target_value").isNotNull())
        .groupBy(*_cols(scope), "column_name", "target_value")
        .agg(F.sum("n").alias("C"))
    )


def value_stats(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per column and value (the null value included) with its counts.

    Columns: ``scope..., column_name, value, n, n_outcome, outcome_sum,
    outcome_rate, R, a, first`` where ``R`` counts rows with an outcome,
    ``a`` is ``sum(O^2 / C)`` over the value's outcome cells and ``first`` is
    one observed cell ``(O, C)`` used by the 2 x 2 correction.
    """
    totals = outcome_totals(cells, scope)
    both = F.col("value").isNotNull() & F.col("target_value").isNotNull()
    has_num = F.col("target_num").isNotNull()
    n = F.col("n")
    joined = cells.join(totals, [*scope, "column_name", "target_value"], "left")
    agg = joined.groupBy(*_cols(scope), "column_name", "value").agg(
        F.sum(n).alias("n"),
        F.coalesce(F.sum(F.when(has_num, n)), F.lit(0)).alias("n_outcome"),
        F.sum(F.when(has_num, n.cast("double") * F.col("target_num"))).alias("outcome_sum"),
        F.coalesce(F.sum(F.when(both, n)), F.lit(0)).alias("R"),
        F.sum(F.when(both, n.cast("double") * n.cast("double") / F.col("C").cast("double"))).alias("a"),
        F.min_by(
            F.when(both, F.struct(n.alias("O"), F.col("C").alias("C"))),
            F.when(both, F.col("target_value")),
        ).alias("first"),
    )
    rate = F.when(
        F.col("value").isNotNull() & (F.col("n_outcome") > 0),
        rnd(F.col("outcome_sum") / F.col("n_outcome").cast("double"), 3),
    )
    return agg.withColumn("outcome_rate", rate)


def column_measures(
    cells: DataFrame,
    scope: Sequence[str] = (),
    threshold: float | Column = DEFAULT_THRESHOLD,
    correction: bool = True,
) -> DataFrame:
    """One row per audited column with every single-column measure of the audit."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    vs = value_stats(cells, scope)
    present = F.col("value").isNotNull()
    tested = present & (F.col("R") > 0)
    n = F.col("n")
    cols = vs.groupBy(*_cols(scope), "column_name").agg(
        F.sum(n).alias("n_rows"),
        F.coalesce(F.sum(F.when(~present, n)), F.lit(0)).alias("n_missing"),
        F.coalesce(F.sum(F.when(present, n)), F.lit(0)).alias("n_nonnull"),
        F.count(F.when(present, 1)).alias("n_values"),
        F.max(F.when(present, n)).alias("max_n"),
        F.min(F.when(present, n)).alias("min_n"),
        F.min(F.when(present, F.struct((-n).alias("neg_n"), F.col("value").alias("value")))).alias("dom"),
        F.max("outcome_rate").alias("max_rate"),
        F.min("outcome_rate").alias("min_rate"),
        F.count("outcome_rate").alias("n_rates"),
        F.count(F.when(tested, 1)).alias("r"),
        F.coalesce(F.sum(F.when(tested, F.col("R"))), F.lit(0)).alias("n_test"),
        F.sum(F.when(tested, F.col("a") / F.col("R").cast("double"))).alias("A"),
        F.sum(F.when(tested, F.lit(1.0) / F.col("R").cast("double"))).alias("inv_r"),
        F.min_by(
            F.when(tested, F.struct(F.col("first.O").alias("O"), F.col("R").alias("R"), F.col("first.C").alias("C"))),
            F.when(tested, F.col("value")),
        ).alias("cell"),
    )
    targets = (
        outcome_totals(cells, scope)
        .groupBy(*_cols(scope), "column_name")
        .agg(F.count(F.lit(1)).alias("c"), F.sum(F.lit(1.0) / F.col("C").cast("double")).alias("inv_c"))
    )
    out = cols.join(targets, [*scope, "column_name"], "left").withColumn("c", F.coalesce("c", F.lit(0)))
    return _finish(out, scope, thr, correction)


def _finish(df: DataFrame, scope: Sequence[str], thr: Column, correction: bool) -> DataFrame:
    max_share = F.col("max_n") / F.col("n_nonnull").cast("double")
    N = F.col("n_test").cast("double")
    r, c = F.col("r"), F.col("c")
    can_test = (r >= 2) & (c >= 2)
    plain = F.greatest(N * (F.col("A") - F.lit(1.0)), F.lit(0.0))
    d = F.abs(F.col("cell.O") - F.col("cell.R") * F.col("cell.C") / N)
    yates = F.pow(F.greatest(d - F.lit(0.5), F.lit(0.0)), 2) * N * F.col("inv_r") * F.col("inv_c")
    stat = plain
    if correction:
        stat = F.when((r == 2) & (c == 2), yates).otherwise(plain)
    df = (
        df.withColumn("max_share", max_share)
        .withColumn("dominant_value", F.col("dom.value"))
        .withColumn("dominant_share", F.coalesce(rnd(F.col("max_share"), 4), F.lit(0.0)))
        .withColumn("biased", F.coalesce(F.col("max_share") > thr, F.lit(False)))
        .withColumn(
            "imbalance_ratio",
            F.when(F.col("n_values") < 2, F.lit(1.0)).otherwise(
                rnd(F.col("max_n").cast("double") / F.col("min_n").cast("double"), 2)
            ),
        )
        .withColumn("severity", F.when(F.col("biased"), rnd(F.col("max_share") - thr, 4)).otherwise(F.lit(0.0)))
        .withColumn(
            "outcome_gap",
            F.when(F.col("n_rates") >= 2, rnd(F.col("max_rate") - F.col("min_rate"), 4)).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "missing_rate",
            F.when(
                F.col("n_rows") > 0,
                rnd(F.col("n_missing").cast("double") / F.col("n_rows").cast("double"), 4),
            ),
        )
        .withColumn("statistic", F.when(can_test, stat))
        .withColumn("dof", F.when(can_test, (r - 1).cast("bigint") * (c - 1).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    )
    df = df.withColumn("p_value", rnd(chi2_upper_tail(F.col("statistic"), F.col("dof")), 5))
    df = df.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(ALPHA)))
    return df.select(
        *_cols(scope),
        "column_name",
        "n_rows",
        "n_missing",
        "missing_rate",
        "n_nonnull",
        "n_values",
        "dominant_value",
        "dominant_share",
        "max_share",
        "biased",
        "imbalance_ratio",
        "severity",
        "n_rates",
        "outcome_gap",
        "n_test",
        "r",
        "c",
        "statistic",
        "dof",
        "p_value",
        "significant",
    )


def value_distribution(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each non-null value's count and share of the column's non-null rows.

    The column totals come from a ``groupBy`` joined back rather than a window
    over ``column_name``: a window would put a whole high-cardinality column
    into one task.
    """
    counts = (
        cells.where(F.col("value").isNotNull())
        .groupBy(*_cols(scope), "column_name", "value")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy(*_cols(scope), "column_name").agg(F.sum("n").alias("_total"))
    return (
        counts.join(totals, [*scope, "column_name"])
        .select(*_cols(scope), "column_name", "value", "n", (F.col("n") / F.col("_total").cast("double")).alias("share"))
    )


def outcome_rates(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Mean outcome per non-null value over rows with an outcome, 3 decimals."""
    has_num = F.col("target_num").isNotNull()
    agg = (
        cells.where(F.col("value").isNotNull())
        .groupBy(*_cols(scope), "column_name", "value")
        .agg(
            F.coalesce(F.sum(F.when(has_num, F.col("n"))), F.lit(0)).alias("n_outcome"),
            F.sum(F.when(has_num, F.col("n").cast("double") * F.col("target_num"))).alias("_sum"),
        )
    )
    rate = F.when(F.col("n_outcome") > 0, rnd(F.col("_sum") / F.col("n_outcome").cast("double"), 3))
    return agg.select(*_cols(scope), "column_name", "value", "n_outcome", rate.alias("outcome_rate"))


def contingency(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Joint counts of each value with each outcome, both present, zero cells absent."""
    return (
        cells.where(F.col("value").isNotNull() & F.col("target_value").isNotNull())
        .groupBy(*_cols(scope), "column_name", "value", "target_value")
        .agg(F.sum("n").alias("n"))
    )
