"""Stacking audited columns into one long table, and the shared cell counts.

The audit reads each column one value at a time, so every per-column
statistic is a ``groupBy`` over a long table ``(column_name, value, ...)``.
Stacking all audited columns with ``unpivot`` lets one scan and one shuffle
serve every column, however many there are. The *cells* table, the joint
count of each column value with each outcome value, is the only thing the
later statistics read: shuffles move counts, not input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.functions.text import as_text, numeric_outcome

CELL_KEYS = ("column_name", "value", "target_value", "target_num")


def long_values(
    df: DataFrame,
    columns: Sequence[str],
    target: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per input row and column: ``keep..., column_name, value, target_value, target_num``.

    ``value`` is the column's value as text (null when missing), ``target_value``
    the outcome as text and ``target_num`` the outcome as a number for rates
    (null for a text outcome).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    kept = [F.col(f"`{k}`") for k in keep]
    text_cols = [as_text(c, types[c]).alias(f"v{i}") for i, c in enumerate(columns)]
    if target is not None:
        tv = as_text(target, types[target]).alias("target_value")
        tn = numeric_outcome(target, types[target]).alias("target_num")
    else:
        tv = F.lit(None).cast("string").alias("target_value")
        tn = F.lit(None).cast("double").alias("target_num")
    projected = df.select(*kept, *text_cols, tv, tn)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("value"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return projected.select(*[F.col(f"`{k}`") for k in keep], stacked, "target_value", "target_num")


def count_cells(
    df: DataFrame,
    columns: Sequence[str],
    target: str | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Joint counts ``scope..., column_name, value, target_value, target_num, n``.

    Nulls are kept on both sides, so the counts of one column sum to the row
    count. Map-side partial aggregation collapses hot values before the
    shuffle, so a value holding a third of all rows costs one row per task.
    """
    if not columns:
        return empty_cells(df.sparkSession, scope, df)
    long = long_values(df, columns, target, keep=scope)
    sc = [F.col(f"`{s}`") for s in scope]
    if target is None:
        # Without an outcome, grouping by the value alone leaves the cells
        # partitioned the way every later per-value aggregation needs.
        counted = long.groupBy(*sc, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        return counted.select(
            *sc,
            "column_name",
            "value",
            F.lit(None).cast("string").alias("target_value"),
            F.lit(None).cast("double").alias("target_num"),
            "n",
        )
    return long.groupBy(*sc, *CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))


def count_cells_by_outcome(df: DataFrame, columns: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """The cells of several outcomes by one scan: ``target_key`` and the columns of :func:`count_cells`.

    ``target_key`` is the outcome's column, and empty for the cells without an
    outcome. A column has no cells with itself as the outcome. Rows are counted
    by value and all outcomes together first, and these counts are then summed
    for each outcome, so the rows are stacked once however many outcomes there are.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text_cols = [as_text(c, types[c]).alias(f"v{i}") for i, c in enumerate(columns)]
    outcomes = [
        column
        for i, t in enumerate(targets)
        for column in (as_text(t, types[t]).alias(f"t{i}"), numeric_outcome(t, types[t]).cast("double").alias(f"u{i}"))
    ]
    names = [name for i in range(len(targets)) for name in (f"t{i}", f"u{i}")]
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("value")) for i, c in enumerate(columns)]))
    together = df.select(*text_cols, *outcomes).select(stacked, *names).groupBy("column_name", "value", *names).agg(F.count(F.lit(1)).alias("n"))

    def outcome(key: str, value: Column, number: Column) -> Column:
        return F.struct(F.lit(key).alias("target_key"), value.cast("string").alias("target_value"), number.cast("double").alias("target_num"))

    each = [outcome("", F.lit(None), F.lit(None)), *[outcome(t, F.col(f"t{i}"), F.col(f"u{i}")) for i, t in enumerate(targets)]]
    apart = together.select("column_name", "value", "n", F.inline(F.array(*each))).where(F.col("column_name") != F.col("target_key"))
    return apart.groupBy("target_key", *CELL_KEYS).agg(F.sum("n").alias("n"))


def empty_cells(spark, scope: Sequence[str] = (), like: DataFrame | None = None) -> DataFrame:
    """A cells table with no rows and the full schema."""
    fields = []
    if like is not None:
        types = {f.name: f.dataType.simpleString() for f in like.schema.fields}
        fields = [f"`{s}` {types[s]}" for s in scope]
    schema = ", ".join(
        fields + ["column_name string", "value string", "target_value string", "target_num double", "n bigint"]
    )
    return spark.createDataFrame([], schema)
