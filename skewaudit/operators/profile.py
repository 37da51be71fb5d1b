"""Table profiles: shape, missing values, distinct counts and previews.

All of them are aggregate-only scans that return one row per column; the
per-column rows are produced from a single aggregated row with ``inline``,
so nothing scales with the data on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewaudit.functions.rounding import rnd
from skewaudit.functions.text import as_text, distinct_estimate, is_missing

EXACT_BELOW_ESTIMATE = 64


def dataset_shape(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, data_type, n_rows, n_columns``."""
    fields = df.schema.fields
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields, start=1)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(rows), "n_rows", F.lit(len(fields)).alias("n_columns"))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, n_rows, n_missing`` (null, or NaN in floats)."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("n_missing"))
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows), "n_rows")


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value: ``column_name, n_missing, missing_pct`` (1 decimal)."""
    m = missing_counts(df)
    pct = rnd(F.lit(100.0) * F.col("n_missing") / F.col("n_rows").cast("double"), 1)
    return m.where(F.col("n_missing") > 0).select("column_name", "n_missing", pct.alias("missing_pct"))


def missing_rate(df: DataFrame) -> DataFrame:
    """Every column's missing fraction of all rows, 4 decimals: ``column_name, missing_rate``."""
    m = missing_counts(df)
    rate = F.when(F.col("n_rows") > 0, rnd(F.col("n_missing") / F.col("n_rows").cast("double"), 4)).otherwise(F.lit(0.0))
    return m.select("column_name", rate.alias("missing_rate"))


def stacked_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, value`` for every row and column, values as text (NaN as null)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields]
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, types[c]).alias("value")) for c in names]))
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values and missing count per column.

    All columns are stacked as text and de-duplicated with one shuffle of
    partially aggregated ``(column, value)`` pairs, so no single task ever
    holds a whole column.
    """
    distinct = (
        stacked_text(df)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    nulls = missing_counts(df).select("column_name", "position", F.col("n_missing").alias("n_null"))
    return (
        nulls.join(distinct, "column_name", "left")
        .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "n_null", "position")
        .orderBy("position")
        .drop("position")
    )


def approx_column_cardinality(df: DataFrame, exact_below: int = EXACT_BELOW_ESTIMATE) -> DataFrame:
    """Cheap distinct counts: a HyperLogLog estimate per column, exact where it is small.

    One aggregate-only scan estimates every column. Columns whose estimate is
    at most ``exact_below`` are then counted exactly with a second scan that
    reads only those columns, so the 2-to-20 selection bound is never decided
    by an estimate.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    row = df.agg(*[distinct_estimate(f.name, f.dataType).alias(f"h{i}") for i, f in enumerate(fields)]).first()
    estimates = {f.name: int(row[f"h{i}"] or 0) for i, f in enumerate(fields)}
    small = [name for name, est in estimates.items() if est <= exact_below]
    exact: dict[str, int] = {}
    if small:
        counted = (
            stacked_text(df, small).where(F.col("value").isNotNull()).distinct().groupBy("column_name").count().collect()
        )
        exact = {r["column_name"]: int(r["count"]) for r in counted}
        for name in small:
            exact.setdefault(name, 0)
    result = [(f.name, exact.get(f.name, estimates[f.name])) for f in fields]
    return spark.createDataFrame(result, "column_name string, approx_distinct bigint")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with ``row_number`` 1..n.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged once, so it
    never sorts the table.
    """
    keys = [F.col(f"`{k}`") for k in order_by]
    top = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    cols = [F.col(f"`{c}`") for c in (columns or df.columns)]
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *cols)
