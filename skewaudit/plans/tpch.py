"""Jobs over the order and customer tables: selection on raw tables, a target-free
audit of line items, and the high-cardinality case of the independence test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.operators.audit import audit
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import columns_frame, select_columns
from skewaudit.operators.measures import column_measures
from skewaudit.sources.tables import read_table


def lineitem_column_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The selection rule on the raw line items and customers, each table on its own."""
    frames = []
    for name in ("lineitem", "customer"):
        df = read_table(spark, folder, name)
        frames.append(
            columns_frame(spark, select_columns(df)).select(
                F.lit(name).alias("table_name"), "column_name", "position", "sensitive"
            )
        )
    return frames[0].unionByName(frames[1])


def audit_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Full audit without a target over every eligible line-item column."""
    return audit(read_table(spark, folder, "lineitem")).findings


def chi_squared_name_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customer name against market segment: one row, the test over a table with one row per name.

    The statistic is summed over observed cells only, so the names-by-segments
    table is never densified.
    """
    df = read_table(spark, folder, "customer").select("c_name", "c_mktsegment")
    both = df.where(F.col("c_name").isNotNull() & F.col("c_mktsegment").isNotNull())
    cells = count_cells(both, ["c_name"], "c_mktsegment")
    one = spark.range(1).select(F.lit("c_name").alias("column_name"))
    m = one.join(column_measures(cells), "column_name", "left").fillna({"n_test": 0, "dof": 0})
    return m.select(
        F.col("n_test").cast("bigint").alias("n_rows"),
        "statistic",
        "dof",
        "p_value",
        "significant",
    )
