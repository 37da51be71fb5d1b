"""Jobs over the passenger manifest (``voyage_manifest``), outcome ``Survived``.

Passenger manifests are the classic case of the default ignore list: names,
tickets, cabins and passenger ids identify people rather than describe them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.operators.audit import audit
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import audit_column_names, columns_frame
from skewaudit.operators.measures import column_measures
from skewaudit.sources.tables import read_table

TABLE = "voyage_manifest"
TARGET = "Survived"


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Audited columns after the default ignores and the target are removed."""
    df = manifest(spark, folder)
    chosen = audit_column_names(df, target=TARGET)
    return columns_frame(spark, chosen).select("column_name", "position", "sensitive")


def audit_voyage_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Full audit with outcome Survived and the default ignored columns."""
    return audit(manifest(spark, folder), target=TARGET).findings


def voyage_sex_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per voyage: sex balance of passengers and the survival gap between sexes.

    Voyages are a grouping key of the same cells operators, so every voyage
    is measured in one pass; a crowded voyage only adds to its partial counts.
    """
    df = manifest(spark, folder).select("voyage_id", "Sex", TARGET)
    cells = count_cells(df, ["Sex"], TARGET, scope=["voyage_id"])
    m = column_measures(cells, scope=["voyage_id"])
    return m.select(
        "voyage_id",
        "n_rows",
        F.col("dominant_value").alias("dominant_sex"),
        F.col("dominant_share").alias("sex_share"),
        "biased",
        F.col("outcome_gap").alias("survival_gap"),
    )
