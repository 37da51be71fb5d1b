"""Name-based tagging of a column catalog (``column_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewaudit.operators.columns import sensitive_columns as tag_names
from skewaudit.sources.tables import read_table


def sensitive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued column name with its protected-attribute tag and reason."""
    catalog = read_table(spark, folder, "column_catalog").select("catalog_id", "dataset", "column_name")
    return tag_names(catalog).select(
        "catalog_id", "dataset", "column_name", "sensitive", "matched_keyword", "sensitive_reason"
    )
