"""Jobs over all tables of a store at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewaudit.operators.drift import audit_tables
from skewaudit.sources.tables import read_table

TABLES = (
    "benchmark", "candidate_screenings", "conversations", "customer", "documents", "embeddings", "events", "labels", "lineitem",
    "loan_decisions", "nation", "orders", "pages", "part", "region", "supplier", "voyage_manifest",
)


def audit_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every table that an audit would look at, ranked by bias risk: where to look first."""
    return audit_tables({name: read_table(spark, folder, name) for name in TABLES})
