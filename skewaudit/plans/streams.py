"""Streaming jobs over the decision exports of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewaudit.plans.common import store_for
from skewaudit.sources import snapshots
from skewaudit.sources.tables import table_path
from skewaudit.streaming import decisions as streams

TABLE = "loan_decisions"
PATTERN = "loan_decisions*.parquet"


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    """The exports as a stream, whether the table is one file, several files or a folder of part files."""
    table = table_path(folder, TABLE)
    if snapshots.is_folder(spark, table):
        return streams.read_exports(spark, table)
    return streams.read_exports(spark, folder, PATTERN)


def stream_current_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current-decisions table kept up to date from the export stream."""
    store = store_for(spark, "stream_current_decisions", folder, TABLE)
    return streams.current_decisions_stream(spark, _exports(spark, folder), store).select(*streams.CURRENT_COLUMNS)


def stream_audit_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Joint counts of column values and outcome, maintained from the stream."""
    store = store_for(spark, "stream_audit_cells", folder, TABLE)
    return streams.audit_cells_stream(spark, _exports(spark, folder), store)


def stream_monthly_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly decisions and approval rate per gender value, from the stream."""
    store = store_for(spark, "stream_monthly_approval", folder, TABLE)
    return streams.monthly_approval_stream(spark, _exports(spark, folder), store)


def stream_outcome_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each protected column's approval gap, kept current from the stream."""
    store = store_for(spark, "stream_outcome_gap", folder, TABLE)
    return streams.outcome_gap_stream(spark, _exports(spark, folder), store)
