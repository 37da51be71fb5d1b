"""Jobs over candidate screenings (``candidate_screenings``).

The table carries the outcome twice: ``hired`` as a boolean flag (null for
candidates on hold) and ``outcome`` as text. A text outcome has no rates,
but the independence test still applies to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.operators.audit import audit
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import columns_frame, select_columns
from skewaudit.operators.measures import column_measures, outcome_rates
from skewaudit.sources.tables import read_table

TABLE = "candidate_screenings"
TEXT_TEST_COLUMNS = ("gender", "race", "religion", "age_group", "education")
RATE_COLUMNS = ("gender", "race", "religion", "age_group", "marital_status", "referral", "education")


def screenings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The selection rule applied with default ignores and no target."""
    df = screenings(spark, folder)
    return columns_frame(spark, select_columns(df)).select("column_name", "position", "sensitive")


def audit_candidate_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Two full audits, one per outcome form, stacked with the outcome's name."""
    df = screenings(spark, folder)
    flag = audit(df, target="hired").findings.withColumn("target", F.lit("hired"))
    text = audit(df, target="outcome").findings.withColumn("target", F.lit("outcome"))
    return flag.unionByName(text).select("target", *[c for c in flag.columns if c != "target"])


def text_outcome_test(spark: SparkSession, folder: str) -> DataFrame:
    """Independence tests against the text outcome; the gap is 0 because text has no rate."""
    df = screenings(spark, folder)
    cells = count_cells(df.select(*TEXT_TEST_COLUMNS, "outcome"), list(TEXT_TEST_COLUMNS), "outcome")
    return column_measures(cells).select("column_name", "p_value", "significant", "outcome_gap")


def boolean_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hiring rate per value of each screening attribute, with the boolean outcome."""
    df = screenings(spark, folder)
    cells = count_cells(df.select(*RATE_COLUMNS, "hired"), list(RATE_COLUMNS), "hired")
    return outcome_rates(cells)
