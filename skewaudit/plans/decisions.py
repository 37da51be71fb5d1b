"""Jobs over the credit-decision exports (``loan_decisions``).

The exports hold one row per exported version of an application decision;
``approved`` (0/1, null while pending or referred) is the outcome. Profiling
and single-column measures run over every exported row; the headline audit
runs over the current version of each application.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.functions.text import utc_month
from skewaudit.operators import profile
from skewaudit.operators.association import compounding_groups, cramers_v
from skewaudit.operators.audit import AuditResult, audit, audit_summary
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import audit_column_names
from skewaudit.operators.drift import audit_drift
from skewaudit.operators.distribution import approx_top_values, quick_skew_estimate
from skewaudit.operators.groups import disadvantaged_groups, guess_attributes, leakage_report, unexplained_outcome_gaps
from skewaudit.operators.measures import column_measures, contingency, outcome_rates, value_distribution
from skewaudit.operators.outcomes import grouped_outcome_gaps, intersectional_outcome_rates
from skewaudit.operators.report import chart_data, explain_findings, explanation_prompts, grade_audit, review_payload
from skewaudit.plans.common import store_for
from skewaudit.sources.decisions import apply_pending_batches, compact_current, current_decisions, ingest_decisions
from skewaudit.sources.tables import read_table

TABLE = "loan_decisions"
TARGET = "approved"
#: Columns that may give protected attributes away, the most telling first, and 2025-07-01 UTC in microseconds: what came before is learned from.
LEAKING = ("residence_zone", "employment")
LEARNED_UNTIL = 1_751_328_000_000_000
#: Changes of the current decisions that readers merge before they are put together.
MOST_PARTS = 30
PROTECTED = ("gender", "age_band", "marital_status", "nationality", "ethnicity")
ASSOCIATION_COLUMNS = (
    "gender",
    "age_band",
    "marital_status",
    "nationality",
    "residence_zone",
    "ethnicity",
    "has_disability",
    "product",
    "channel",
    "employment",
)
SKEW_SAMPLE_COLUMNS = (
    "gender",
    "age_band",
    "marital_status",
    "nationality",
    "residence_zone",
    "ethnicity",
    "product",
    "channel",
    "employment",
    "decision",
)
TOP_VALUE_COLUMNS = ("branch_code", "applicant_name", "reviewer_note")
PREVIEW_COLUMNS = (
    "application_id",
    "branch_code",
    "applicant_name",
    "gender",
    "nationality",
    "decision",
    "approved",
    "ingested_at",
)


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _cells(df: DataFrame, target: str | None = TARGET):
    chosen = audit_column_names(df, target=target)
    names = [c.name for c in chosen]
    cols = [F.col(f"`{c}`") for c in names + ([target] if target else [])]
    return chosen, count_cells(df.select(*cols), names, target)


# Profiles -------------------------------------------------------------------

def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's name, place and type."""
    return profile.dataset_shape(exports(spark, folder))


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with any missing value and the percent of rows missing."""
    return profile.missing_summary(exports(spark, folder))


def missing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every column's missing fraction of all rows."""
    return profile.missing_rate(exports(spark, folder))


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-missing values and missing count per column."""
    return profile.column_cardinality(exports(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counts, exact for small columns, as a cheap selection pre-filter."""
    return profile.approx_column_cardinality(exports(spark, folder))


def preview_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable five-row preview ordered by application and ingestion time."""
    return profile.preview(exports(spark, folder), ["application_id", "ingested_at"], 5, PREVIEW_COLUMNS)


# Single-column measures ----------------------------------------------------------

def value_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every audited column's value counts and shares of the non-missing rows."""
    _, cells = _cells(exports(spark, folder), target=None)
    return value_distribution(cells)


def dominant_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each audited column's most frequent value and its share."""
    _, cells = _cells(exports(spark, folder), target=None)
    return column_measures(cells).select("column_name", "dominant_value", "dominant_share")


def imbalance_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each audited column's top value holds more than 70% of its rows."""
    _, cells = _cells(exports(spark, folder), target=None)
    return column_measures(cells).select("column_name", "biased")


def imbalance_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Most over least frequent value count per audited column."""
    _, cells = _cells(exports(spark, folder), target=None)
    return column_measures(cells).select("column_name", F.col("n_values").cast("bigint").alias("n_values"), "imbalance_ratio")


def severity(spark: SparkSession, folder: str) -> DataFrame:
    """How far each biased column's dominant share exceeds the threshold."""
    _, cells = _cells(exports(spark, folder), target=None)
    return column_measures(cells).select("column_name", "biased", "severity")


def outcome_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean approval per value of every audited column."""
    _, cells = _cells(exports(spark, folder))
    return outcome_rates(cells)


def outcome_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Spread between the highest and lowest approval rate of each audited column."""
    _, cells = _cells(exports(spark, folder))
    return column_measures(cells).select("column_name", "outcome_gap")


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Joint counts of each audited column's values with the approval outcome."""
    _, cells = _cells(exports(spark, folder))
    return contingency(cells)


def chi_squared_test(spark: SparkSession, folder: str) -> DataFrame:
    """Independence test of each audited column against approval."""
    _, cells = _cells(exports(spark, folder))
    return column_measures(cells).select("column_name", "statistic", "dof", "p_value", "significant")


def cramers_v_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cramér's V between every pair of ten applicant and product columns."""
    return cramers_v(exports(spark, folder), list(ASSOCIATION_COLUMNS))


# Audit -------------------------------------------------------------------------

def audit_exports(spark: SparkSession, folder: str, target: str | None = TARGET) -> AuditResult:
    return audit(exports(spark, folder), target=target)


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Base risk of each audited column from skew, significance, gap and sensitivity."""
    return audit_exports(spark, folder).findings.select("column_name", "base_risk")


def compounding_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of biased columns that are strongly associated."""
    return audit_exports(spark, folder, target=None).pairs


def compounding_partners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each audited column's compounding partners with their V, in audit order."""
    return audit_exports(spark, folder, target=None).findings.select(
        "column_name", F.col("compounding_with").alias("partners")
    )


def compounding_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of biased columns linked by chains of compounding pairs."""
    return compounding_groups(audit_exports(spark, folder, target=None).pairs)


def column_findings(spark: SparkSession, folder: str) -> DataFrame:
    """One findings record per audited column."""
    return audit_exports(spark, folder).findings.drop("rank")


def rank_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings ordered by final risk, then severity, audit order on ties."""
    return audit_exports(spark, folder).findings.select(
        "rank", "column_name", "position", "risk_level", "severity", "biased", "sensitive"
    )


def risk_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Base and final risk of each column; compounding raises it one level."""
    return audit_exports(spark, folder).findings.select(
        "column_name",
        "base_risk",
        (F.size("compounding_with") > 0).alias("compounds"),
        "risk_level",
    )


def audit_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of analysed, biased, balanced and CRITICAL columns."""
    return audit_summary(audit_exports(spark, folder).findings)


def chart_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and value: percent of rows and approval percent, with risk, in rank order."""
    return chart_data(audit_exports(spark, folder))


def explanation_prompts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One explanation request text per biased finding."""
    return explanation_prompts(audit_exports(spark, folder))


def explain_findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Findings with a plain-language explanation on each biased row."""
    return explain_findings(audit_exports(spark, folder))


def review_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON record per finding plus audit context, for an independent review."""
    result = audit_exports(spark, folder)
    return review_payload(result, explain_findings(result))


def grade_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit's findings with their explanations as a review request, and a verdict on them."""
    result = audit_exports(spark, folder)
    return grade_audit(result, findings=explain_findings(result))


# Approximate views ----------------------------------------------------------------

def approx_top_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent values of the high-cardinality text columns with approximate shares."""
    return approx_top_values(exports(spark, folder), TOP_VALUE_COLUMNS)


def quick_skew_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant shares estimated from a uniform sample."""
    return quick_skew_estimate(exports(spark, folder), SKEW_SAMPLE_COLUMNS).drop("sample_rows")


# Disparities over groups -------------------------------------------------------------

def outcome_gap_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each protected column's approval gap per UTC month of submission."""
    df = exports(spark, folder)
    return grouped_outcome_gaps(df, {"month": utc_month(F.col("submitted_at"))}, PROTECTED, TARGET).select(
        "month", "column_name", "n_rows", "n_values", "outcome_gap"
    )


def outcome_gap_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The gender approval gap within every branch."""
    df = exports(spark, folder)
    return grouped_outcome_gaps(df, ["branch_code"], ["gender"], TARGET).select(
        "branch_code", "n_rows", "n_values", "dominant_share", "outcome_gap"
    )


def intersectional_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Approval rate and share of every gender and age-band combination."""
    return intersectional_outcome_rates(exports(spark, folder), "gender", "age_band", TARGET)


def unexplained_outcome_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Approval gaps of protected groups that remain among applications of the same credit grade and product."""
    return unexplained_outcome_gaps(exports(spark, folder), [*PROTECTED, "has_disability"], ["credit_grade", "product"], TARGET)


def hidden_disadvantaged_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of protected attributes that are approved less often than every broader group."""
    return disadvantaged_groups(exports(spark, folder), [*PROTECTED, "has_disability"], TARGET)


def protected_attribute_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Guesses of each protected attribute of later applications from columns that stay when it is dropped.

    The share guessed right by attribute is stored as a report, beside that of the most frequent value.
    """
    current = current_decisions(exports(spark, folder)).select("application_id", *PROTECTED, *LEAKING, "submitted_at")
    later = F.unix_micros("submitted_at") >= LEARNED_UNTIL
    guesses = guess_attributes(current.where(~later), current.where(later), "application_id", PROTECTED, LEAKING).checkpoint(eager=True)
    leakage_report(guesses).write.parquet(f"{store_for(spark, 'leakage_reports', folder, TABLE)}/{uuid.uuid4().hex}")
    return guesses


def audit_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every export batch audited on its own, with the risk levels of the batch before."""
    return audit_drift(exports(spark, folder), "batch_id", TARGET)


# Durable tables --------------------------------------------------------------------------

def ingest_loan_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into the decisions table, dropping exact repeats."""
    table = store_for(spark, "decision_batches", folder, TABLE)
    return ingest_decisions(spark, exports(spark, folder), table)


def current_loan_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exports into the current table: latest version per application."""
    table, rows = store_for(spark, "latest_decisions", folder, TABLE), exports(spark, folder)
    compact_current(spark, table, rows.schema, MOST_PARTS)
    return apply_pending_batches(spark, rows, table)


def audit_loan_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Full audit of the current decisions, outcome approved; the ranked findings are stored."""
    current = current_loan_decisions(spark, folder)
    result = audit(current, target=TARGET)
    out = f"{store_for(spark, 'loan_findings', folder, TABLE)}/{uuid.uuid4().hex}"
    result.findings.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
