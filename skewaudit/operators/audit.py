"""The full audit of one table.

Steps, with the Spark work each one costs:

1. select columns: one aggregate-only scan of the integer and boolean columns
   (plus an exact count for the few small integer columns);
2. count cells: one scan of the audited columns and the outcome, one shuffle
   of partial counts; the cells are checkpointed because every later step
   reads them;
3. measure: distribution, skew, outcome gap, missing rate and the test, all
   from the cells;
4. compound: one scan of the biased columns only, when at least two are
   biased, for Cramér's V of every pair;
5. finish: partners, raised risk and rank, one row per audited column.

Only column names and per-column figures reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.functions.keywords import DEFAULT_IGNORE, SENSITIVE_KEYWORDS
from skewaudit.operators.association import (
    DEFAULT_V_THRESHOLD,
    PAIR_SCHEMA,
    WIDE_VALUES,
    compounding_partners,
    compounding_pairs,
)
from skewaudit.operators.cells import count_cells, empty_cells
from skewaudit.operators.columns import AuditColumn, audit_column_names, columns_frame
from skewaudit.operators.measures import DEFAULT_THRESHOLD, column_measures, outcome_rates, value_distribution
from skewaudit.operators.risk import base_risk, rank_findings, risk_score, upgraded_risk
from skewaudit.session import checkpoint_root

NO_TARGET_TEXTS = ("", "(none)")

FINDINGS_SCHEMA = (
    "column_name string, position int, sensitive boolean, sensitive_reason string, biased boolean, "
    "dominant_value string, dominant_share double, imbalance_ratio double, severity double, "
    "missing_rate double, outcome_gap double, statistic double, dof bigint, p_value double, "
    "significant boolean, note string, base_risk string, risk_level string, "
    "compounding_with array<struct<column_name:string,cramers_v:double>>, explanation string, rank int"
)


def resolve_target(df: DataFrame, target: str | None) -> tuple[str | None, str]:
    """``(target, status)`` with status ``none``, ``found`` or ``missing``.

    A null, empty or ``(none)`` target means no target. The name must match
    a column exactly, case included.
    """
    if target is None or target in NO_TARGET_TEXTS:
        return None, "none"
    if target in df.columns:
        return target, "found"
    return target, "missing"


def test_note(status: str) -> F.Column:
    """Human-readable outcome of the independence test."""
    if status == "none":
        return F.lit("No outcome column chosen, so no test.")
    if status == "missing":
        return F.lit("The outcome column is not in the table, so no test.")
    p = F.col("p_value")
    return (
        F.when(p.isNull(), F.lit("Too few categories on one side to test."))
        .when(
            F.col("significant"),
            F.format_string("p=%s: associated with the outcome beyond chance (significant at 0.05).", p.cast("string")),
        )
        .otherwise(F.format_string("p=%s: no association beyond chance at 0.05.", p.cast("string")))
    )


@dataclass
class AuditResult:
    """Everything one audit produced. ``findings`` is the ranked table."""

    findings: DataFrame
    columns: DataFrame
    cells: DataFrame
    measures: DataFrame
    pairs: DataFrame
    target: str | None
    target_status: str
    n_columns: int = 0

    def distribution(self) -> DataFrame:
        return value_distribution(self.cells)

    def outcome_rates(self) -> DataFrame:
        return outcome_rates(self.cells)

    def summary(self) -> DataFrame:
        return audit_summary(self.findings)


def audit_summary(findings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Counts of analysed, biased, balanced and CRITICAL columns, one row per audit."""
    sc = [F.col(f"`{s}`") for s in scope]
    aggs = [
        F.count(F.lit(1)).alias("n_analysed"),
        F.count_if(F.col("biased")).alias("n_biased"),
        F.count_if(~F.col("biased")).alias("n_balanced"),
        F.count_if(F.col("risk_level") == "CRITICAL").alias("n_critical"),
        F.count_if(F.col("risk_level") == "HIGH").alias("n_high"),
        F.count_if(F.col("sensitive")).alias("n_sensitive"),
    ]
    if scope:
        return findings.groupBy(*sc).agg(*aggs)
    return findings.agg(*aggs)


def audit(
    df: DataFrame,
    target: str | None = None,
    ignore: Iterable[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    v_threshold: float = DEFAULT_V_THRESHOLD,
    default_ignore: Iterable[str] = DEFAULT_IGNORE,
    keywords: Sequence[str] = SENSITIVE_KEYWORDS,
    columns: Sequence[str] | None = None,
) -> AuditResult:
    """Audit ``df`` for bias against an optional outcome column.

    Returns the ranked findings, one row per audited column. A table with no
    eligible column gives an empty findings table with the full schema.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    tgt, status = resolve_target(df, target)
    chosen: list[AuditColumn] = audit_column_names(
        df, target=tgt, ignore=ignore, default_ignore=default_ignore, keywords=keywords, columns=columns
    )
    cols_df = columns_frame(spark, chosen)
    names = [c.name for c in chosen]
    use_target = tgt if status == "found" else None
    if not names:
        empty = spark.createDataFrame([], FINDINGS_SCHEMA)
        return AuditResult(
            empty, cols_df, empty_cells(spark), spark.createDataFrame([], "column_name string"),
            spark.createDataFrame([], "column_a string, column_b string, cramers_v double"), tgt, status,
            len(df.columns),
        )
    needed = names + ([use_target] if use_target and use_target not in names else [])
    source = df.select(*[F.col(f"`{c}`") for c in needed])
    cells = count_cells(source, names, use_target).checkpoint(eager=True)
    # One row per column, read twice (biased names now, findings later), so it
    # is materialised once rather than derived from the cells twice.
    measures = column_measures(cells, threshold=threshold).checkpoint(eager=True)
    n_values = {r["column_name"]: r["n_values"] for r in measures.where("biased").select("column_name", "n_values").collect()}
    biased = [n for n in names if n in n_values]
    if len(biased) >= 2:
        wide = [n for n in biased if n_values[n] > WIDE_VALUES]
        pairs = compounding_pairs(source, biased, v_threshold, wide).checkpoint(eager=True)
    else:
        pairs = spark.createDataFrame([], "column_a string, column_b string, cramers_v double")
    partners = compounding_partners(pairs, cols_df.select("column_name", "position"))
    findings = assemble_findings(cols_df, measures, partners, status)
    return AuditResult(rank_findings(findings), cols_df, cells, measures, pairs, tgt, status, len(df.columns))


def assemble_findings(cols_df: DataFrame, measures: DataFrame, partners: DataFrame, status: str, scope: Sequence[str] = ()) -> DataFrame:
    """Join the per-column pieces into findings with base and final risk (unranked)."""
    joined = cols_df.join(measures, [*scope, "column_name"], "left").join(
        partners.drop("position"), [*scope, "column_name"], "left"
    )
    base = base_risk(F.col("biased"), F.col("significant"), F.col("outcome_gap"), F.col("sensitive"))
    compounds = F.size("compounding_with") > 0
    return (
        joined.withColumn("compounding_with", F.col("partners"))
        .withColumn("note", test_note(status))
        .withColumn("base_risk", base)
        .withColumn("risk_level", upgraded_risk(F.col("base_risk"), compounds))
        .withColumn("explanation", F.lit(None).cast("string"))
        .select(
            *[F.col(f"`{s}`") for s in scope],
            "column_name",
            "position",
            "sensitive",
            "sensitive_reason",
            "biased",
            "dominant_value",
            "dominant_share",
            "imbalance_ratio",
            "severity",
            "missing_rate",
            "outcome_gap",
            "statistic",
            "dof",
            "p_value",
            "significant",
            "note",
            "base_risk",
            "risk_level",
            "compounding_with",
            "explanation",
        )
    )


__all__ = [
    "AuditResult",
    "FINDINGS_SCHEMA",
    "PAIR_SCHEMA",
    "assemble_findings",
    "audit",
    "audit_summary",
    "resolve_target",
    "risk_score",
]
