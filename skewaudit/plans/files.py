"""A reviewed audit of CSV files, from their path to the verdict."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skewaudit.operators.audit import AuditResult, audit
from skewaudit.operators.report import explain_findings, grade_audit
from skewaudit.sources.csv_files import read_csv


@dataclass
class ReviewedAudit:
    """An audit with an explanation of each biased column in ``findings``, and the ``review`` of all of it."""

    audit: AuditResult
    findings: DataFrame
    review: DataFrame


def audit_csv_file(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    ignore: Iterable[str] = (),
    explainer: Callable[[str], str] | None = None,
    grader: Callable[[str], str] | None = None,
) -> ReviewedAudit:
    """Read the CSV files at ``path`` with inferred types, audit them, explain the biased columns and have it all reviewed.

    ``explainer`` writes an explanation for a request text and ``grader`` a verdict; without them,
    a template and fixed rules do. A failed explanation leaves a message on its own row only, and
    the review finds it. The typed rows are stored once, since each step of the audit reads them.
    """
    table = read_csv(spark, path).checkpoint(eager=True)
    result = audit(table, target=target, ignore=ignore)
    findings = explain_findings(result, explainer)
    return ReviewedAudit(result, findings, grade_audit(result, grader, findings))
