"""skewaudit: bias audits of large tables on Apache Spark.

Given a DataFrame and an optional outcome column, the audit picks the
categorical and potentially sensitive columns, measures their skew, missing
values and outcome gaps, tests them against the outcome, finds skewed
columns that reinforce each other, and returns a ranked table of findings.
"""

from skewaudit.operators.audit import AuditResult, audit, audit_summary

__all__ = ["AuditResult", "audit", "audit_summary"]
