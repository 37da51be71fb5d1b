"""Column expressions shared by the audit operators.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so the work stays inside whole-stage code generation.
"""

from skewaudit.functions.keywords import (
    DEFAULT_IGNORE,
    NOT_SENSITIVE_REASON,
    SENSITIVE_KEYWORDS,
    matched_keyword,
    sensitive_reason,
)
from skewaudit.functions.rounding import rnd
from skewaudit.functions.stats import chi2_upper_tail
from skewaudit.functions.text import as_text, is_missing, numeric_outcome, utc_day, utc_month

__all__ = [
    "DEFAULT_IGNORE",
    "NOT_SENSITIVE_REASON",
    "SENSITIVE_KEYWORDS",
    "as_text",
    "chi2_upper_tail",
    "is_missing",
    "matched_keyword",
    "numeric_outcome",
    "rnd",
    "sensitive_reason",
    "utc_day",
    "utc_month",
]
