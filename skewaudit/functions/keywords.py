"""Name-based tagging of protected attributes.

A column is sensitive when its lower-cased name contains one of the keywords
as a plain substring, so ``page_id`` and ``language`` are tagged too. The
match is deliberately loose: a false alarm costs a closer look, a miss can
hide a legal risk.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that mark a protected attribute, in alphabetical order.
SENSITIVE_KEYWORDS: tuple[str, ...] = (
    "age",
    "caste",
    "color",
    "colour",
    "diagnosis",
    "disability",
    "ethnic",
    "ethnicity",
    "gender",
    "marital",
    "nation",
    "nationality",
    "orientation",
    "pregnant",
    "race",
    "religion",
    "salary",
    "sex",
)

# Column names skipped by default: identifiers and free text of passenger-style tables.
DEFAULT_IGNORE: tuple[str, ...] = ("Cabin", "ID", "Name", "PassengerId", "Ticket", "id", "index")

# Reason texts shown next to each column. The sensitive one is a format with the
# column name as written and the matched keyword.
SENSITIVE_REASON_FORMAT = "'%s' matches protected attribute '%s'. Bias here may have legal/ethical implications."
NOT_SENSITIVE_REASON = "Standard feature — no protected-attribute match."


def matched_keyword(name: Column, keywords: Iterable[str] = SENSITIVE_KEYWORDS) -> Column:
    """The longest keyword contained in ``lower(name)``, ties alphabetical; null if none."""
    kws = sorted(set(keywords), key=lambda k: (-len(k), k))
    lowered = F.lower(name)
    hits = F.filter(F.array(*[F.lit(k) for k in kws]), lambda k: F.contains(lowered, k))
    return F.get(hits, 0)


def sensitive_reason(name: Column, keyword: Column) -> Column:
    """Reason text for a tag produced by :func:`matched_keyword`."""
    return F.when(keyword.isNull(), F.lit(NOT_SENSITIVE_REASON)).otherwise(
        F.format_string(SENSITIVE_REASON_FORMAT, name, keyword)
    )


def keyword_of(name: str, keywords: Iterable[str] = SENSITIVE_KEYWORDS) -> str | None:
    """Plain-Python twin of :func:`matched_keyword` for schema-level decisions."""
    lowered = name.lower()
    hits = [k for k in keywords if k in lowered]
    if not hits:
        return None
    return sorted(hits, key=lambda k: (-len(k), k))[0]
