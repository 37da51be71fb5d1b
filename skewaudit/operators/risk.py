"""Risk levels of findings and their ordering.

The base level combines four facts about a column, first match wins:

* not biased: LOW, whatever its gap or p-value;
* sensitive, significant and an outcome gap of at least 0.20: CRITICAL;
* sensitive, or significant with a gap of at least 0.15: HIGH;
* otherwise MEDIUM.

A column that compounds with another biased column is raised one level,
once, however many partners it has, and never above CRITICAL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Risk labels from lowest to highest; a label's index is its score.
RISK_LEVELS: tuple[str, ...] = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
CRITICAL_GAP = 0.20
HIGH_GAP = 0.15


def base_risk(biased: Column, significant: Column, gap: Column, sensitive: Column) -> Column:
    sig = F.coalesce(significant, F.lit(False))
    return (
        F.when(~F.coalesce(biased, F.lit(False)), F.lit("LOW"))
        .when(sensitive & sig & (gap >= F.lit(CRITICAL_GAP)), F.lit("CRITICAL"))
        .when(sensitive | (sig & (gap >= F.lit(HIGH_GAP))), F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
    )


def risk_score(level: Column) -> Column:
    """0 for LOW up to 3 for CRITICAL; an unknown label scores 0."""
    pos = F.array_position(F.array(*[F.lit(x) for x in RISK_LEVELS]), level).cast("int")
    return F.greatest(F.coalesce(pos - 1, F.lit(0)), F.lit(0))


def upgraded_risk(level: Column, compounds: Column) -> Column:
    """One level up when ``compounds`` is true, capped at CRITICAL."""
    score = F.least(risk_score(level) + compounds.cast("int"), F.lit(len(RISK_LEVELS) - 1))
    return F.element_at(F.array(*[F.lit(x) for x in RISK_LEVELS]), score + 1)


def rank_findings(findings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: final risk descending, then severity descending, ties in audit order.

    The window is partitioned by the audit scope, so each partition holds one
    audit's findings: one row per audited column.
    """
    w = Window.partitionBy(*[F.col(f"`{s}`") for s in scope]).orderBy(
        F.desc("_score"), F.desc("severity"), F.asc("position")
    )
    return (
        findings.withColumn("_score", risk_score(F.col("risk_level")))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .drop("_score")
    )
