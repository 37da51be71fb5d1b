"""The risk decision table and the compounding upgrade."""

import itertools

import pytest
from pyspark.sql import functions as F

from skewaudit.operators.risk import base_risk, upgraded_risk


def expected(biased, significant, gap, sensitive):
    if not biased:
        return "LOW"
    sig = bool(significant)
    if sensitive and sig and gap >= 0.20:
        return "CRITICAL"
    if sensitive or (sig and gap >= 0.15):
        return "HIGH"
    return "MEDIUM"


def test_truth_table(spark):
    gaps = [0.0, 0.1499, 0.15, 0.1999, 0.2, 0.9]
    rows = list(itertools.product([True, False], [True, False, None], gaps, [True, False]))
    df = spark.createDataFrame(rows, "biased boolean, significant boolean, gap double, sensitive boolean")
    out = df.select("*", base_risk(F.col("biased"), F.col("significant"), F.col("gap"), F.col("sensitive")).alias("r"))
    for r in out.collect():
        assert r["r"] == expected(r["biased"], r["significant"], r["gap"], r["sensitive"])


@pytest.mark.parametrize(
    "level,compounds,after",
    [("LOW", True, "MEDIUM"), ("MEDIUM", True, "HIGH"), ("HIGH", True, "CRITICAL"), ("CRITICAL", True, "CRITICAL"),
     ("HIGH", False, "HIGH"), ("bogus", True, "MEDIUM")],
)
def test_upgrade_once_and_capped(spark, level, compounds, after):
    df = spark.createDataFrame([(level, compounds)], "level string, compounds boolean")
    assert df.select(upgraded_risk(F.col("level"), F.col("compounds")).alias("r")).first()["r"] == after
