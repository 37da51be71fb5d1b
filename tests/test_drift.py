"""Audits of many parts at once against one audit per part."""

import random

import pytest

from skewaudit import audit
from skewaudit.operators.drift import audit_drift, audit_tables

LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


@pytest.fixture(scope="module")
def batches(spark):
    """Four batches; a gender grows more frequent and a title follows it. One batch has a single row."""
    pick = random.Random(1)
    rows = [(7, "f", "Ms", None, "only", 1)]
    for batch, share in ((2, 0.5), (5, 0.8), (9, 0.95)):
        for k in range(200):
            gender = "m" if pick.random() < share else "f"
            rows.append((batch, gender, {"m": "Mr", "f": "Ms"}[gender], pick.choice(["a", None]), f"note {k}", int(pick.random() < (0.8 if gender == "m" else 0.3))))
    return spark.createDataFrame(rows, "batch long, gender string, title string, gap string, note string, approved int")


def test_each_batch_equals_its_own_audit(batches):
    found = {(row.batch, row.column_name): row for row in audit_drift(batches, "batch", "approved").collect()}
    columns = ["gender", "title", "gap", "note"]
    assert set(found) == {(batch, name) for batch in (2, 5, 7, 9) for name in columns}
    before = {}
    for batch in (2, 5, 7, 9):
        own = audit(batches.where(f"batch = {batch}"), target="approved", columns=columns).findings
        for row in own.collect():
            drift = found[batch, row.column_name]
            assert (drift.biased, drift.outcome_gap, drift.risk_level) == (row.biased, row.outcome_gap, row.risk_level)
            last = before.get(row.column_name)
            assert drift.previous_risk_level == last
            assert drift.risk_rose == (last is not None and LEVELS.index(row.risk_level) > LEVELS.index(last))
            before[row.column_name] = row.risk_level
    assert found[7, "gap"].n_rows == 1 and not found[7, "gap"].biased and found[7, "gap"].outcome_gap == 0.0
    assert found[5, "gender"].risk_rose


def test_tables_are_ranked_together(spark, batches):
    text = "a long text of more than sixty-four characters that is stored as a hash only, "
    notes = spark.createDataFrame([(text + "one", "x")] * 9 + [(text + "two", "y")], "body string, mark string")
    numbers = spark.createDataFrame([(0.5,)], "value double")
    found = audit_tables({"zeta": notes, "batches": batches, "numbers": numbers, "alpha": notes.select("mark")}).orderBy("risk_rank").collect()
    ranked = [(row.table_name, row.column_name, row.dominant_share, row.risk_level) for row in found]
    assert ranked[:4] == [
        ("batches", "gender", found[0].dominant_share, "CRITICAL"), ("zeta", "body", 0.9, "HIGH"), ("zeta", "mark", 0.9, "HIGH"), ("batches", "title", found[3].dominant_share, "HIGH"),
    ]
    assert ("alpha", "mark", 0.9, "MEDIUM") in ranked and [row.risk_rank for row in found] == list(range(1, len(found) + 1))
    assert {row[0] for row in ranked} == {"alpha", "batches", "zeta"}
    assert audit_tables({"numbers": numbers}).collect() == []
