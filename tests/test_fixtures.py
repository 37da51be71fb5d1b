"""The audit on small hand-built tables with known answers."""

import pytest

from skewaudit import audit
from skewaudit.operators.association import cramers_v
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import select_columns
from skewaudit.operators.measures import column_measures, value_distribution
from skewaudit.operators.profile import missing_rate, missing_summary


def rows_of(findings):
    return {r["column_name"]: r for r in findings.collect()}


@pytest.fixture(scope="module")
def associated(spark):
    pairs = [("male", 0)] * 50 + [("male", 1)] * 10 + [("female", 0)] * 5 + [("female", 1)] * 35
    data = [(s, v, i % 3 + 1, 5.0 + 5 * i, i) for i, (s, v) in enumerate(pairs)]
    return spark.createDataFrame(data, "Sex string, Survived bigint, Pclass bigint, Fare double, PassengerId bigint")


def test_associated_but_balanced(associated):
    f = rows_of(audit(associated, target="Survived").findings)
    assert list(f) == ["Sex", "Pclass"] or set(f) == {"Sex", "Pclass"}
    sex, pclass = f["Sex"], f["Pclass"]
    assert sex["position"] == 1 and pclass["position"] == 2
    assert sex["dominant_share"] == 0.6 and sex["imbalance_ratio"] == 1.5
    assert sex["outcome_gap"] == 0.708
    assert sex["statistic"] == pytest.approx(45.8333, abs=1e-4)
    assert sex["p_value"] == 0.0 and sex["significant"] is True
    assert sex["risk_level"] == "LOW"
    assert pclass["dominant_share"] == 0.34 and pclass["imbalance_ratio"] == 1.03
    assert pclass["statistic"] == pytest.approx(0.2611, abs=1e-4)
    assert pclass["p_value"] == 0.87762 and pclass["outcome_gap"] == 0.061


def test_selection_skips_floats_and_identifiers(associated):
    names = [c.name for c in select_columns(associated)]
    assert names[0] == "Sex" and "Pclass" in names
    assert "Fare" not in names and "PassengerId" not in names


def test_compounding_pair(spark):
    rows = [("male", "Mr", 0)] * 150 + [("male", "Mr", 1)] * 20 + [("female", "Mrs", 0)] * 5 + [("female", "Mrs", 1)] * 25
    df = spark.createDataFrame(rows, "Sex string, Title string, Survived bigint")
    result = audit(df, target="Survived")
    f = rows_of(result.findings)
    assert f["Sex"]["compounding_with"][0]["column_name"] == "Title"
    assert f["Title"]["compounding_with"][0]["column_name"] == "Sex"
    assert f["Sex"]["compounding_with"][0]["cramers_v"] == 1.0
    assert f["Sex"]["statistic"] == pytest.approx(70.8553, abs=1e-4)
    assert f["Sex"]["severity"] == 0.15 and f["Sex"]["imbalance_ratio"] == 5.67
    assert f["Sex"]["risk_level"] == "CRITICAL"
    assert f["Title"]["base_risk"] == "HIGH" and f["Title"]["risk_level"] == "CRITICAL"
    assert f["Sex"]["rank"] == 1 and f["Title"]["rank"] == 2


def test_default_ignores_and_sensitive_without_target(spark):
    rows = [(f"n{i}", f"t{i}", f"c{i}", i, s, v) for i, (s, v) in enumerate([("male", 0)] * 40 + [("male", 1)] * 10 + [("female", 1)] * 10)]
    df = spark.createDataFrame(rows, "Name string, Ticket string, Cabin string, PassengerId bigint, Sex string, Survived bigint")
    f = rows_of(audit(df, target="Survived").findings)
    assert list(f) == ["Sex"]
    assert f["Sex"]["outcome_gap"] == 0.8
    assert f["Sex"]["statistic"] == pytest.approx(20.535, abs=1e-3)
    assert f["Sex"]["p_value"] == 0.00001 and f["Sex"]["risk_level"] == "CRITICAL"


def test_extra_ignore_and_no_target(spark):
    rows = [(f"n{i}", s, d) for i, (s, d) in enumerate([("male", "A")] * 20 + [("male", "B")] * 10 + [("female", "B")] * 10)]
    df = spark.createDataFrame(rows, "Name string, Sex string, Deck string")
    f = rows_of(audit(df, ignore=["Deck"]).findings)
    assert list(f) == ["Sex"]
    s = f["Sex"]
    assert s["dominant_share"] == 0.75 and s["p_value"] is None and s["outcome_gap"] == 0.0
    assert s["risk_level"] == "HIGH"


def test_unbalanced_counts_not_significant(spark):
    counts = {("female", "a", 0): 2, ("female", "a", 1): 2, ("female", "b", 0): 1, ("female", "b", 1): 5,
              ("male", "a", 0): 42, ("male", "a", 1): 43, ("male", "b", 0): 45, ("male", "b", 1): 60}
    rows = [k for k, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "Sex string, Balanced string, Survived bigint")
    f = rows_of(audit(df, target="Survived").findings)
    assert f["Sex"]["p_value"] == 0.5143 and f["Sex"]["outcome_gap"] == 0.158 and f["Sex"]["risk_level"] == "HIGH"
    assert f["Balanced"]["risk_level"] == "LOW"
    assert all(r["compounding_with"] == [] for r in f.values())


def test_independent_two_by_two(spark):
    counts = {("a", 0): 86, ("a", 1): 93, ("b", 0): 108, ("b", 1): 113}
    df = spark.createDataFrame([k for k, n in counts.items() for _ in range(n)], "x string, y bigint")
    m = column_measures(count_cells(df, ["x"], "y")).first()
    assert m["p_value"] == 0.94946 and m["significant"] is False


def test_cramers_v_cases(spark):
    counts = {("x", "p"): 121, ("x", "q"): 120, ("y", "p"): 147, ("y", "q"): 112}
    weak = spark.createDataFrame([k for k, n in counts.items() for _ in range(n)], "a string, b string")
    assert cramers_v(weak, ["a", "b"]).first()["cramers_v"] == 0.066
    same = spark.createDataFrame([("x", "x")] * 50 + [("y", "y")] * 50, "a string, b string")
    assert cramers_v(same, ["a", "b"]).first()["cramers_v"] == 1.0
    const = spark.createDataFrame([("x", "p")] * 10 + [("x", "q")] * 10, "a string, b string")
    assert cramers_v(const, ["a", "b"]).first()["cramers_v"] == 0.0


def test_one_category_has_no_test_but_is_biased(spark):
    df = spark.createDataFrame([("a", 0)] * 5 + [("a", 1)] * 5, "x string, y bigint")
    m = column_measures(count_cells(df, ["x"], "y")).first()
    assert m["p_value"] is None and m["biased"] is True and m["imbalance_ratio"] == 1.0


def test_shares_exclude_nulls_and_missing_rates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    dist = {r["value"]: r["share"] for r in value_distribution(count_cells(df, ["x"])).collect()}
    assert dist == {"a": pytest.approx(2 / 3), "b": pytest.approx(1 / 3)}
    assert missing_rate(df).first()["missing_rate"] == 0.25
    nums = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "x double")
    assert missing_rate(nums).first()["missing_rate"] == 0.5
    assert missing_summary(nums).first()["missing_pct"] == 50.0


def test_nothing_eligible_gives_empty_findings(spark):
    codes = spark.createDataFrame([(i,) for i in range(100)], "code bigint")
    assert select_columns(codes) == []
    fares = spark.createDataFrame([(1.5 * i,) for i in range(40)], "Fare double")
    result = audit(fares)
    assert result.findings.count() == 0
    assert "risk_level" in result.findings.columns


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([("a",)] * 7 + [("b",)] * 3, "x string")
    m = column_measures(count_cells(df, ["x"])).first()
    assert m["biased"] is False and m["dominant_share"] == 0.7
    df2 = spark.createDataFrame([("a",)] * 8 + [("b",)] * 2, "x string")
    m2 = column_measures(count_cells(df2, ["x"])).first()
    assert m2["biased"] is True and m2["severity"] == 0.1 and m2["imbalance_ratio"] == 4.0
