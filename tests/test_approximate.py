"""Approximate jobs against exact counts computed by brute force."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skewaudit.operators.distribution import approx_top_values, quick_skew_estimate
from skewaudit.operators.profile import approx_column_cardinality, column_cardinality
from skewaudit.plans import decisions


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "loan_decisions.parquet"))


def test_cardinality_estimates_are_close_and_exact_when_small(exports):
    exact = {r["column_name"]: r["n_distinct"] for r in column_cardinality(exports).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in approx_column_cardinality(exports).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        if n <= 20:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.05 * n, name


def test_top_values_bounds(exports):
    cols = ["branch_code", "applicant_name", "reviewer_note"]
    got = {(r["column_name"], r["value"]): r["approx_share"] for r in approx_top_values(exports, cols).collect()}
    rows = exports.select(*cols).collect()
    for c in cols:
        values = [r[c] for r in rows if r[c] is not None]
        counts = Counter(values)
        for v, n in counts.items():
            share = n / len(values)
            if share >= 0.01:
                assert (c, v) in got and abs(got[(c, v)] - share) <= 0.1 * share
            if share < 0.005:
                assert (c, v) not in got
    assert ("branch_code", "BR00001") in got


def test_sample_estimate_within_one_point(spark, exports):
    cols = list(decisions.SKEW_SAMPLE_COLUMNS)
    est = {r["column_name"]: r["est_share"] for r in quick_skew_estimate(exports, cols).collect()}
    for c in cols:
        counts = exports.where(F.col(c).isNotNull()).groupBy(c).count().collect()
        true = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
        assert abs(est[c] - true) <= 0.01, c
