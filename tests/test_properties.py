"""Properties that must hold for any input: order and partitioning do not
matter, V is symmetric and bounded, the corrected statistic never exceeds the
plain one, and the sparse statistic equals a dense brute-force sum."""

import itertools
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skewaudit.operators.association import cramers_v
from skewaudit.operators.cells import count_cells
from skewaudit.operators.measures import column_measures

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["p", "q", "r", None]), st.sampled_from([0, 1, None])),
    min_size=1,
    max_size=60,
)


def dense_chi2(pairs, correction):
    cnt = Counter(pairs)
    rows = sorted({a for a, _ in pairs})
    cols = sorted({b for _, b in pairs})
    n = len(pairs)
    if len(rows) < 2 or len(cols) < 2:
        return None
    r = {x: sum(v for (a, _), v in cnt.items() if a == x) for x in rows}
    c = {y: sum(v for (_, b), v in cnt.items() if b == y) for y in cols}
    total = 0.0
    for x, y in itertools.product(rows, cols):
        e = r[x] * c[y] / n
        d = abs(cnt.get((x, y), 0) - e)
        if correction and len(rows) == 2 and len(cols) == 2:
            d = max(d - 0.5, 0.0)
        total += d * d / e
    return total


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_sparse_statistic_equals_dense_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string, t int")
    one = column_measures(count_cells(df.coalesce(1), ["x"], "y")).first()
    many = column_measures(count_cells(df.repartition(7), ["x"], "y")).first()
    assert one["p_value"] == many["p_value"] and one["dominant_share"] == many["dominant_share"]
    pairs = [(a, b) for a, b, _ in rows if a is not None and b is not None]
    want = dense_chi2(pairs, correction=True)
    if want is None:
        assert one["statistic"] is None
    else:
        assert math.isclose(one["statistic"], want, rel_tol=1e-9, abs_tol=1e-9)
        plain = dense_chi2(pairs, correction=False)
        assert want <= plain + 1e-9


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_cramers_v_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string, t int")
    ab = cramers_v(df, ["x", "y"]).first()["cramers_v"]
    ba = cramers_v(df, ["y", "x"]).first()["cramers_v"]
    assert ab == ba and 0.0 <= ab <= 1.0
