"""Cramér's V with columns of free text, against the dense table and a plain count."""

import math
import random
from collections import Counter

import pytest

from skewaudit.operators.association import cramers_v_from_counts, pair_counts


def plain_v(rows, a, b):
    cells = Counter((row[a], row[b]) for row in rows if row[a] is not None and row[b] is not None)
    n = sum(cells.values())
    r, c = Counter(), Counter()
    for (x, y), k in cells.items():
        r[x] += k
        c[y] += k
    if min(len(r), len(c)) < 2:
        return n, 0.0
    chi2 = sum((cells[x, y] - r[x] * c[y] / n) ** 2 / (r[x] * c[y] / n) for x in r for y in c)
    return n, math.sqrt(chi2 / (n * (min(len(r), len(c)) - 1)))


@pytest.fixture(scope="module")
def rows():
    """A skewed note whose other values are mostly unique, one that mostly repeats, and two columns linked with them."""
    pick = random.Random(4)
    found = []
    for k in range(400):
        rare = k % 4 == 0
        note = (f"note {k}" if k % 3 else f"note {k // 40}") if rare else "none"
        found.append((k % 2, note if k % 17 else None, "x" if rare else pick.choice("xy"), pick.choice(["p", "q", "r", None]), f"name {k // 3}"))
    return found


@pytest.mark.parametrize("wide", [[], ["note"], ["note", "name"], ["note", "name", "a", "b"]])
def test_free_text_counted_apart_gives_the_same_v(spark, rows, wide):
    df = spark.createDataFrame(rows, "part int, note string, a string, b string, name string")
    columns = ["a", "note", "b", "name"]
    found = {(row.column_a, row.column_b): row for row in cramers_v_from_counts(pair_counts(df, columns, wide)).collect()}
    places = {"note": 1, "a": 2, "b": 3, "name": 4}
    assert set(found) == {(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]}
    for (a, b), row in found.items():
        n, v = plain_v(rows, places[a], places[b])
        assert row.n_rows == n and row.cramers_v == pytest.approx(v, abs=0.00051)


def test_each_scope_is_counted_on_its_own(spark, rows):
    df = spark.createDataFrame(rows, "part int, note string, a string, b string, name string")
    counts = pair_counts(df, ["a", "note"], ["note"], scope=["part"])
    found = {row.part: row.cramers_v for row in cramers_v_from_counts(counts, ["part", "column_a", "column_b"]).collect()}
    assert found == {part: pytest.approx(plain_v([row for row in rows if row[0] == part], 1, 2)[1], abs=0.00051) for part in (0, 1)}


def test_rows_with_a_value_of_their_own_are_counted_together(spark):
    rows = [("common", "x")] * 900 + [(f"own {k}", "xy"[k % 2]) for k in range(300)]
    counts = pair_counts(spark.createDataFrame(rows, "note string, a string"), ["note", "a"], ["note"])
    assert sorted((row.value_a, row.value_b, row.alone, row.n) for row in counts.collect() if row.alone) == [(None, "x", True, 150), (None, "y", True, 150)]
    assert counts.count() == 3
