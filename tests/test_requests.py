"""The audit request queue on small tables: every request ends with a status row, and a rerun does nothing."""

from datetime import datetime

import pytest

from skewaudit.operators.cells import count_cells, count_cells_by_outcome


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("queue")
    rows = [("f" if k % 10 else "m", "Ms" if k % 10 else "Mr", k % 3, k % 2) for k in range(60)]
    spark.createDataFrame(rows, "sex string, title string, class int, Survived int").write.parquet(f"{root}/voyage_manifest.parquet")
    spark.createDataFrame([(0.5,)], "interview_score double").write.parquet(f"{root}/candidate_screenings.parquet")
    texts = {1: "sex,sex,ok\n" + "".join(f"{'f' if k % 10 else 'm'},{k},{k % 2}\n" for k in range(30)), 2: "sex,ok\n", 3: ""}
    spark.createDataFrame(list(texts.items()), "upload_id long, content string").write.parquet(f"{root}/csv_uploads.parquet")
    asked = [
        (10, "voyage_manifest", None, "Survived", None, None), (11, "voyage_manifest", None, "(none)", ["title", "title", "absent"], 0.95),
        (12, "candidate_screenings", None, None, None, None), (13, "loan_decisions", None, None, None, None), (14, "upload", 1, "ok", None, None),
        (15, "upload", 2, None, None, None), (16, "upload", 3, None, None, None), (17, "upload", 99, None, None, None), (18, "no such table", None, None, None, None),
    ]
    day = datetime(2024, 1, 1)
    schema = "request_id long, dataset string, upload_id long, target_col string, ignore_cols array<string>, bias_threshold double, requested_at timestamp, requested_by string"
    spark.createDataFrame([(*row, day, "x") for row in asked], schema).write.parquet(f"{root}/audit_requests.parquet")
    return str(root)


def test_cells_of_several_outcomes_are_those_of_each(spark):
    rows = [("f" if k % 3 else None, "x" if k % 5 else "y", None if k % 7 == 0 else k % 2, k) for k in range(40)]
    table = spark.createDataFrame(rows, "sex string, grade string, ok int, k int")
    columns = ["sex", "grade", "k"]
    found = count_cells_by_outcome(table, columns, ["ok", "grade"])
    for target in (None, "ok", "grade"):
        one = count_cells(table, [c for c in columns if c != target], target)
        own = found.where(found["target_key"] == (target or "")).select(*one.columns)
        assert sorted(map(repr, own.collect())) == sorted(map(repr, one.collect()))
