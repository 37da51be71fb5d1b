"""Reading CSV files as typed tables."""

from skewaudit import audit
from skewaudit.plans.files import audit_csv_file
from skewaudit.sources.csv_files import read_csv


def test_types_and_missing_values(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('sex,age,class,member,note.text\nmale,22,3,True,"a ""b""\nc"\nfemale,NA,1,False,None\nmale,3.5,2,true,"x, y"\n')
    table = read_csv(spark, str(path))
    assert dict(table.dtypes) == {"sex": "string", "age": "double", "class": "bigint", "member": "boolean", "note.text": "string"}
    assert [tuple(row) for row in table.collect()] == [
        ("male", 22.0, 3, True, 'a "b"\nc'),
        ("female", None, 1, False, None),
        ("male", 3.5, 2, True, "x, y"),
    ]


def test_a_file_goes_straight_into_an_audit(spark, tmp_path):
    path = tmp_path / "decisions.csv"
    path.write_text("sex,approved\n" + "male,1\n" * 9 + "female,0\n")
    found = audit(read_csv(spark, str(path)), target="approved").findings.collect()
    assert [row["column_name"] for row in found] == ["sex"]


def test_a_header_without_records(spark, tmp_path):
    path = tmp_path / "none.csv"
    path.write_text("a,b\n")
    table = read_csv(spark, str(path))
    assert table.columns == ["a", "b"] and table.isEmpty()


def test_integers_beyond_64_bits_stay_whole(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("code,n\n123456789012345678901234567890,1\n7,-9223372036854775808\n")
    table = read_csv(spark, str(path))
    assert dict(table.dtypes) == {"code": "string", "n": "bigint"}
    assert [tuple(row) for row in table.collect()] == [("123456789012345678901234567890", 1), ("7", -(2**63))]


def test_a_failed_explanation_stays_on_its_row_and_reaches_the_review(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("sex,title,town,approved\n" + "".join(f"{'f,Ms' if k % 10 else 'm,Mr'},{'ab'[k % 2]},{k % 3 % 2}\n" for k in range(60)))

    def explain(request: str) -> str:
        if '{"column":"sex","protected_because"' in request:
            raise TimeoutError("no answer")
        return "title is mostly Ms: collect more rows."

    found = audit_csv_file(spark, str(path), "approved", explainer=explain)
    rows = {row.column_name: row for row in found.findings.collect()}
    assert rows["sex"].explanation == "Explanation unavailable: no answer" and rows["title"].explanation == "title is mostly Ms: collect more rows."
    assert rows["town"].explanation is None and rows["sex"].biased and not rows["town"].biased
    review = found.review.first()
    assert review.verdict == "not usable: no explanation names sex" and "no answer" in review.prompt and "collect more rows" in review.prompt
