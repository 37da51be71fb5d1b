"""Protected-attribute tagging by column name."""

import pytest
from pyspark.sql import functions as F

from skewaudit.functions.keywords import NOT_SENSITIVE_REASON, keyword_of, matched_keyword, sensitive_reason


@pytest.mark.parametrize(
    "name,keyword",
    [("Sex", "sex"), ("gender", "gender"), ("GENDER", "gender"), ("RACE", "race"), ("Age", "age"),
     ("marital_status", "marital"), ("Fare", None), ("Pclass", None), ("Embarked", None),
     ("page_id", "age"), ("language", "age"), ("c_nationkey", "nation"), ("nationality", "nationality"),
     ("Ethnicity", "ethnicity"), ("ΑGE", None)],
)
def test_keyword_rule(spark, name, keyword):
    df = spark.createDataFrame([(name,)], "n string")
    got = df.select(matched_keyword(F.col("n")).alias("k")).first()["k"]
    assert got == keyword
    assert keyword_of(name) == keyword


def test_reason_texts(spark):
    df = spark.createDataFrame([("Sex",), ("Fare",)], "n string")
    kw = matched_keyword(F.col("n"))
    out = {r["n"]: r["reason"] for r in df.select("n", sensitive_reason(F.col("n"), kw).alias("reason")).collect()}
    assert out["Sex"] == "'Sex' matches protected attribute 'sex'. Bias here may have legal/ethical implications."
    assert out["Fare"] == NOT_SENSITIVE_REASON
