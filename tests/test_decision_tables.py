"""Stored tables of decision exports: late rows, small changes and merging."""

from datetime import datetime
from skewaudit.sources.decisions import  ingest_decisions

SCHEMA = "application_id long, batch_id long, ingested_at timestamp, income double, decision string"


def row(application: int, batch: int | None, day: int, decision: str, income: float = 1.0) -> tuple:
    return application, batch, datetime(2024, 1, day), income, decision


def rows_of(df) -> list[tuple]:
    return sorted(((r.application_id, r.decision, r.income) for r in df.collect()), key=str)


def test_a_small_batch_is_one_file(spark, tmp_path):
    rows = [row(k, k % 3, 1, "declined") for k in range(600)]
    assert ingest_decisions(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path / "decisions")).count() == 600
    assert len(list((tmp_path / "decisions").rglob("*.parquet"))) == 3
