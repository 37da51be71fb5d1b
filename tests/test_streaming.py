"""Streaming jobs give the batch answer whatever the batch sizes and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from skewaudit.operators.cells import count_cells
from skewaudit.sources.decisions import current_decisions
from skewaudit.streaming import decisions as streams


def _split_exports(spark, small, parts):
    src = spark.read.parquet(os.path.join(small, "loan_decisions.parquet"))
    folder = tempfile.mkdtemp(prefix="exports-")
    chunks = [c.coalesce(2) for c in src.randomSplit([1.0] * parts, seed=7)]
    return src, folder, chunks


def test_current_and_cells_survive_restarts(spark, small):
    src, folder, chunks = _split_exports(spark, small, 4)
    store = tempfile.mkdtemp(prefix="stream-store-")
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(os.path.join(folder, f"part{i}"))
        # A new query per chunk: each run resumes from the checkpoint of the last.
        exports = streams.read_exports(spark, folder, pattern="*.parquet", schema=src.schema, max_files=2)
        current = streams.current_decisions_stream(spark, exports, os.path.join(store, "current"))
        cells = streams.audit_cells_stream(spark, exports, os.path.join(store, "cells"))
    want = current_decisions(src)
    assert current.count() == src.select("application_id").distinct().count()
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
    cols = list(streams.CELL_COLUMNS)
    batch = count_cells(src, cols, "approved").select("column_name", "value", "target_value", "n")
    assert cells.exceptAll(batch).count() == 0 and batch.exceptAll(cells).count() == 0
    per_column = cells.groupBy("column_name").agg(F.sum("n").alias("n")).collect()
    assert {r["n"] for r in per_column} == {src.count()}
