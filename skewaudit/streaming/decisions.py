"""Streaming jobs over the decision export folder.

Each job reads the folder with Structured Streaming, keeps its progress in
a checkpoint, and merges every micro-batch into a durable snapshot table
(see :mod:`skewaudit.sources.snapshots`) from ``foreachBatch``. The merge
of micro-batch ``e`` is committed as version ``e + 1``; a replayed
micro-batch finds its commit and changes nothing, so a stop at any point
and a restart from the checkpoint give the same final table.

Aggregating jobs keep running counts in Spark's state store and emit only
the groups a micro-batch changed (update mode); late rows simply update
their group again, however late they arrive. The groups are bounded
(columns by values, or months by genders), so no watermark is needed to
bound the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.functions.rounding import rnd
from skewaudit.functions.text import as_text, numeric_outcome, utc_month
from skewaudit.sources import snapshots
from skewaudit.sources.decisions import compact_current, read_current, upsert_current

CELL_COLUMNS = (
    "gender",
    "age_band",
    "marital_status",
    "nationality",
    "residence_zone",
    "ethnicity",
    "has_disability",
    "dependants",
    "credit_grade",
    "product",
    "channel",
    "employment",
    "term_months",
    "decision",
)
GAP_COLUMNS = ("gender", "age_band", "marital_status", "nationality", "ethnicity", "has_disability")
CURRENT_COLUMNS = (
    "application_id",
    "batch_id",
    "branch_code",
    "gender",
    "age_band",
    "nationality",
    "income",
    "submitted_at",
    "decided_at",
    "ingested_at",
    "decision",
    "approved",
)


def read_exports(spark: SparkSession, folder: str, pattern: str = "*.parquet", schema=None, max_files: int | None = None) -> DataFrame:
    """The export folder (and its subfolders) as a stream of rows, with the exports' declared schema."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _keyed_upsert(spark: SparkSession, table: str, keys: Sequence[str]):
    """``foreachBatch`` function replacing rows of ``table`` by key with the batch's rows."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        version = int(epoch_id) + 1
        commit = f"{table.rstrip('/')}/_commits/{version:020d}.json"
        if snapshots.exists(spark, commit):
            return
        previous = snapshots.latest_commit(spark, table)
        batch.persist()  # it is read twice, and comes from the stream's aggregation
        try:
            merged = batch
            if previous is not None:
                old = spark.read.schema(batch.schema).parquet(previous["snapshot"])
                cond = [old[k].eqNullSafe(batch[k]) for k in keys]
                merged = old.join(batch.select(*keys), cond, "left_anti").unionByName(batch)
            snapshots.commit_snapshot(spark, table, merged, version)
        finally:
            batch.unpersist()

    return merge


#: Micro-batches whose rows readers merge before they are put together.
MOST_PARTS = 30


def _latest_merge(spark: SparkSession, table: str):
    """``foreachBatch`` function adding a batch's latest version of each application to the current table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        compact_current(spark, table, batch.schema, MOST_PARTS)
        upsert_current(spark, batch, table, int(epoch_id) + 1)

    return merge


def _run(stream: DataFrame, checkpoint: str, fn, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_decisions_stream(spark: SparkSession, exports: DataFrame, store: str) -> DataFrame:
    """Keep the current-decisions table (latest version per application) up to date."""
    table = f"{store}/table"
    _run(exports, f"{store}/checkpoint", _latest_merge(spark, table), "append")
    return read_current(spark, table, exports.schema)


def audit_cells_stream(
    spark: SparkSession, exports: DataFrame, store: str, columns: Sequence[str] = CELL_COLUMNS, target: str = "approved"
) -> DataFrame:
    """Running joint counts ``column_name, value, target_value, n`` (nulls kept on both sides)."""
    types = {f.name: f.dataType for f in exports.schema.fields}
    stacked = exports.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, types[c]).alias("value")) for c in columns])),
        as_text(target, types[target]).alias("target_value"),
    )
    counts = stacked.groupBy("column_name", "value", "target_value").agg(F.count(F.lit(1)).alias("n"))
    table = f"{store}/table"
    _run(counts, f"{store}/checkpoint", _keyed_upsert(spark, table, ["column_name", "value", "target_value"]), "update")
    return snapshots.read_latest(spark, table, "column_name string, value string, target_value string, n bigint")


def monthly_approval_stream(spark: SparkSession, exports: DataFrame, store: str) -> DataFrame:
    """Decisions and approvals per UTC decision month and gender, late rows updating their month."""
    decided = exports.where(F.col("decided_at").isNotNull() & F.col("approved").isNotNull())
    counts = decided.groupBy(utc_month(F.col("decided_at")).alias("month"), F.col("gender")).agg(
        F.count(F.lit(1)).alias("n_decided"), F.count_if(F.col("approved") == 1).alias("n_approved")
    )
    table = f"{store}/table"
    _run(counts, f"{store}/checkpoint", _keyed_upsert(spark, table, ["month", "gender"]), "update")
    out = snapshots.read_latest(spark, table, "month string, gender string, n_decided bigint, n_approved bigint")
    return out.withColumn("approval_rate", rnd(F.col("n_approved") / F.col("n_decided").cast("double"), 4))


def outcome_gap_stream(
    spark: SparkSession, exports: DataFrame, store: str, columns: Sequence[str] = GAP_COLUMNS, target: str = "approved"
) -> DataFrame:
    """Each column's approval-rate gap over rows with value and outcome, kept current."""
    types = {f.name: f.dataType for f in exports.schema.fields}
    stacked = exports.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, types[c]).alias("value")) for c in columns])),
        numeric_outcome(target, types[target]).alias("t"),
    ).where(F.col("value").isNotNull() & F.col("t").isNotNull())
    sums = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("total"))
    table = f"{store}/table"
    _run(sums, f"{store}/checkpoint", _keyed_upsert(spark, table, ["column_name", "value"]), "update")
    rates = snapshots.read_latest(spark, table, "column_name string, value string, n bigint, total double").withColumn(
        "rate", rnd(F.col("total") / F.col("n").cast("double"), 3)
    )
    gaps = rates.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.when(F.count(F.lit(1)) >= 2, rnd(F.max("rate") - F.min("rate"), 4)).otherwise(F.lit(0.0)).alias("outcome_gap"),
    )
    every = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(gaps, "column_name", "left").fillna({"n_rows": 0, "outcome_gap": 0.0})
