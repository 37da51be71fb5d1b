"""Decision exports: de-duplicated loading and the current version of each application.

Exports arrive in daily batches. An application can be exported again with a
later decision (a correction), and whole rows can be repeated. Two tables
are derived from them:

* the *decisions* table keeps every distinct exported row, partitioned by
  batch, with NaN income stored as null;
* the *current* table keeps only the latest version of each application,
  by ingestion time, so it does not depend on the order batches arrive in.

Loading is idempotent: a rerun after a stop neither skips nor repeats a batch.
A change writes its own rows only, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewaudit.sources import snapshots
from skewaudit.sources.tables import nan_to_null

KEY = "application_id"
VERSION = "ingested_at"
BATCH = "batch_id"


def latest_versions(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: its version with the greatest ``version``.

    Exports guarantee that rows tied on ``version`` are identical, so any of them serves.
    A ``row_number`` filter lets Spark keep only each task's best row per key
    before the shuffle.
    """
    w = Window.partitionBy(F.col(f"`{key}`")).orderBy(F.col(f"`{version}`").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_decisions(exports: DataFrame) -> DataFrame:
    """The current table: latest version of each application, NaN income as null."""
    return latest_versions(nan_to_null(exports))


def distinct_decisions(exports: DataFrame) -> DataFrame:
    """Every distinct exported row (all columns, nulls equal), NaN income as null."""
    return nan_to_null(exports).dropDuplicates()


def batch_states(exports: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """What each export batch holds now: the number of its rows and a sum of hashes of ``columns``. One entry per batch."""
    total = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(38,0)"))
    rows = exports.groupBy(BATCH).agg(F.concat_ws("/", F.count(F.lit(1)), total).alias("state")).collect()
    return {str(row[BATCH]): row["state"] for row in rows}


def changed_batches(found: list[dict], states: dict[str, str]) -> dict[str, str]:
    """The batches whose state no commit has recorded: new ones, and those that got further rows since."""
    known: dict[str, str] = {}
    for commit in found:
        known.update(commit["note"].get("batches", {}))
    return {batch: state for batch, state in states.items() if known.get(batch) != state}


def _in_batches(df: DataFrame, batches: Iterable[str]) -> DataFrame:
    """The rows of ``df`` in some batches; a batch may have no number."""
    numbers = [int(batch) for batch in batches if batch != "None"]
    inside = F.col(BATCH).isin(numbers)
    return df.where(inside | F.col(BATCH).isNull() if "None" in batches else inside)


def ingest_decisions(spark: SparkSession, exports: DataFrame, table: str) -> DataFrame:
    """Load the distinct rows of ``exports`` into ``table``, batch by batch; return the table.

    Only batches that are new, or have changed since they were loaded, are
    read again and written, each as a whole and partitioned by ``batch_id``.
    The commit names them with their state, and of each batch the newest copy
    counts, so running again, or after a stop part-way through, neither skips
    nor repeats one. No stored row is read to find out what is new. The rows of
    a batch are brought together for writing, and only large amounts are split,
    so the number of files follows that of the batches.
    """
    schema = exports.schema
    pending = changed_batches(snapshots.commits(spark, table), batch_states(exports, exports.columns))
    if pending:
        fresh = distinct_decisions(_in_batches(exports, pending)).hint("rebalance", F.col(BATCH))
        snapshots.commit_snapshot(spark, table, fresh, snapshots.next_version(spark, table), {"batches": pending}, partition_by=BATCH)
    newest = {batch: commit["snapshot"] for commit in snapshots.commits(spark, table) for batch in commit["note"]["batches"]}
    stored = spark.createDataFrame([], schema)
    for path in dict.fromkeys(newest.values()):
        part = spark.read.schema(schema).parquet(path).select(*schema.names)
        stored = stored.unionByName(_in_batches(part, [batch for batch, own in newest.items() if own == path]))
    return stored


def upsert_current(spark: SparkSession, updates: DataFrame, table: str, version: int, note: dict | None = None) -> None:
    """Add ``updates`` to the current table as change ``version``: the latest version of each application among them, and nothing else.

    :func:`read_current` merges the changes, so a stored version is never
    replaced by an older one and replaying a change alters nothing.
    """
    snapshots.commit_snapshot(spark, table, latest_versions(nan_to_null(updates)), version, note)


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The current table (empty if there is none yet): the latest version of each application over all changes."""
    found = snapshots.parts(snapshots.commits(spark, table))
    if not found:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[commit["snapshot"] for commit in found])
    return rows if len(found) == 1 else latest_versions(rows)


def compact_current(spark: SparkSession, table: str, schema, most_parts: int = 1) -> None:
    """Merge the changes of a current table into one part, if it has more than ``most_parts``; earlier files stay for those who still read them."""
    found = snapshots.parts(snapshots.commits(spark, table))
    if len(found) > most_parts:
        snapshots.commit_snapshot(spark, table, read_current(spark, table, schema), found[-1]["version"], whole=True)


def apply_pending_batches(spark: SparkSession, exports: DataFrame, table: str) -> DataFrame:
    """Merge every export batch that is new or has changed into the current table; return the table.

    Each commit records the batches that it applied with their state, so a
    rerun after a stop applies only what is missing, and rows added to a batch
    later are found. All rows of a changed batch are merged again, which alters
    nothing for those that were applied before.
    """
    pending = changed_batches(snapshots.commits(spark, table), batch_states(exports, [KEY, VERSION]))
    if pending:
        upsert_current(spark, _in_batches(exports, pending), table, snapshots.next_version(spark, table), {"batches": pending})
    return read_current(spark, table, exports.schema)
