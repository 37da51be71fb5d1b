"""Intermediate tables in the shared folder, and files that tasks write themselves."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skewaudit.session import state_folder


#: The tables that :func:`stored` has written for the innermost call of :func:`settled`, with their folders.
_ON_THE_WAY: ContextVar[list[tuple[DataFrame, str]] | None] = ContextVar("tables on the way", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses, below the shared checkpoint folder."""
    return state_folder(spark, "work", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no more than its own tasks,
    and values that depend on how rows were dealt out stay as they are.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if (tables := _ON_THE_WAY.get()) is not None:
        tables.append((table, path))
    return table


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``make`` as a stored table, without the tables that were stored on the way to it.

    Those are removed as soon as the result is written, so that they don't fill the disk during
    later steps. Nothing but the result may still need them.
    """
    outer, tables = _ON_THE_WAY.get(), []
    token = _ON_THE_WAY.set(tables)
    try:
        result = make()
        if not any(result is table for table, _ in tables):
            result = stored(result, name)
    finally:
        _ON_THE_WAY.reset(token)
    for table, path in tables:
        if table is not result:
            _remove(table.sparkSession, path)
        elif outer is not None:
            outer.append((table, path))
    return result


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stored` has made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, for code that runs inside tasks, and the path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
