"""Tables from CSV files, with the types and missing values that uploaded CSV texts have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.sources.csv_text import TRUE_TEXTS, column_types, null_tokens


def _typed(name: str, type_name: str) -> Column:
    value = F.col(name)
    if type_name == "boolean":
        value = value.isin(*TRUE_TEXTS)
    elif type_name != "string":
        value = value.try_cast(type_name)
    return value


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The CSV files at ``path``, which start with a header, as a table with inferred types.

    All records count for the types; a column without records is text, and so is one of integers
    of which some don't fit into 64 bits. With ``multi_line`` a quoted value may hold line breaks, and each file is read by
    one task; without it, Spark splits large files.
    """
    raw = spark.read.csv(path, header=True, multiLine=multi_line, escape='"')
    names = raw.columns
    if not names:
        return raw
    texts = raw.toDF(*(f"c{k}" for k in range(len(names))))
    texts = texts.select(*(null_tokens(F.col(name)).alias(name) for name in texts.columns))
    cells = [
        F.struct(F.lit(0).alias("upload_id"), F.lit(k).alias("column_position"), F.lit(name).alias("column_name"), F.col(f"c{k}").alias("value"))
        for k, name in enumerate(names)
    ]
    # One row per column.
    found = column_types(texts.select(F.inline(F.array(*cells)))).collect()
    types = {row["column_position"]: "string" if row["type"] == "bigint" and row["too_long"] else row["type"] for row in found}
    return texts.select(*(_typed(f"c{k}", types.get(k, "string")).alias(name) for k, name in enumerate(names)))
