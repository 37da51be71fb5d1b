"""Column selection: which columns an audit looks at, and which are sensitive.

Selection follows the types a CSV reader would produce:

* text columns are audited at any cardinality;
* integer columns are audited when they have no null and 2 to 20 distinct
  values (an integer column with a null would load as floating point);
* boolean columns are audited only when they have a null (they would load as
  text); floating, decimal, date, time and nested columns never are.

Sensitive columns come first, then the rest, each group in schema order.
Only column names and per-column counts reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewaudit.functions.keywords import (
    DEFAULT_IGNORE,
    SENSITIVE_KEYWORDS,
    keyword_of,
    matched_keyword,
    sensitive_reason,
)
from skewaudit.functions.text import INTEGRAL, as_text, distinct_estimate

MIN_LEVELS = 2
MAX_LEVELS = 20
# An integer column whose HyperLogLog estimate is above this cannot hold 20
# distinct values; below it, the distinct values are counted exactly.
EXACT_BELOW_ESTIMATE = 64


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return "text"
    if isinstance(dtype, INTEGRAL):
        return "integral"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "other"


@dataclass(frozen=True)
class AuditColumn:
    name: str
    position: int
    schema_position: int
    data_type: str
    keyword: str | None

    @property
    def sensitive(self) -> bool:
        return self.keyword is not None


def sensitive_columns(names: DataFrame, name_col: str = "column_name", keywords=SENSITIVE_KEYWORDS) -> DataFrame:
    """Add ``sensitive``, ``matched_keyword`` and ``sensitive_reason`` to a table of names."""
    kw = matched_keyword(F.col(name_col), keywords)
    return (
        names.withColumn("matched_keyword", kw)
        .withColumn("sensitive", F.col("matched_keyword").isNotNull())
        .withColumn("sensitive_reason", sensitive_reason(F.col(name_col), F.col("matched_keyword")))
    )


def null_and_distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, int | None]]:
    """Null count and exact distinct count of integer and boolean columns.

    One aggregate-only scan gives null counts and HyperLogLog estimates. Only
    integer columns with no null and a small estimate are then counted
    exactly, over a scan that reads just those columns.
    """
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"null{i}"))
        if kind_of(types[c]) == "integral":
            aggs.append(distinct_estimate(c, types[c], lg_k=12).alias(f"hll{i}"))
    row = df.agg(*aggs).first()
    out: dict[str, tuple[int, int | None]] = {}
    exact: list[str] = []
    for i, c in enumerate(columns):
        nulls = int(row[f"null{i}"])
        out[c] = (nulls, None)
        if kind_of(types[c]) == "integral" and nulls == 0 and (row[f"hll{i}"] or 0) <= EXACT_BELOW_ESTIMATE:
            exact.append(c)
    if exact:
        counts = exact_distinct_counts(df, exact)
        for c in exact:
            out[c] = (out[c][0], counts.get(c, 0))
    return out


def exact_distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-null counts of a few columns, via one stacked ``groupBy``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, types[c]).alias("value")) for c in columns])
        )
    )
    rows = (
        stacked.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .count()
        .collect()
    )
    return {r["column_name"]: int(r["count"]) for r in rows}


def select_columns(
    df: DataFrame,
    ignore: Iterable[str] | None = None,
    keywords: Sequence[str] = SENSITIVE_KEYWORDS,
    columns: Sequence[str] | None = None,
) -> list[AuditColumn]:
    """The audited columns of ``df`` in audit order.

    ``ignore`` replaces the default ignore list; names match exactly, case
    included. ``columns`` bypasses type-based selection but keeps the order
    rule (sensitive first).
    """
    skip = set(DEFAULT_IGNORE if ignore is None else ignore)
    fields = [(i, f) for i, f in enumerate(df.schema.fields, start=1) if f.name not in skip]
    if columns is not None:
        wanted = set(columns)
        chosen = [(i, f) for i, f in fields if f.name in wanted]
    else:
        probe = [f.name for _, f in fields if kind_of(f.dataType) in ("integral", "boolean")]
        stats = null_and_distinct_counts(df, probe)
        chosen = []
        for i, f in fields:
            kind = kind_of(f.dataType)
            if kind == "text":
                chosen.append((i, f))
            elif kind == "integral":
                nulls, distinct = stats[f.name]
                if nulls == 0 and distinct is not None and MIN_LEVELS <= distinct <= MAX_LEVELS:
                    chosen.append((i, f))
            elif kind == "boolean":
                if stats[f.name][0] > 0:
                    chosen.append((i, f))
    tagged = [(i, f, keyword_of(f.name, keywords)) for i, f in chosen]
    ordered = [t for t in tagged if t[2] is not None] + [t for t in tagged if t[2] is None]
    return [
        AuditColumn(f.name, pos, i, f.dataType.simpleString(), kw)
        for pos, (i, f, kw) in enumerate(ordered, start=1)
    ]


def audit_column_names(
    df: DataFrame,
    target: str | None = None,
    ignore: Iterable[str] = (),
    default_ignore: Iterable[str] = DEFAULT_IGNORE,
    keywords: Sequence[str] = SENSITIVE_KEYWORDS,
    columns: Sequence[str] | None = None,
) -> list[AuditColumn]:
    """Columns an audit covers: defaults, the caller's ignores and the target removed."""
    skip = set(default_ignore) | set(ignore or ())
    if target:
        skip.add(target)
    return select_columns(df, ignore=skip, keywords=keywords, columns=columns)


COLUMNS_SCHEMA = (
    "column_name string, position int, schema_position int, data_type string, "
    "sensitive boolean, matched_keyword string, sensitive_reason string"
)


def columns_frame(spark: SparkSession, chosen: Sequence[AuditColumn]) -> DataFrame:
    """The selected columns as a small table, one row per column."""
    base = spark.createDataFrame(
        [(c.name, c.position, c.schema_position, c.data_type) for c in chosen],
        "column_name string, position int, schema_position int, data_type string",
    )
    return sensitive_columns(base).select(
        "column_name", "position", "schema_position", "data_type", "sensitive", "matched_keyword", "sensitive_reason"
    )
