"""Audits of many parts of a table at once, such as its export batches or the tables of a store.

All parts go through the same aggregations, with the part as one more key, so
their number costs no further scans. A column counts in the pairs of a part
only where it is biased; elsewhere its values are left out before rows are
grouped, so free text that is balanced, as it mostly is, never multiplies them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.functions.text import as_text
from skewaudit.operators.association import DEFAULT_V_THRESHOLD, WIDE_VALUES, cramers_v_from_counts, pair_counts
from skewaudit.operators.audit import resolve_target
from skewaudit.operators.cells import count_cells
from skewaudit.operators.columns import audit_column_names, columns_frame
from skewaudit.operators.measures import DEFAULT_THRESHOLD, column_measures
from skewaudit.operators.risk import base_risk, risk_score, upgraded_risk
from skewaudit.session import checkpoint_root


def scoped_pairs(df: DataFrame, names: Sequence[str], measures: DataFrame, part: str, v_threshold: float) -> DataFrame:
    """Compounding pairs ``part, column_a, column_b, cramers_v`` within each part of ``df``.

    ``measures`` says by part which columns are biased and how many values they have.
    """
    biased = measures.where("biased")
    widest = dict(biased.groupBy("column_name").agg(F.max("n_values")).collect())  # one row per column
    used = [n for n in names if n in widest]
    if len(used) < 2:
        return cramers_v_from_counts(pair_counts(df, [], scope=[part]), [part, "column_a", "column_b"]).drop("n_rows")
    types = {f.name: f.dataType for f in df.schema.fields}
    listed = biased.groupBy(part).agg(F.collect_set("column_name").alias("_biased")).where(F.size("_biased") > 1)
    kept = [F.when(F.array_contains("_biased", n), as_text(n, types[n])).alias(n) for n in used]
    rows = df.select(part, *[F.col(f"`{n}`") for n in used]).join(listed, part).select(part, *kept)
    counts = pair_counts(rows, used, [n for n in used if widest[n] > WIDE_VALUES], [part])
    v = cramers_v_from_counts(counts, [part, "column_a", "column_b"])
    return v.where(F.col("cramers_v") >= F.lit(v_threshold)).drop("n_rows")


def with_risk(measures: DataFrame, columns: DataFrame, pairs: DataFrame, part: str) -> DataFrame:
    """``measures`` with ``sensitive``, ``position``, ``base_risk`` and the ``risk_level`` that partners in the same part raise."""
    both = pairs.select(part, F.explode(F.array("column_a", "column_b")).alias("column_name")).distinct().withColumn("compounds", F.lit(True))
    keys = [part, "column_name"] if part in columns.columns else ["column_name"]
    joined = measures.join(columns, keys).join(both, [part, "column_name"], "left")
    base = base_risk(F.col("biased"), F.col("significant"), F.col("outcome_gap"), F.col("sensitive"))
    return joined.withColumn("base_risk", base).withColumn("risk_level", upgraded_risk(F.col("base_risk"), F.coalesce("compounds", F.lit(False))))


def audit_drift(
    df: DataFrame, part: str, target: str | None = None, ignore: Iterable[str] = (), threshold: float = DEFAULT_THRESHOLD, v_threshold: float = DEFAULT_V_THRESHOLD
) -> DataFrame:
    """Audit every part of ``df`` on its own rows and compare it with the part before.

    ``part`` names a column whose order is that of the parts. The audited
    columns are chosen once, over the whole table. Returns one row per part
    and column: ``part, column_name, n_rows, biased, outcome_gap, risk_level,
    previous_risk_level`` (null in the first part) and ``risk_rose``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    target, status = resolve_target(df, target)
    target = target if status == "found" else None
    chosen = audit_column_names(df, target=target, ignore=[*ignore, part])
    names = [c.name for c in chosen]
    source = df.select(part, *[F.col(f"`{c}`") for c in names + ([target] if target else [])])
    measures = column_measures(count_cells(source, names, target, scope=[part]), scope=[part], threshold=threshold).checkpoint(eager=True)
    pairs = scoped_pairs(source, names, measures, part, v_threshold)
    found = with_risk(measures, columns_frame(spark, chosen).select("column_name", "sensitive"), pairs, part)
    before = F.lag("risk_level").over(Window.partitionBy("column_name").orderBy(part))
    rose = F.col("previous_risk_level").isNotNull() & (risk_score(F.col("risk_level")) > risk_score(F.col("previous_risk_level")))
    return found.select(part, "column_name", "n_rows", "biased", "outcome_gap", "risk_level", before.alias("previous_risk_level")).withColumn("risk_rose", rose)


def short_values(df: DataFrame, columns: Sequence[str], longest: int = 64) -> DataFrame:
    """``columns`` of ``df`` as text, with a hash in place of each longer one: equal values stay equal, but whole texts are not shuffled."""
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [(as_text(c, types[c]), c) for c in columns]
    return df.select(*[F.when(F.length(text) > longest, F.sha2(text, 256)).otherwise(text).alias(c) for text, c in texts])


def audit_tables(tables: dict[str, DataFrame], threshold: float = DEFAULT_THRESHOLD, v_threshold: float = DEFAULT_V_THRESHOLD) -> DataFrame:
    """Audit each table on its own, without a target, and rank the columns of all by risk, then severity.

    Returns ``table_name, column_name, risk_rank, sensitive, dominant_share,
    biased, risk_level``. Ties are in order of the tables' names, then in each
    table's audit order. A table without eligible columns gives no rows.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_root(spark)
    part, cells, columns, sources = "table_name", [], [], {}
    for name, df in tables.items():
        chosen = audit_column_names(df)
        if chosen:
            sources[name] = short_values(df, [c.name for c in chosen]), [c.name for c in chosen]
            cells.append(count_cells(*sources[name]).withColumn(part, F.lit(name)))
            columns.append(columns_frame(spark, chosen).select(F.lit(name).alias(part), "column_name", "position", "sensitive"))
    if not cells:
        return spark.createDataFrame([], "table_name string, column_name string, risk_rank int, sensitive boolean, dominant_share double, biased boolean, risk_level string")
    measures = column_measures(_union(cells), scope=[part], threshold=threshold).checkpoint(eager=True)
    pairs = []
    for row in measures.where("biased").groupBy(part).agg(F.collect_list(F.struct("column_name", "n_values")).alias("biased")).collect():
        df, names = sources[row[part]]
        n_values = {column["column_name"]: column["n_values"] for column in row["biased"]}
        used = [n for n in names if n in n_values]
        if len(used) > 1:
            pairs.append(pair_counts(df, used, [n for n in used if n_values[n] > WIDE_VALUES]).withColumn(part, F.lit(row[part])))
    counts = _union(pairs) if pairs else spark.createDataFrame([], f"{part} string, column_a string, column_b string, value_a string, value_b string, n bigint")
    strong = cramers_v_from_counts(counts, [part, "column_a", "column_b"]).where(F.col("cramers_v") >= F.lit(v_threshold))
    found = with_risk(measures, _union(columns), strong, part)
    # One row per column of the store.
    order = Window.orderBy(F.desc(risk_score(F.col("risk_level"))), F.desc("severity"), part, "position")
    return found.select(part, "column_name", F.row_number().over(order).cast("int").alias("risk_rank"), "sensitive", "dominant_share", "biased", "risk_level")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    found = frames[0]
    for frame in frames[1:]:
        found = found.unionByName(frame)
    return found
