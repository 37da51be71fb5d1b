"""Association between columns: Cramér's V and compounding bias.

Two skewed columns that are strongly associated reinforce each other's bias.
Pairs are quadratic in the number of columns, so rows are first grouped by
the tuple of the columns involved (skewed columns collapse well, and map-side
aggregation absorbs hot tuples); each distinct tuple is then expanded into its
pairs with its count as a weight.

A column of free text would keep the tuples from collapsing. Such *wide*
columns are counted apart, each with the tuple of the others. A value that one
row alone has adds the same to the statistic whatever it is, so all these rows
are counted as one kind, and the tuples collapse again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.functions.rounding import rnd
from skewaudit.functions.text import as_text, distinct_estimate

DEFAULT_V_THRESHOLD = 0.30
#: A column with more distinct values than this is counted apart.
WIDE_VALUES = 1000
PAIR_SCHEMA = "column_a string, column_b string, value_a string, value_b string, alone boolean, n bigint"


def _expanded(tuples: DataFrame, scope: Sequence[str], pairs: Sequence[Column]) -> DataFrame:
    kept = [F.col(f"`{s}`") for s in scope]
    rows = tuples.select(*kept, F.inline(F.array(*pairs)), F.col("count").alias("n"))
    return rows.where((F.col("value_a").isNotNull() | F.col("alone")) & F.col("value_b").isNotNull())


def pair_counts(df: DataFrame, columns: Sequence[str], wide: Sequence[str] = (), scope: Sequence[str] = ()) -> DataFrame:
    """Joint counts of every unordered pair of ``columns`` over rows where both are present, for each ``scope``.

    ``column_a`` comes before ``column_b`` in the given order. Of a pair with
    a column in ``wide``, ``value_a`` belongs to that column, and ``alone``
    marks the rows whose value there occurs once, which are counted together.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if len(columns) < 2:
        fields = [f"`{s}` {types[s].simpleString()}" for s in scope]
        return df.sparkSession.createDataFrame([], ", ".join([*fields, PAIR_SCHEMA]))
    place = {c: i for i, c in enumerate(columns)}
    kept = [F.col(f"`{s}`") for s in scope]
    base = df.select(*kept, *[as_text(c, types[c]).alias(f"c{i}") for c, i in place.items()])
    narrow = [c for c in columns if c not in wide]
    apart = [c for c in columns if c in wide]

    def pair(a: str, b: str, alone: Column | None = None) -> Column:
        first, second = sorted((a, b), key=place.__getitem__)
        return F.struct(
            F.lit(first).alias("column_a"), F.lit(second).alias("column_b"), F.col(f"c{place[a]}").alias("value_a"),
            F.col(f"c{place[b]}").alias("value_b"), (F.lit(False) if alone is None else alone).alias("alone"),
        )

    others = [f"c{place[c]}" for c in narrow]
    parts = []
    if len(narrow) > 1:
        parts.append(_expanded(base.groupBy(*kept, *others).count(), scope, [pair(a, b) for a, b in combinations(narrow, 2)]))
    for c in apart if narrow else []:
        value = f"c{place[c]}"
        tuples = base.where(F.col(value).isNotNull()).groupBy(*kept, value, *others).count()
        # A value's tuples are no more than there are combinations of the narrow columns.
        alone = F.sum("count").over(Window.partitionBy(*kept, value)) == 1
        merged = tuples.withColumn("alone", alone).withColumn(value, F.when(~F.col("alone"), F.col(value)))
        merged = merged.groupBy(*kept, "alone", value, *others).agg(F.sum("count").alias("count"))
        parts.append(_expanded(merged, scope, [pair(c, other, F.col("alone")) for other in narrow]))
    for a, b in combinations(apart, 2):
        parts.append(_expanded(base.groupBy(*kept, f"c{place[a]}", f"c{place[b]}").count(), scope, [pair(a, b)]))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy(*kept, "column_a", "column_b", "value_a", "value_b", "alone").agg(F.sum("n").alias("n"))


def cramers_v_from_counts(counts: DataFrame, keys: Sequence[str] = ("column_a", "column_b")) -> DataFrame:
    """Cramér's V per pair from joint counts ``keys..., value_a, value_b, n`` (and ``alone``, if any).

    ``V = sqrt(chi2 / (N * (min(r, c) - 1)))`` from Pearson's statistic
    without continuity correction (with it, identical columns would score
    below 1), rounded to 3 decimals; 0.0 when either side has under two
    values. The statistic is ``N * (sum of O^2 / (R * C) - 1)`` over observed
    cells with counts ``O`` and value totals ``R`` and ``C``. The numbers of
    values are sums too: the cells of one value make up ``O / R`` of 1 together.
    """
    if "alone" not in counts.columns:
        counts = counts.withColumn("alone", F.lit(False))
    by = [F.col(f"`{k}`") for k in keys]
    totals_a = counts.where(~F.col("alone")).groupBy(*by, "value_a").agg(F.sum("n").cast("double").alias("R"))
    totals_b = counts.groupBy(*by, "value_b").agg(F.sum("n").cast("double").alias("C"))
    cells = counts.join(totals_b, [*keys, "value_b"]).join(totals_a, [*keys, "value_a"], "left")
    # Rows whose value is theirs alone are so many cells of one row each.
    n = F.col("n").cast("double")
    size, number, r = F.when(F.col("alone"), 1.0).otherwise(n), F.when(F.col("alone"), n).otherwise(1.0), F.coalesce("R", F.lit(1.0))
    summed = cells.groupBy(*by).agg(
        F.sum("n").alias("n_rows"),
        F.sum(number * size * size / (r * F.col("C"))).alias("share"),
        F.rint(F.sum(number * size / r)).alias("r"),
        F.rint(F.sum(n / F.col("C"))).alias("c"),
    )
    smaller = F.least("r", "c") - 1
    v = F.when(smaller >= 1, rnd(F.sqrt(F.greatest(F.col("share") - 1, F.lit(0.0)) / smaller), 3)).otherwise(F.lit(0.0))
    return summed.select(*by, "n_rows", v.alias("cramers_v"))


def wide_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` with many distinct values, by one scan that estimates their numbers."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[distinct_estimate(c, types[c], lg_k=10).alias(f"n{i}") for i, c in enumerate(columns)]).first() if columns else []
    return [c for c, n in zip(columns, row) if (n or 0) > WIDE_VALUES]


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cramér's V for every unordered pair of ``columns``: ``column_a, column_b, n_rows, cramers_v``.

    Pairs with no row where both are present get ``n_rows`` 0 and V 0.0.
    """
    spark = df.sparkSession
    measured = cramers_v_from_counts(pair_counts(df, columns, wide_columns(df, columns)))
    all_pairs = spark.createDataFrame(
        [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))],
        "column_a string, column_b string",
    )
    return all_pairs.join(measured, ["column_a", "column_b"], "left").select(
        "column_a",
        "column_b",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("cramers_v", F.lit(0.0)).alias("cramers_v"),
    )


def compounding_pairs(
    df: DataFrame, biased_columns: Sequence[str], v_threshold: float = DEFAULT_V_THRESHOLD, wide: Sequence[str] = ()
) -> DataFrame:
    """Pairs of biased columns whose rounded V reaches ``v_threshold``, in audit order.

    ``wide`` names those with many distinct values.
    """
    v = cramers_v_from_counts(pair_counts(df, biased_columns, wide))
    return v.where(F.col("cramers_v") >= F.lit(v_threshold)).select("column_a", "column_b", "cramers_v")


def compounding_partners(pairs: DataFrame, columns: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """For every audited column, its partners ``[(column_name, cramers_v)]`` in audit order.

    ``columns`` holds ``scope..., column_name, position``. The list is empty,
    never null, for a column without partners. Partnership is symmetric by
    construction: each pair is listed from both ends.
    """
    sc = [F.col(f"`{s}`") for s in scope]
    both = pairs.select(*sc, F.col("column_a").alias("column_name"), F.col("column_b").alias("partner"), "cramers_v").unionByName(
        pairs.select(*sc, F.col("column_b").alias("column_name"), F.col("column_a").alias("partner"), "cramers_v")
    )
    pos = columns.select(*sc, F.col("column_name").alias("partner"), F.col("position").alias("partner_position"))
    listed = (
        both.join(pos, [*scope, "partner"])
        .groupBy(*sc, "column_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("partner_position", F.col("partner").alias("column_name"), "cramers_v"))
            ).alias("_p")
        )
        .select(
            *sc,
            "column_name",
            F.transform("_p", lambda x: F.struct(x["column_name"].alias("column_name"), x["cramers_v"].alias("cramers_v"))).alias(
                "partners"
            ),
        )
    )
    empty = F.array().cast("array<struct<column_name:string,cramers_v:double>>")
    return columns.select(*sc, "column_name", "position").join(listed, [*scope, "column_name"], "left").select(
        *sc, "column_name", "position", F.coalesce("partners", empty).alias("partners")
    )


def compounding_groups(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Connected components of the compounding links.

    Minimum-label propagation: every column starts with its own name as label
    and repeatedly takes the smallest label among its neighbours until no
    label changes. The graph has one node per biased column, so it is small,
    but the job stays in Spark so that scoped audits (one graph per upload or
    request) run together. Output: ``scope..., column_name, group_id, group_size``.
    """
    sc = [F.col(f"`{s}`") for s in scope]
    edges = pairs.select(*sc, F.col("column_a").alias("src"), F.col("column_b").alias("dst")).unionByName(
        pairs.select(*sc, F.col("column_b").alias("src"), F.col("column_a").alias("dst"))
    )
    labels = edges.select(*sc, F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), [*scope, "src"]).select(
            *sc, F.col("dst").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offers)
            .groupBy(*sc, "node")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), [*scope, "node"]).where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy(*sc, "label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    out = labels.join(sizes, [*scope, "label"]).select(
        *sc, F.col("node").alias("column_name"), F.col("label").alias("group_id"), "group_size"
    )
    return out
