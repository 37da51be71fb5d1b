"""Edges of single operators, on small tables with known rows."""

import os

from pyspark.sql import functions as F

from skewaudit.operators.association import compounding_groups
from skewaudit.operators.distribution import quick_skew_estimate
from skewaudit.operators.profile import column_cardinality
from skewaudit.plans import streams, tpch


def test_a_long_chain_is_one_group(spark):
    names = [f"c{k:02}" for k in range(70)]
    pairs = spark.createDataFrame(list(zip(names, names[1:])), "column_a string, column_b string")
    groups = compounding_groups(pairs.coalesce(1)).collect()
    assert {(row.group_id, row.group_size) for row in groups} == {("c00", 70)}


def test_a_real_sample_is_close(spark):
    table = spark.range(400_000).select(F.when(F.col("id") % 10 < 8, "a").otherwise("b").alias("v"))
    row = quick_skew_estimate(table, ["v"]).first()
    assert row.sample_rows < 200_000 and abs(row.est_share - 0.8) < 0.01 and row.est_biased


def test_instants_of_a_repeated_hour_are_two_values(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_seconds(s) as t from values 1730611800, 1730615400 as v(s)")
        assert column_cardinality(times).first().n_distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_name_test_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "c_name string, c_mktsegment string").write.parquet(f"{tmp_path}/customer.parquet")
    assert tpch.chi_squared_name_segment(spark, str(tmp_path)).collect() == [(0, None, 0, None, None)]


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    exports = spark.read.parquet(os.path.join(small, "loan_decisions.parquet"))
    exports.repartition(3).write.parquet(f"{tmp_path}/loan_decisions.parquet")
    jobs = [streams.stream_current_decisions, streams.stream_audit_cells, streams.stream_monthly_approval, streams.stream_outcome_gap]
    for job in jobs:
        one, many = job(spark, small), job(spark, str(tmp_path))
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
