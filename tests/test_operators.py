"""Generic operators on generated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelake.operators import latest_per_key, number_rows, top_n_per_group


def test_number_rows_is_a_total_order_across_partitions(spark):
    df = spark.range(20000).select((F.col("id") % 997).alias("k"), F.col("id").alias("v")) \
        .repartition(13)
    numbered = number_rows(df, [F.col("k").desc(), F.col("v").asc()], "position")
    rows = numbered.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 20001))
    keys = [(-r.k, r.v) for r in rows]
    assert keys == sorted(keys)


def test_number_rows_with_ties_and_limit(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, s string")
    full = sorted((r.position, r.k) for r in number_rows(df, [F.col("k").asc_nulls_last()]).collect())
    assert full == [(1, 1), (2, 1), (3, 2), (4, None)]
    top = sorted(r.position for r in number_rows(df, [F.col("k").desc_nulls_last()], limit=2).collect())
    assert top == [1, 2]


def test_hot_key_groups_keep_exact_results(spark):
    # One key holds a third of the rows, spread over every partition.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string"))
        .alias("key"), F.col("id").alias("v")).repartition(17)
    latest = {r.key: r.v for r in latest_per_key(df, ["key"], [F.col("v").desc()]).collect()}
    assert latest["hot"] == 29997 and len(latest) == 501
    top = top_n_per_group(df, ["key"], [F.col("v").desc()], 3).filter(F.col("key") == "hot")
    assert sorted(r.v for r in top.collect()) == [29991, 29994, 29997]
