"""Ordered surrogate keys and skew-aware lookups."""

import os

from pyspark.sql import functions as F

from roadstar.jobs import feed
from roadstar.operators import joins, keys
from roadstar.operators.keys import materialise_ordered, number_materialised, ordered_keys


def test_keys_follow_order_and_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    for parts in (1, 3, 17):
        keyed = ordered_keys(df.repartition(parts), [F.col("v")], "k", partitions=parts)
        rows = keyed.orderBy("k").collect()
        assert [r["k"] for r in rows] == list(range(1, 5001))
        assert [r["v"] for r in rows] == list(range(5000))


def test_copies_get_consecutive_keys_across_tasks(spark):
    # One value repeated 20,000 times (a "hot" group of copies) among unique values.
    hot = spark.range(0, 20000).select(F.lit(500).alias("v"))
    rest = spark.range(0, 1000).select(F.col("id").alias("v"))
    df = hot.unionByName(rest)
    stamped = materialise_ordered(df, [F.col("v")], partitions=8)
    parts = stamped.where("v = 500").select(F.shiftright("_stamp", 33).alias("p")).distinct().count()
    assert parts > 1
    keyed = ordered_keys(df, [F.col("v")], "k", partitions=8)
    ks = sorted(r["k"] for r in keyed.where("v = 500").collect())
    assert ks == list(range(ks[0], ks[0] + 20001))
    assert keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 21000, 21000)


def test_numbered_rows_are_read_by_one_plain_scan(spark):
    stamped = materialise_ordered(spark.range(0, 100), [F.col("id")], partitions=4, unique=True)
    numbered = number_materialised(stamped, "k")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan and "Join" not in plan
    assert numbered.where("k <> id + 1").count() == 0


def test_partitions_without_rows_leave_no_gap_in_the_keys(spark):
    stamps = [(p << 33) + i for p, n in ((1, 2), (4, 3)) for i in range(n)]
    stamped = spark.createDataFrame([(s, None) for s in stamps], "_stamp long, v string")
    assert [tuple(r) for r in number_materialised(stamped, "k").orderBy("k").collect()] == [(None, k) for k in range(1, 6)]
    assert number_materialised(stamped.limit(0), "k").collect() == []


def test_lookup_join_hot_keys_null_safe(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    left = spark.createDataFrame(
        [(None, "a")] * 300 + [(1, "b")] * 5 + [(2, "c")] * 2 + [(9, "z")], "k int, tag string"
    )
    right = spark.createDataFrame([(None, 100), (1, 101), (2, 102)], "k int, id int")
    out = joins.lookup_join(left, right, ["k"], how="left", null_safe=True)
    counts = {(r["k"], r["id"]): r["n"] for r in out.groupBy("k", "id").agg(F.count("*").alias("n")).collect()}
    assert counts == {(None, 100): 300, (1, 101): 5, (2, 102): 2, (9, None): 1}
    inner = joins.lookup_join(left, right, ["k"], how="inner", null_safe=False)
    assert inner.count() == 7


def test_hot_key_rows_are_spread_over_salts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    left = spark.range(0, 4000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"))
    right = spark.range(0, 4000).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v"))
    out = joins.lookup_join(left, right, ["k"], how="left")
    assert out.count() == 4000
    assert out.where("k = 0 and v = 1").count() == 3000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_several_hot_keys_after_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    key = F.when(F.col("id") < 2000, 0).when(F.col("id") < 3500, 1).otherwise(F.col("id"))
    left = spark.range(0, 4000).repartition(5, "id").select("id", key.alias("k"))
    assert {r["k"] for r in joins.hot_keys(left.select("k"), ["k"]).collect()} == {0, 1}
    right = spark.range(0, 4000).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v"))
    out = joins.lookup_join(left, right, ["k"], how="inner")
    assert out.where("v = k + 1").select("id").distinct().count() == out.count() == 4000
