"""Gap-free keys equal a plain global row_number, whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from autostar.operators.keys import asc, assign_sequential_keys, one_per_grain


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_match_row_number(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = [(f"k{i % 37:03d}" if i % 11 else None, i % 5, i) for i in range(500)]
        df = spark.createDataFrame(rows, "a string, b int, c int").repartition(7)
        order = [*asc(["a", "b"]), F.col("c").asc()]
        got = assign_sequential_keys(df, order, "key").select("key", "a", "b", "c")
        want = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        assert sorted(got.collect()) == sorted(want.select("key", "a", "b", "c").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keys_offset_and_empty(spark):
    df = spark.createDataFrame([("x",), ("y",)], "a string")
    assert [r.key for r in assign_sequential_keys(df, asc(["a"]), "key", offset=10).orderBy("a").collect()] == [11, 12]
    empty = df.where("a = 'none'")
    assert assign_sequential_keys(empty, asc(["a"]), "key").count() == 0


def test_identical_rows_take_consecutive_keys(spark):
    # one value repeated many times next to rare ones
    rows = [("hot",)] * 300 + [("a",), ("z",)]
    df = spark.createDataFrame(rows, "a string").withColumn("pos", F.monotonically_increasing_id())
    keyed = assign_sequential_keys(df, [*asc(["a"]), F.col("pos").asc()], "key")
    keys = {r.a: [] for r in keyed.collect()}
    for r in keyed.collect():
        keys[r.a].append(r.key)
    assert keys["a"] == [1]
    assert sorted(keys["hot"]) == list(range(2, 302))
    assert keys["z"] == [302]


def test_one_per_grain_null_grain_and_order(spark):
    df = spark.createDataFrame(
        [("g1", 3), ("g1", 1), (None, 5), (None, 2), ("g2", None), ("g2", 4)], "g string, v int"
    )
    got = {(r.g, r.v) for r in one_per_grain(df, ["g"], [F.col("v").asc_nulls_last()]).collect()}
    assert got == {("g1", 1), (None, 2), ("g2", 4)}
