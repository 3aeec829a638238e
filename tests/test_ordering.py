"""Distributed order operators equal their single-window definitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import (
    lower_median,
    max_of_preceding,
    number_rows,
    previous_row,
    running_totals,
    top_n_per_group,
)


def _rows(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    # One hot group holds a third of the rows, as a heavily skewed key would.
    data = [(i * 3 + 7, "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}", rnd.randint(0, 500))
            for i in range(n)]
    return spark.createDataFrame(data, "id long, grp string, v int")


def test_number_rows_is_gap_free_and_ordered(spark):
    df = _rows(spark).repartition(7)
    got = number_rows(df, ["grp", "v", "id"], id_col="n", partitions=5)
    rows = sorted(got.collect(), key=lambda r: r["n"])
    assert [r["n"] for r in rows] == list(range(1, df.count() + 1))
    keys = [(r["grp"], r["v"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_number_rows_start(spark):
    got = number_rows(_rows(spark, 50), ["id"], id_col="n", start=101)
    assert sorted(r["n"] for r in got.collect()) == list(range(101, 151))


def test_previous_row_equals_lag(spark):
    df = _rows(spark)
    got = {r["id"]: r["prev_v"] for r in previous_row(df, "grp", ["v", "id"], ["v"]).collect()}
    w = Window.partitionBy("grp").orderBy("v", "id")
    want = {r["id"]: r["p"] for r in df.select("id", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_max_of_preceding_across_blocks(spark):
    df = number_rows(_rows(spark, 1000), ["id"], id_col="pos")
    got = max_of_preceding(df, "pos", "v", 25, "m", block_rows=60)
    w = Window.orderBy("pos").rowsBetween(-25, -1)
    want = {r["pos"]: r["m"] for r in df.select("pos", F.max("v").over(w).alias("m")).collect()}
    assert {r["pos"]: r["m"] for r in got.collect()} == want


def test_top_n_per_group(spark):
    df = _rows(spark)
    got = top_n_per_group(df, "grp", [F.col("v").desc(), F.col("id")], 3, salt_col="id", salts=8)
    w = Window.partitionBy("grp").orderBy(F.col("v").desc(), "id")
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert sorted(got.collect()) == sorted(want.collect())


def test_lower_median(spark):
    for n in (1, 2, 3, 4, 10, 1001):
        df = spark.createDataFrame([(random.Random(n).randint(0, 10**6) * 2 + i,) for i in range(n)], "x long")
        values = sorted(r[0] for r in df.collect())
        assert lower_median(df, "x") == values[(n + 1) // 2 - 1]
    assert lower_median(spark.createDataFrame([], "x long"), "x") is None


def test_running_totals_equal_windows(spark):
    from decimal import Decimal

    df = _rows(spark).withColumn("d", (F.col("v") / 7).cast("decimal(38,15)")).withColumn(
        "maybe", F.when(F.col("v") % 5 == 0, F.col("id"))
    )
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = running_totals(df, "grp", ["id"], {"s": ("sum", "d"), "m": ("max", "maybe")})
        rows = {r["id"]: (r["s"], r["m"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: (r["s"], r["m"]) for r in
            df.select("id", F.sum("d").over(w).alias("s"), F.max("maybe").over(w).alias("m")).collect()}
    assert rows == want
    assert all(isinstance(v[0], Decimal) for v in rows.values())
