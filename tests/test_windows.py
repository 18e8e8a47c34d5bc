"""Distributed ranks and running sums agree with a brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratocost.functions.windows import row_number, running_sums


def _rows(n=500, keys=4, seed=7):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows.
    return [(i, "hot" if i % 3 == 0 else f"k{rnd.randrange(keys)}", float(rnd.randrange(100))) for i in range(n)]


def test_running_sum_partitioned_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, v double")
    for limit in (0, 10_000):
        out = running_sums(df, {"s": F.col("v")}, [F.col("id")], partition_by=["key"], inclusive=True,
                           single_task_rows=limit)
        got = {r["id"]: r["s"] for r in out.collect()}
        acc = {}
        for i, k, v in sorted(rows):
            acc[k] = acc.get(k, 0.0) + v
            assert got[i] == acc[k]


def test_exclusive_global_running_sum(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "id long, key string, v double")
    out = running_sums(df, {"s": F.col("v")}, [F.col("v").desc(), F.col("id")], inclusive=False, single_task_rows=0)
    got = {r["id"]: r["s"] for r in out.collect()}
    total = 0.0
    for i, _k, v in sorted(rows, key=lambda r: (-r[2], r[0])):
        assert got[i] == total
        total += v


def test_row_number_is_dense_and_ordered(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "id long, key string, v double")
    out = row_number(df, [F.col("v"), F.col("id")], out="rn", single_task_rows=0).collect()
    by_rank = sorted(out, key=lambda r: r["rn"])
    assert [r["rn"] for r in by_rank] == list(range(1, 201))
    assert [r["id"] for r in by_rank] == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
