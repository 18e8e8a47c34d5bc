"""Samples of column values against looking at one row after the other."""

from __future__ import annotations

import random

from stratocost.operators.reports import column_samples


def test_first_distinct_values_in_input_order(spark):
    draw = random.Random(6)
    cells = [None, "", "  ", " a", "a", "B", "b", "É", *map(str, range(40))]
    rows = [(f"f{draw.randrange(9)}.csv", line, draw.choice(cells), draw.choice(cells[:4])) for line in range(2, 900)]
    raw = spark.createDataFrame(rows, "export_file string, line_no int, zone string, vnet string").repartition(7)
    expected = set()
    for place, column in ((2, "zone"), (3, "vnet")):
        seen = dict.fromkeys(r[place] for r in sorted(rows, key=lambda r: r[:2]) if (r[place] or "").strip())
        expected |= {(column, i + 1, value) for i, value in enumerate(list(seen)[:5])}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        assert {tuple(r) for r in column_samples(raw, 5, ["zone", "vnet"]).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert column_samples(raw.limit(0), 5, ["zone", "vnet"]).count() == 0
