"""Stored tables are built once per key and never reuse an interrupted write."""

from __future__ import annotations

import pytest

from stratocost.session import cut_lineage, stored, stored_path, work_path


def test_stored_builds_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert stored(spark, "t-once", build).count() == 5
    assert stored(spark, "t-once", build).count() == 5
    assert len(calls) == 1


def test_interrupted_write_is_never_read(spark):
    def broken():
        # The write fails after some rows; made up for the test.
        return spark.range(0, 5, 1, 5).selectExpr("if(id = 4, raise_error('stopped'), id) as id")

    with pytest.raises(Exception, match="stopped"):
        stored(spark, "t-broken", broken)
    assert stored_path(spark, "t-broken") is None
    assert stored(spark, "t-broken", lambda: spark.range(5)).count() == 5
    assert spark.read.parquet(stored_path(spark, "t-broken")).count() == 5
    # A leftover beside the complete table, without a record.
    spark.range(2).write.parquet(work_path(spark, "stored", "t-broken", "tables", "leftover"))
    assert stored(spark, "t-broken", broken).count() == 5


def test_intermediate_tables_are_stored_with_zstd(spark):
    files = cut_lineage(spark.range(3), "numbers").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
