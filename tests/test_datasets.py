"""Stored results: versions, estates that share a work folder, and columns under earlier names."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stratocost.plans.service_jobs import service_analysis_job
from stratocost.sources.datasets import find_result, list_runs, load_dataset, load_dataset_at, load_table, save_dataset, save_runs, upgrade_names


def test_a_rerun_is_current_and_the_old_version_stays(spark):
    lineage = spark.createDataFrame([(1,)], "price_pages long")
    a = spark.createDataFrame([("f", 1, 10.0), ("f", 1, 10.0), ("g", 2, 3.0)], "export_file string, line_no long, total_cost double")
    out = save_dataset(spark, a, "t1", lineage, {"efficiency": 0.66}, {"disk": a.limit(1)})
    first = find_result(spark, "", "dataset", "t1").version
    save_dataset(spark, a.where(F.col("line_no") == 2), "t1", lineage, {"efficiency": 0.7})
    assert load_dataset(spark, "t1").count() == 1
    assert sorted(map(tuple, load_dataset(spark, "t1", version=first).collect())) == sorted(map(tuple, a.collect()))
    assert out.count() == 3  # a job that still reads the old version is not disturbed
    assert [r.parameters for r in list_runs(spark, "").where("id = 't1'").collect()] == ['{"efficiency": 0.7}']
    with pytest.raises(ValueError, match="no stored dataset 't2'"):
        load_dataset(spark, "t2")


def test_runs_of_two_estates_are_kept_apart(spark):
    scenarios = spark.createDataFrame([("s-1", 1, "low"), ("s-2", 2, "high")], "run_id string, scenario_id int, name string")
    for estate, cost in (("east", 1.0), ("west", 2.0)):
        rows = spark.createDataFrame([("s-1", cost)], "run_id string, cost double")
        save_runs(spark, "service", {"summary": rows, "none": rows.limit(0)}, scenarios, estate)
    read = lambda estate, run, table: [tuple(r) for r in load_table(spark, estate, "run", run, table).collect()]
    assert read("east", "s-1", "summary") == [(1.0,)] and read("west", "s-1", "summary") == [(2.0,)]
    assert read("east", "s-2", "summary") == read("east", "s-1", "none") == []
    listed = list_runs(spark).where("estate IN ('east', 'west')").collect()
    assert [(r.estate, r.id, r.scenario_id, r.name, r.model) for r in listed] == [
        ("west", "s-1", 1, "low", "service"), ("west", "s-2", 2, "high", "service"),
        ("east", "s-1", 1, "low", "service"), ("east", "s-2", 2, "high", "service"),
    ]


def test_earlier_names(spark):
    # A made-up table as an earlier version stored it.
    old = spark.createDataFrame([("X1", 2.0, 3, "a", 7)], "min_pscd_model string, disk_size double, vm_perf_tier int, account string, group_id int")
    assert upgrade_names(old).columns == ["min_sku", "size_gib", "vm_tier", "account", "group_id"]
    both = spark.createDataFrame([("old", "new")], "min_ec_model string, min_sku string")
    assert upgrade_names(both).columns == both.columns
    path = os.path.join(tempfile.mkdtemp(prefix="old-"), "disks.csv")
    old.write.option("header", True).csv(path)
    assert load_dataset_at(spark, path).columns == ["min_sku", "size_gib", "vm_tier", "account", "group_id"]


def test_many_runs_share_files(spark):
    rows = spark.range(20).select(F.concat(F.lit("many-"), F.col("id").cast("string")).alias("run_id"), "id").coalesce(1)
    stored = save_runs(spark, "test", {"rows": rows}, rows.select("run_id"), "many")["rows"]
    assert len(stored.inputFiles()) == 1
    assert [r.id for r in load_table(spark, "many", "run", "many-7", "rows").collect()] == [7]
