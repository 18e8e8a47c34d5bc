"""Properties of the analyses on the smallest estate, checked against brute force."""

from __future__ import annotations

import heapq

import pytest
from pyspark.sql import functions as F
from stratocost.plans import report_jobs as RJ
from tests.compare import duck
from stratocost.plans import reference_sql as SQL


def test_sketch_is_within_its_error_bounds(spark, small_dir):
    got = {r["region"]: r for r in RJ.region_capacity_sketch_job(spark, small_dir).collect()}
    con = duck(small_dir)
    exact = con.execute(SQL.PARSED_CTE + """
        SELECT region, count(*) AS disks, count(DISTINCT vm_name) AS vms, list(size_gib ORDER BY size_gib) AS sizes
        FROM usable GROUP BY region""").fetchall()
    for region, disks, vms, sizes in exact:
        g = got[region]
        assert g["disks"] == disks
        assert abs(g["approx_vms"] - vms) <= max(1, 0.05 * vms)
        for q, col in ((0.5, "p50_gib"), (0.95, "p95_gib")):
            lo = sum(1 for s in sizes if s < g[col])
            hi = sum(1 for s in sizes if s <= g[col])
            target = q * disks
            assert lo - 0.01 * disks - 1 <= target <= hi + 0.01 * disks + 1
