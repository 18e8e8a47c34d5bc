"""VM tiers and minimum SKU ranks on made-up VM profiles."""

from __future__ import annotations

from stratocost.operators.vmclass import cap_by_region, vm_min_sku, vm_tier

PROFILE = ("vm_name string, std_volumes long, perf_volumes long, std_iops double, std_mbps double, perf_iops double, "
           "perf_mbps double, capacity_gib double, disk_types array<string>")


def test_tiers(spark):
    rows = [
        ("t0", 1, 0, 500.0, 60.0, 0.0, 0.0, 32.0, ["Standard_LRS"]),
        ("t1", 2, 0, 1000.0, 120.0, 0.0, 0.0, 64.0, ["Standard_LRS"]),
        ("t2", 1, 1, 500.0, 60.0, 500.0, 100.0, 64.0, ["Premium_LRS", "Standard_LRS"]),
        ("t3", 0, 2, 0.0, 0.0, 1000.0, 200.0, 64.0, ["Premium_LRS"]),
        ("t4", 0, 2, 0.0, 0.0, 7000.0, 200.0, 64.0, ["Premium_LRS"]),
        ("t4v2", 0, 2, 0.0, 0.0, 2000.0, 200.0, 64.0, ["PremiumV2_LRS"]),
        ("ultra", 0, 2, 0.0, 0.0, 2000.0, 200.0, 64.0, ["UltraSSD_LRS"]),
    ]
    got = {r["vm_name"]: r["vm_tier"] for r in vm_tier(spark.createDataFrame(rows, PROFILE)).collect()}
    assert got == {"t0": 0, "t1": 1, "t2": 2, "t3": 3, "t4": 4, "t4v2": 4, "ultra": 3}


def test_min_rank_and_region_cap(spark):
    catalog = spark.createDataFrame([("A", 200, 180000), ("B", 500, 280000)], "sku string, rank int, iops_limit long")
    rows = [
        ("fast", 0, 2, 0.0, 0.0, 1000.0, 1900.0, 1.0, []),
        ("mid", 0, 2, 0.0, 0.0, 1000.0, 1100.0, 1.0, []),
        ("iops", 0, 2, 0.0, 0.0, 260000.0, 100.0, 1.0, []),
        ("slow", 0, 2, 0.0, 0.0, 1000.0, 100.0, 1.0, []),
    ]
    prof = vm_min_sku(spark.createDataFrame(rows, PROFILE), catalog)
    got = {r["vm_name"]: r["min_rank"] for r in prof.collect()}
    assert got == {"fast": 500, "mid": 200, "iops": 500, "slow": 100}
    regions = spark.createDataFrame([("fast", "west"), ("iops", "east")], "vm_name string, region string")
    ranks = spark.createDataFrame([("West", 200), ("east", 500)], "region string, rank int")
    capped = {r["vm_name"]: r["min_rank"] for r in cap_by_region(prof, regions, ranks).collect()}
    assert capped["fast"] == 200 and capped["iops"] == 500
