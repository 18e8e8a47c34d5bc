"""Planned fleets and workloads expand to the expected rows."""

from __future__ import annotations

from stratocost.operators.fleet import estimate_vm_costs, expand_fleet, expand_workload, planned_disks, rejected_specs, size_volumes
from stratocost.plans.fleet_jobs import size_planned_estates_job
from stratocost.sources.datasets import load_dataset

DRIVES = ("array<struct<disk_type:string, root:boolean, size_gib:double, iops:bigint, mbps:bigint, role:string, "
          "status:string, min_sku:string>>")
SPEC = ("spec_id long, customer string, description string, prefix string, os_type string, region string, "
        f"accounts array<string>, zones array<string>, networks array<string>, instances int, min_sku string, drives {DRIVES}")


def test_invalid_specs_are_refused_whole(spark):
    good = [("Premium_LRS", True, 64.0, None, None, "os", None, None)]
    bad = [("Premium_LRS", True, 64.0, 500, None, "os", None, None)]
    specs = spark.createDataFrame([
        (1, "c", "d", "p", "Linux", "eastus", ["a"], ["1", "2"], ["n"], 3, "X20R1", good),
        (2, "c", "d", "p", "Linux", "eastus", ["a"], ["1"], ["n"], 3, None, bad),
        (3, "c", "d", "p", "Linux", "eastus", [], ["1"], ["n"], 3, None, good),
        (4, "c", "d", "p", "Linux", "eastus", ["a"], ["1"], ["n"], 0, None, good),
    ], SPEC)
    rows = expand_fleet(specs).collect()
    assert len(rows) == 6 and {r["spec_id"] for r in rows} == {1}
    assert len({r["vm_name"] for r in rows}) == 6 and {r["min_sku"] for r in rows} == {"X20R1"}
    assert [r["spec_id"] for r in rejected_specs(specs).collect()] == [2]


def test_workload_by_count_and_capacity(spark):
    templates = spark.createDataFrame([
        ("t1", "T1", "db", "S", "X10R1", [("Premium_LRS", True, 200.0, None, None, "os", None, None),
                                          ("Premium_LRS", False, 824.0, None, None, "data", None, None)]),
    ], f"template_key string, label string, family string, vm_size string, min_sku string, drives {DRIVES}")
    items = spark.createDataFrame([
        (1, "w", " t1 ", "count", 2, None, "", "", "net", None),
        (2, "w", "t1", "Capacity", None, 3.5, "westeurope", "2", "net", None),
        (3, "w", "t1", "capacity", None, 0.5, "", "", "", None),
        (4, "w", "nope", "count", 5, None, "", "", "", None),
        (5, "w", "t1", "bulk", 5, None, "", "", "", None),
    ], "item_id long, workload string, template_key string, mode string, count long, capacity_tib double, "
       "region string, zone string, network string, created_at timestamp")
    rows = expand_workload(items, templates).collect()
    per = {}
    for r in rows:
        per.setdefault(r["item_id"], set()).add(r["instance"])
    assert per == {1: {1, 2}, 2: {1, 2, 3}}
    first = [r for r in rows if r["item_id"] == 1][0]
    assert (first["region"], first["zone"], first["template_key"]) == ("eastus", "0", "t1")
    vols = {r["item_id"]: r for r in size_volumes(items, templates).collect()}
    assert vols[2]["volumes"] == 1 and vols[2]["volume_gib"] == 8192


def test_vm_costs_by_hand(spark):
    def drive(kind, size, iops=None, mbps=None):
        return kind, False, size, iops, mbps, "data", None, None

    templates = spark.createDataFrame([
        ("steps", "S", [drive("Premium_LRS", 100.0), drive("Premium_LRS", 64.0)]),
        ("metered", "S", [drive("PremiumV2_LRS", 10.0, 3500, 100)]),
        ("too large", "S", [drive("Premium_LRS", 500.0), drive("Premium_LRS", 64.0)]),
        ("no family", "none", [drive("Standard_LRS", 64.0)]),
        ("no compute", "null", [drive("Premium_LRS", 1.0)]),
        ("bare", "S", []),
    ], f"template_key string, vm_size string, drives {DRIVES}").selectExpr("*", "'' as min_sku", "'' as label")
    card = spark.createDataFrame([
        ("premium", None, None, None, None, None, [(128, 20.0), (64, 10.0)]),
        ("premium_v2", 0.5, 0.01, 1.0, 3000, 125, None),
    ], "family string, per_gib double, per_iops double, per_mbps double, free_iops long, free_mbps long, "
       "steps array<struct<up_to_gib:bigint, month_rate:double>>")
    compute = spark.createDataFrame([("S", 100.0), ("null", None)], "vm_size string, month_rate double")
    items = templates.selectExpr("1L as item_id", "'w' as workload", "template_key", "'count' as mode", "2L as count", "cast(null as double) as capacity_tib")
    rows = estimate_vm_costs(items, templates, card, compute).collect()
    assert len(rows) == 12
    assert {r.template_key: (r.drives, r.storage, r.compute, r.total, r.status) for r in rows} == {
        "steps": (2, 30.0, 100.0, 130.0, "priced"),
        "metered": (1, 10.0, 100.0, 110.0, "priced"),
        "too large": (2, None, 100.0, None, "no drive price"),
        "no family": (1, None, None, None, "no prices"),
        "no compute": (1, 10.0, None, None, "no compute price"),
        "bare": (0, 0.0, 100.0, 100.0, "priced"),
    }


def test_planned_disks_keep_their_estate(spark):
    drive = [("Premium_LRS", False, 1e8, None, None, "data", None, None)]
    specs = spark.createDataFrame([
        (1, "c", None, "p", None, "eastus", ["a", "a"], ["1"], ["n"], 2, None, drive),
        (2, None, None, "p", None, "eastus", ["a"], ["1"], ["n"], 1, None, drive),
    ], SPEC)
    templates = spark.createDataFrame([("t", "T", "db", "S", None, drive)], f"template_key string, label string, family string, vm_size string, min_sku string, drives {DRIVES}")
    items = spark.createDataFrame([(1, "w", "t", "count", 3, None, None, None, " ")],
                                  "item_id long, workload string, template_key string, mode string, count long, capacity_tib double, region string, zone string, network string")
    rows = planned_disks(specs, items, templates).collect()
    found = sorted((r.source, r.estate or "", r.subscription, r.vnet, r.disk_status) for r in rows)
    assert found == [("fleet", "", "a", "n", "Attached")] + [("fleet", "c", "a", "n", "Attached")] * 2 + [("workload", "w", "w", "vnet1", "Attached")] * 3
    assert {float(r.disk_size) for r in rows} == {1e8} and "E" not in rows[0].disk_size
    assert len({r.vm_name for r in rows}) == 6


def test_planned_estates_are_stored_one_by_one(spark, small_dir):
    sized = size_planned_estates_job(spark, small_dir).collect()
    own = [r for r in sized if r.source == "workload"]
    name = own[0].estate
    disks = load_dataset(spark, f'planned-{{"source":"workload","estate":"{name}"}}', small_dir)
    assert {(r.source, r.estate) for r in disks.select("source", "estate").distinct().collect()} == {("workload", name)}
    assert disks.where("eligible and reject_reason is null").count() == sum(r.volumes for r in own if r.estate == name)
