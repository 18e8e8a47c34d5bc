"""Export files: mixed headers, extension case, short and over-long rows, round trip."""

from __future__ import annotations

import csv
import os
import tempfile

from stratocost.operators.cleaning import clean_inventory
from stratocost.operators.fleet import expand_fleet
from stratocost.plans.inventory_jobs import parse_inventory_job
from stratocost.sources.exports import map_header, read_exports, write_exports


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_layouts_are_mapped_by_header_name(spark):
    d = tempfile.mkdtemp(prefix="exports-")
    # Made-up exports: the same field under different names and orders.
    _write(os.path.join(d, "a.csv"), "vm_name,diskType,capacity,region\nvm1,Premium_LRS,128,eastus\nvm2,Standard_LRS,64,eastus\n")
    _write(os.path.join(d, "b.CSV"), "\ufeffRegion, Size ,disk_type,HOST NAME\nwesteurope,256,Premium_LRS,vm3\n\nwesteurope,32\n")
    _write(os.path.join(d, "c.Csv"), "disk_type,disk_size\nPremium_LRS,10,extra\nPremium_LRS,11\n")
    _write(os.path.join(d, "d.csv"), "vm_name,region\nvm4,eastus\n")
    _write(os.path.join(d, "e.csv"), "")  # an empty file has nothing to refuse
    _write(os.path.join(d, "notes.txt"), "not an export\n")
    rows, rejected = read_exports(spark, d)
    got = sorted((r.export_file, r.line_no, r.vm_name, r.disk_type, r.disk_size, r.region) for r in rows.collect())
    assert got == [
        ("a.csv", 2, "vm1", "Premium_LRS", "128", "eastus"),
        ("a.csv", 3, "vm2", "Standard_LRS", "64", "eastus"),
        ("b.CSV", 2, "vm3", "Premium_LRS", "256", "westeurope"),
        ("b.CSV", 3, None, None, "32", "westeurope"),
        ("c.Csv", 3, None, "Premium_LRS", "11", "eastus"),
    ]
    assert sorted((r.export_file, r.line_no, r.disk_size, r.reason) for r in rejected.collect()) == [
        ("c.Csv", 2, "10", "more cells than the header"),
        ("d.csv", 1, None, "no column for disk_type and disk_size"),
    ]


def test_cells_stay_as_written(spark):
    d = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(d, "2026", "06"))
    # Made-up cells with all that a CSV file can hold.
    cells = ['a "quoted" word', "one, two", "line one\nline two\r\nline three", " padded\t", "été 中", "x" * 200_000, "NaN", "'", ""]
    with open(os.path.join(d, "2026", "06", "odd.csv"), "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(["description", "Disk Size", "SKU"])
        writer.writerows([cell, i, "Premium_LRS"] for i, cell in enumerate(cells))
    rows = read_exports(spark, d)[0].collect()
    assert {(r.export_file, r.line_no) for r in rows} == {("2026/06/odd.csv", i + 2) for i in range(len(cells))}
    assert [r.description for r in sorted(rows, key=lambda r: r.line_no)] == [cell or None for cell in cells]


def test_unmapped_fields_take_defaults():
    m = map_header(["Host Name", "disk_type", "disk_size", "SKU"])
    assert m["vm_name"] == 0 and m["disk_type"] == 1 and "region" not in m


def test_a_folder_of_exports_is_parsed_like_a_table(spark, small_dir):
    d = os.path.join(tempfile.mkdtemp(prefix="estate-"), "out")
    disks = spark.read.parquet(f"{small_dir}/disk_inventory.parquet")
    write_exports(disks, d)
    columns = ["disk_id", "account", "region", "network", "family", "size_gib", "cap_cost", "eligible"]
    from_files = parse_inventory_job(spark, small_dir, d).select(*columns).collect()
    assert sorted(map(repr, from_files)) == sorted(map(repr, parse_inventory_job(spark, small_dir).select(*columns).collect()))


def test_generated_fleet_round_trips_through_export_files(spark):
    # A made-up archetype: two accounts, one zone, one network, two instances, two drives.
    specs = spark.createDataFrame(
        [(1, "c", "web", "web", "Linux", "eastus", ["a1", "a2"], ["1"], ["n1"], 2, None,
          [("Premium_LRS", True, 128.0, None, None, "os", None, None),
           ("PremiumV2_LRS", False, 512.0, 5000, 200, "data", None, "none")])],
        "spec_id long, customer string, description string, prefix string, os_type string, region string, "
        "accounts array<string>, zones array<string>, networks array<string>, instances int, min_sku string, "
        "drives array<struct<disk_type:string, root:boolean, size_gib:double, iops:bigint, mbps:bigint, "
        "role:string, status:string, min_sku:string>>",
    )
    fleet = expand_fleet(specs)
    assert fleet.count() == 8
    d = os.path.join(tempfile.mkdtemp(prefix="fleet-"), "out")
    write_exports(fleet, d)
    rows, rejected = read_exports(spark, d)
    clean = clean_inventory(rows)
    assert rejected.count() == 0 and clean.count() == 8
    assert sorted({r["account"] for r in clean.collect()}) == ["a1", "a2"]
    assert sum(r["size_gib"] for r in clean.collect()) == 4 * (128.0 + 512.0)
