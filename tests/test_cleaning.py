"""Cleaning of raw export cells, one odd cell at a time."""

from __future__ import annotations

import pytest

from stratocost.operators.cleaning import classify_disks, clean_inventory, floor_disk_size, latest_disks, os_flag
from tests.builders import disk, raw_frame


@pytest.mark.parametrize(
    "cell, size",
    [("", 0.0), (None, 0.0), ("n/a", 0.0), ("12d", 0.0), ("2,048", 0.0), ("NaN", 0.0), ("-1", -1.0), ("0", 0.0),
     ("0.5", 0.5), ("4", 4.0), ("4.9", 4.9), (" 5 ", 5.0), ("\t1024.0", 1024.0), ("+7", 7.0)],
)
def test_size_reads_only_plain_decimals(spark, cell, size):
    out = clean_inventory(raw_frame(spark, [disk(2, "Premium_LRS", cell)])).first()
    assert out["size_gib"] == size


def test_text_fields_are_trimmed_and_defaulted(spark):
    rows = [
        disk(2, " Premium_LRS ", "10", vm="  ", region=" EastUS ", zone="1.0", sub="", vnet=None, status=" Attached"),
        disk(3, "Premium_LRS", "10", zone=None, mbps="", iops="n/a"),
        disk(4, "Premium_LRS", "10", zone="zone-2", mbps="fast", iops="3000"),
        disk(5, "  ", "10"),
        disk(6, None, "10"),
    ]
    out = {r["line_no"]: r for r in clean_inventory(raw_frame(spark, rows)).collect()}
    assert sorted(out) == [2, 3, 4]
    a = out[2]
    assert (a["vm_name"], a["region"], a["zone"], a["account"], a["network"], a["disk_type"], a["status"]) == (
        None, "eastus", "1", "blank", "blank", "Premium_LRS", "attached")
    assert out[3]["zone"] == "0" and out[3]["mbps"] == 125.0 and out[3]["iops"] is None
    assert out[4]["zone"] == "zone-2" and out[4]["mbps"] is None and out[4]["iops"] == 3000.0


@pytest.mark.parametrize(
    "disk_type, family, redundancy",
    [("Premium_LRS", "premium", "LRS"), ("Premium_ZRS", "premium", "ZRS"), ("PremiumV2_LRS", "premium_v2", "LRS"),
     ("Premium SSD v2", "premium", "LRS"), ("StandardSSD_ZRS", "standard_ssd", "ZRS"), ("Standard_LRS", "hdd", "LRS"),
     ("UltraSSD_LRS", "ultra", "LRS"), ("gp3", None, "LRS"), ("PREMIUMV2_LRS", "premium_v2", "LRS")],
)
def test_family_and_redundancy(spark, disk_type, family, redundancy):
    out = classify_disks(clean_inventory(raw_frame(spark, [disk(2, disk_type, "10")]))).first()
    assert (out["family"], out["redundancy"]) == (family, redundancy)


@pytest.mark.parametrize("disk_type, size, floored", [
    ("Standard_LRS", "0", 32.0), ("PremiumV2_LRS", "-1", 1.0), ("Premium_LRS", "", 4.0), ("gp3", "0", 4.0),
    ("Premium_LRS", "0.5", 0.5),
])
def test_floor(spark, disk_type, size, floored):
    out = floor_disk_size(classify_disks(clean_inventory(raw_frame(spark, [disk(2, disk_type, size)])))).first()
    assert out["floored_gib"] == floored


@pytest.mark.parametrize("flag, is_os", [
    ("True", True), ("false", False), ("FALSE", False), ("", False), (" ", False), ("nan", False), ("null", False),
    (None, False), ("0", True), ("no", True), ("yes", True), ("1", True),
])
def test_os_flag_reads_like_the_source_tool(spark, flag, is_os):
    df = spark.createDataFrame([(flag,)], "root_flag string")
    assert df.select(os_flag(df["root_flag"]).alias("x")).first()["x"] is is_os


@pytest.mark.parametrize("usage, marker, devices, is_os", [
    ("data", "data", (), False), ("os", "data", (), True), (None, "data", (), True),
    ("", None, (), True), ("0", None, (), True), ("512", None, (), False), ("/dev/sda", None, ("/dev/sda",), True),
])
def test_os_flag_from_usage(spark, usage, marker, devices, is_os):
    from stratocost.operators.cleaning import os_flag_from_usage

    df = spark.createDataFrame([(usage,)], "disk_usage string")
    assert df.select(os_flag_from_usage(df["disk_usage"], marker, devices).alias("x")).first()["x"] is is_os


def test_the_newest_export_of_a_disk_is_taken_whole(spark):
    rows = [
        ("d1", "b.csv", 2, "2026-06-01", "10"), ("d1", "a.csv", 9, "2026-06-02", None), ("d1", "z.csv", 9, None, "30"),
        ("d2", "a.csv", 3, None, "1"), ("d2", "b.csv", 2, None, "2"), ("d2", "b.csv", 10, None, "3"), ("d2", "b.csv", 10, None, "3"),
        ("D2", "a.csv", 4, None, ""),
    ]
    raw = spark.createDataFrame(rows, "disk_id string, export_file string, line_no long, captured_at string, disk_size string")
    for again in (raw, raw.union(raw.where("export_file = 'a.csv'"))):  # loading a file once more changes copies alone
        out = latest_disks(again).collect()
        assert {(r.disk_id, r.export_file, r.line_no, r.disk_size) for r in out} == {
            ("d1", "a.csv", 9, None), ("d2", "b.csv", 10, "3"), ("D2", "a.csv", 4, ""),
        }
        assert sum(r.copies for r in out) == again.count()
