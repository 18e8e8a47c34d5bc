"""Disk prices: the worked examples, tier edges and price-key statuses."""

from __future__ import annotations

import pytest

from stratocost.operators.cleaning import classify_disks, clean_inventory, floor_disk_size
from stratocost.operators.pricing import PriceBooks, price_disks, rescale_snapshots
from stratocost.sources.prices import infra_price_book
from tests.builders import _item, disk, pages_frame, raw_frame, region_items


def _priced(spark, rows, items=None):
    books = PriceBooks.from_pages(pages_frame(spark, items or region_items()))
    floored = floor_disk_size(classify_disks(clean_inventory(raw_frame(spark, rows))))
    return {r["line_no"]: r for r in price_disks(floored, books).collect()}


def test_worked_examples(spark):
    rows = [
        disk(2, "Premium_LRS", "200"),
        disk(3, "Premium_LRS", "4.9"),
        disk(4, "Standard_LRS", "0"),
        disk(5, "PremiumV2_LRS", "1024", "7000", "250"),
        disk(6, "PremiumV2_LRS", "256", "1500", "50"),
        disk(7, "UltraSSD_LRS", "100", "1000", ""),
    ]
    p = _priced(spark, rows)
    snap = 0.66 * 1.05 * 0.05
    assert p[2]["total_cost"] == pytest.approx(32.0 + 200 * snap)
    assert (p[2]["eff_iops"], p[2]["eff_mbps"], p[2]["paid_gib"]) == (1100.0, 125.0, 256.0)
    assert p[3]["total_cost"] == pytest.approx(0.5 + 4 * snap)
    assert p[4]["total_cost"] == pytest.approx(2.6088)
    assert (p[4]["eff_iops"], p[4]["eff_mbps"]) == (500.0, 60.0)
    assert p[5]["total_cost"] == pytest.approx(143.16755)
    assert p[6]["total_cost"] == pytest.approx(29.4272)
    assert (p[6]["eff_iops"], p[6]["eff_mbps"]) == (3000.0, 125.0)
    assert p[7]["total_cost"] == pytest.approx(111.87)
    for r in p.values():
        assert r["cap_cost"] + r["perf_cost"] + r["snap_cost"] == pytest.approx(r["total_cost"])
        assert r["price_status"] == "ok"


@pytest.mark.parametrize("disk_type", ["Premium_LRS", "Standard_LRS", "StandardSSD_LRS"])
@pytest.mark.parametrize("size, tier_gib, reject", [
    ("4", 4.0, None), ("5", 8.0, None), ("32768", 32768.0, None), ("32768.9", 32768.0, None),
    ("32769", None, "size above tier maximum"), ("40000", None, "size above tier maximum"),
])
def test_tier_edges(spark, disk_type, size, tier_gib, reject):
    if disk_type == "Standard_LRS" and tier_gib is not None and tier_gib < 32:
        tier_gib = 32.0
    r = _priced(spark, [disk(2, disk_type, size)])[2]
    assert r["paid_gib"] == tier_gib and r["reject_reason"] == reject
    if reject:
        assert r["total_cost"] is None and r["price_status"] is None


def test_unknown_family_is_rejected_with_null_costs(spark):
    r = _priced(spark, [disk(2, "gp3", "100")])[2]
    assert r["reject_reason"] == "unknown family" and r["cap_cost"] is None


def test_missing_and_ambiguous_prices(spark):
    items = region_items() + [_item("Premium SSD Managed Disks", "P30 LRS", "P30 LRS Disk", "testregion", 1.0)]
    rows = [disk(2, "Premium_LRS", "1000"), disk(3, "Standard_ZRS", "100"), disk(4, "Premium_LRS", "100", region="x")]
    p = _priced(spark, rows, items)
    assert (p[2]["price_status"], p[2]["cap_cost"]) == ("ambiguous", 0.0)
    assert (p[3]["price_status"], p[3]["cap_cost"]) == ("missing", 0.0)
    assert p[4]["price_status"] == "missing"


def test_measured_snapshots_and_restating(spark):
    rows = [disk(2, "Premium_LRS", "200", snapshot="40"), disk(3, "Premium_LRS", "200")]
    books = PriceBooks.from_pages(pages_frame(spark, region_items()))
    floored = floor_disk_size(classify_disks(clean_inventory(raw_frame(spark, rows))))
    priced = price_disks(floored, books)
    out = {r["line_no"]: r for r in rescale_snapshots(priced, 0.3).collect()}
    assert out[2]["snap_cost"] == pytest.approx(2.0) and out[2]["new_snap_cost"] == pytest.approx(2.0)
    assert out[3]["new_snap_cost"] == pytest.approx(0.66 * 200 * 0.05 * 1.15)
    back = {r["line_no"]: r for r in rescale_snapshots(priced, 0.1).collect()}
    assert back[3]["new_snap_cost"] == pytest.approx(back[3]["snap_cost"])


def test_controller_rates_leave_out_missing_prices(spark):
    item = "arm_region_name string, service_name string, product_name string, meter_name string, arm_sku_name string, price_type string, reservation_term string, retail_price double, page_no long, item_pos int"
    vm = lambda region, price, place, kind="Consumption", term=None, meter="D8": (region, "Virtual Machines", "Dsv5", meter, "vm8", kind, term, price, 1, place)
    items = spark.createDataFrame(
        [vm("a", 2.0, 3), vm("a", 1.0, 4), vm("a", 36.0, 5, "Reservation", "3 Years"), vm("a", None, 6, "Reservation", "3 Years"),
         vm("b", None, 7), vm("b", 0.0, 8, "Reservation", "1 Year"), vm("b", 9.0, 9, meter="D8 Spot")], item)
    catalog = spark.createDataFrame([("m1", "vm8")], "sku string, vm_size string")
    rates = {(r.region, r.term): (r.month_rate, r.price_status) for r in infra_price_book(items, catalog).collect()}
    assert rates == {("a", "onDemand"): (1460.0, "ambiguous"), ("a", "3 Years"): (1.0, "ok"), ("b", "1 Year"): (0.0, "ok")}
