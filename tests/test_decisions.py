"""Choices between scenarios and disk types, with results worked out by hand."""

from __future__ import annotations

import pytest

from stratocost.operators.alternatives import cheapest_disk_types
from stratocost.operators.pricing import PriceBooks, price_disks
from stratocost.operators.cleaning import classify_disks, clean_inventory, floor_disk_size
from tests.builders import disk, pages_frame, raw_frame, region_items

SCENARIOS = ("scenario_id long, name string, model string, discount double, margin double, cloud_discount double, min_rate double, "
             "years int, period_months int")


def scenarios(spark):
    return spark.createDataFrame([
        (1, "plain", "dedicated", None, None, None, None, 1, 12),
        (2, "half price", "service", 0.5, 0.2, 0.1, 0.3, 1, 3),
        (3, "nobody", "service", 0.0, 0.0, 0.0, 0.9, 2, 12),
    ], SCENARIOS)


def test_cheapest_type_keeps_size_and_speed(spark):
    books = PriceBooks.from_pages(pages_frame(spark, region_items()))
    raw = raw_frame(spark, [
        disk(1, "Premium_LRS", "100"),  # P10: 16.00; E10: 10.00; S10 is too slow; metered: 8.03
        disk(2, "Premium_ZRS", "100"),  # metered types have no ZRS: E10 ZRS 15.00
        disk(3, "StandardSSD_LRS", "32"),  # E4: 2.50; S4 is too slow; metered: 2.5696
        disk(4, "Premium_LRS", "100", region="nowhere"),  # no prices
    ])
    priced = price_disks(floor_disk_size(classify_disks(clean_inventory(raw))), books)
    priced = priced.drop("size_gib").withColumnRenamed("floored_gib", "size_gib")
    rows = {r.line_no: r for r in cheapest_disk_types(priced, books).collect()}
    assert [rows[i].best_family for i in (1, 2, 3, 4)] == ["premium_v2", "standard_ssd", "standard_ssd", "premium"]
    assert [rows[i].best_cost for i in (1, 2, 3, 4)] == pytest.approx([730 * 100 * 0.00011, 15.0, 2.5, 0.0])
    assert all(r.saving >= 0 for r in rows.values())
