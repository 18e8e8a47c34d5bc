"""The parse moves whole disk rows between tasks once."""

from __future__ import annotations

import re

from stratocost.operators.pricing import PriceBooks
from stratocost.plans.parse import parse_inventory
from tests.builders import disk, pages_frame, raw_frame, region_items


def test_whole_rows_are_shuffled_once(spark, capsys):
    raw = raw_frame(spark, [
        disk(1, "Premium_LRS", "100", vm="a"), disk(2, "Premium_LRS", "100", vm=None), disk(3, "Premium_LRS", "100", vm="a", sub="acct-2"),
        disk(4, "Premium_LRS", "100", vm="b", region=None),
    ])
    catalog = spark.createDataFrame([("X20R1", 200, "vm", 100), ("X50R1", 500, "vm", 200)], "sku string, rank int, vm_size string, iops_limit long")
    zones = spark.createDataFrame([("acct-1", "1", "3", "first")], "account string, zone string, physical_zone string, account_alias string")
    rules = spark.createDataFrame([(1, "*", "1", "2")], "position int, region string, source_zone string, target_zone string")
    ranks = spark.createDataFrame([("testregion", 500)], "region string, rank int")
    parsed = parse_inventory(raw, PriceBooks.from_pages(pages_frame(spark, region_items())), zones, rules, ranks, catalog)
    columns = ["line_no", "group_id", "min_rank", "physical_zone", "account_alias", "replica_zone"]
    parsed.explain()
    plan = capsys.readouterr().out
    assert sorted(map(tuple, parsed.select(*columns).collect())) == [
        (1, 1, 500, "3", "first", "2"), (2, 1, 100, "3", "first", "2"), (3, 2, 500, "1", "acct-2", "2"), (4, None, 500, "3", "first", None),
    ]
    assert plan.count("hashpartitioning(coalesce(account") == 1  # the narrow table has its own column names
    assert " AS redundancy" not in plan.split("hashpartitioning(coalesce(account")[1]  # derived after the shuffle, not carried through it
    assert not re.search(r"hashpartitioning\(region#\d+, zone#", plan)  # replica zones are few and go to every task
