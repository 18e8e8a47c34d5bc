"""The parse job: raw export lines to the priced, classified, grouped inventory.

Order matters: disks are priced first (pricing
replaces IOPS and MBps of tiered disks), VM profiles use those effective
values and include OS disks and every status, group ids are given before any
filter, and eligibility is decided last.  Rejected rows stay in the output
with a reason and null costs.

Scale: VM classes and placement groups are aggregated from the few columns
that they need and brought together with zones in one narrow table, so that the whole
rows are shuffled once, before derived columns widen them, and written once.
Price books and rules are small broadcast dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocost.operators.cleaning import classify_disks, clean_inventory, flag_os_disks, floor_disk_size
from stratocost.operators.placement import (
    assign_groups,
    disk_places,
    eligibility,
    remap_zones,
    replication_targets,
    with_places,
)
from stratocost.operators.pricing import PriceBooks, price_disks
from stratocost.operators.vmclass import vm_classes
from stratocost.session import cut_lineage, small

# Version of the parse rules; part of the key of stored parsed inventories.
PARSE_VERSION = "parse-2"

# Columns of the stored priced inventory, in order.
PARSED_COLUMNS = [
    "export_file", "line_no", "disk_id", "vm_name", "account", "region", "zone", "network", "disk_type",
    "family", "redundancy", "size_gib", "paid_gib", "eff_iops", "eff_mbps", "cap_cost", "perf_cost",
    "snap_cost", "total_cost", "price_status", "reject_reason", "physical_zone", "account_alias",
    "replica_zone", "is_os", "vm_tier", "min_rank", "group_id", "eligible",
]

# Further columns kept in the stored dataset for later jobs and drill-down.
EXTRA_COLUMNS = [
    "status", "raw_size_gib", "floored", "tier", "measured", "snapshot_gb", "snap_unit_cost", "iops", "mbps",
    "root_flag", "disk_usage", "description", "min_sku",
]


def priced_inventory(raw: DataFrame, books: PriceBooks) -> DataFrame:
    """Clean, classify, floor and price the raw rows (narrow, one pass)."""
    return price_disks(classified_inventory(raw), books)


def classified_inventory(raw: DataFrame) -> DataFrame:
    return floor_disk_size(classify_disks(clean_inventory(raw)))


def parse_inventory(
    raw: DataFrame,
    books: PriceBooks,
    zone_map: DataFrame,
    rules: DataFrame,
    region_ranks: DataFrame | None,
    catalog: DataFrame,
) -> DataFrame:
    """The full parse: one row per raw row with a disk type, repeats kept."""
    clean = clean_inventory(raw)
    disks = floor_disk_size(classify_disks(clean))
    places = disk_places(disks, assign_groups(disks), vm_classes(price_disks(disks, books), catalog))
    replicas = cut_lineage(replication_targets(places, rules), "replicas").withColumnsRenamed({"region": "_rr", "zone": "_rz"})
    places = remap_zones(places, zone_map).join(
        small(replicas), (F.col("region") == F.col("_rr")) & (F.col("zone") == F.col("_rz")), "left"
    ).drop("_rr", "_rz")
    out = price_disks(floor_disk_size(classify_disks(with_places(clean, places))), books)
    out = flag_os_disks(out)
    out = eligibility(out, region_ranks)
    out = out.withColumnRenamed("size_gib", "raw_size_gib").withColumnRenamed("floored_gib", "size_gib")
    return out.select(*PARSED_COLUMNS, *EXTRA_COLUMNS)


def usable(parsed: DataFrame) -> DataFrame:
    """Rows that enter the analysis: eligible and not rejected by pricing."""
    return parsed.where(F.col("eligible") & F.col("reject_reason").isNull())
