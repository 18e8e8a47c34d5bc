"""Small tables built by the tests, with the column layout of the real inputs.

All rows here are made up for the tests; the prices are round test values,
not market prices.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stratocost.functions.tiers import tier_rows

RAW_COLUMNS = [
    "export_file", "line_no", "disk_id", "vm_name", "subscription", "region", "zone", "vnet", "disk_type",
    "disk_size", "iops", "mbps", "disk_status", "os_type", "root_flag", "disk_usage", "snapshot_gb",
    "snapshot_count", "description", "min_sku",
]
RAW_SCHEMA = "export_file string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[2:])

ITEM = (
    "struct<service_name:string, product_name:string, sku_name:string, meter_name:string, arm_sku_name:string, "
    "arm_region_name:string, price_type:string, reservation_term:string, unit_of_measure:string, "
    "currency_code:string, retail_price:double, unit_price:double, tier_minimum_units:double, "
    "effective_start:timestamp>"
)
PAGES_SCHEMA = f"page_no bigint, fetched_at timestamp, items array<{ITEM}>, next_page_link string"

TIERED_RATE = {"premium": ("Premium SSD Managed Disks", 0.125), "standard_ssd": ("Standard SSD Managed Disks", 0.078125),
               "hdd": ("Standard HDD Managed Disks", 0.046875)}


def disk(line: int, disk_type: str, size: str | None, iops: str | None = None, mbps: str | None = None,
         vm: str | None = "vm-a", region: str = "testregion", root: str = "False", status: str = "Attached",
         snapshot: str | None = None, sub: str = "acct-1", zone: str = "1", vnet: str = "net-1",
         export_file: str = "exports/a.csv") -> dict:
    return {
        "export_file": export_file, "line_no": line, "disk_id": f"d{line}", "vm_name": vm, "subscription": sub,
        "region": region, "zone": zone, "vnet": vnet, "disk_type": disk_type, "disk_size": size, "iops": iops,
        "mbps": mbps, "disk_status": status, "os_type": "Linux", "root_flag": root, "disk_usage": None,
        "snapshot_gb": snapshot, "snapshot_count": None, "description": None, "min_sku": None,
    }


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def _item(product, sku, meter, region, price, price_type="Consumption", term=None, arm_sku="", service="Storage"):
    return (service, product, sku, meter, arm_sku, region, price_type, term, "1/Month", "USD", price, price,
            0.0, datetime(2026, 1, 1))


def region_items(region: str = "testregion") -> list[tuple]:
    """Disk, snapshot, metered and controller prices of one region."""
    items = []
    for family, tier, _lo, hi, _i, _m in tier_rows():
        product, rate = TIERED_RATE[family]
        for red, mult in (("LRS", 1.0), ("ZRS", 1.5)):
            if family == "hdd" and red == "ZRS":
                continue
            items.append(_item(product, f"{tier} {red}", f"{tier} {red} Disk", region, hi * rate * mult))
    items.append(_item("Standard HDD Managed Disks", "Snapshots LRS", "Snapshots LRS Snapshots", region, 0.05))
    for meter, price in (("Premium LRS Provisioned Capacity", 0.00011), ("Premium LRS Provisioned IOPS", 0.000007),
                         ("Premium LRS Provisioned Throughput (MBps)", 0.000055)):
        items.append(_item("Azure Premium SSD v2", "Premium LRS", meter, region, price))
    for meter, price in (("Ultra LRS Provisioned Capacity", 0.00016), ("Ultra LRS Provisioned IOPS", 0.00007),
                         ("Ultra LRS Provisioned Throughput (MBps)", 0.0005)):
        items.append(_item("Ultra Disks", "Ultra LRS", meter, region, price))
    # Excluded meters: an operations meter and a reservation.
    items.append(_item("Premium SSD Managed Disks", "P10 LRS", "P10 LRS Disk Operations", region, 0.0005))
    items.append(_item("Premium SSD Managed Disks", "P10 LRS", "P10 LRS Disk", region, 99.0, "Reservation", "1 Year"))
    return items


def pages_frame(spark: SparkSession, items: list[tuple], per_page: int = 40) -> DataFrame:
    pages = []
    for i in range(0, len(items), per_page):
        pages.append((i // per_page + 1, datetime(2026, 12, 1), items[i:i + per_page], None))
    return spark.createDataFrame(pages, PAGES_SCHEMA)
