"""Price books built from saved retail price pages.

Each page row holds up to 100 price items.  All pages are read (not only the
first), items are exploded once with their page and position, and three
books are derived: disk prices, controller VM rates and network peering
rates.  The books are small (regions x SKUs x meters) and are broadcast to
the disk scans that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Disk products priced by the analysis.
DISK_PRODUCTS = [
    "Azure Premium SSD v2",
    "Standard SSD Managed Disks",
    "Premium SSD Managed Disks",
    "Standard HDD Managed Disks",
    "Ultra Disks",
]
# Tiered products are priced per SKU ("P30 LRS"), metered ones per meter.
TIERED_PRODUCTS = ["Premium SSD Managed Disks", "Standard SSD Managed Disks", "Standard HDD Managed Disks"]
METERED_PRODUCTS = ["Azure Premium SSD v2", "Ultra Disks"]

# Words that exclude an item when its SKU or meter name contains them, in any case.
EXCLUDED_WORDS = ["reservation", "transactions", "confidential", "burst", "mount", "operations"]

# Metered-disk meters: (family, part) -> meter name.
METERS = {
    ("premium_v2", "cap"): "Premium LRS Provisioned Capacity",
    ("premium_v2", "iops"): "Premium LRS Provisioned IOPS",
    ("premium_v2", "mbps"): "Premium LRS Provisioned Throughput (MBps)",
    ("ultra", "cap"): "Ultra LRS Provisioned Capacity",
    ("ultra", "iops"): "Ultra LRS Provisioned IOPS",
    ("ultra", "mbps"): "Ultra LRS Provisioned Throughput (MBps)",
}

# Snapshot price item, and the price used where a region has none (per GB-month).
SNAPSHOT_PRODUCT = "Standard HDD Managed Disks"
SNAPSHOT_SKU = "Snapshots LRS"
DEFAULT_SNAPSHOT_PRICE = 0.018

# Peering price per GB used when neither the region nor a global item has one.
DEFAULT_PEERING_PER_GB = 0.01

HOURS_PER_MONTH = 730.0


def price_items(pages: DataFrame) -> DataFrame:
    """One row per item of every page, with page_no, position and fetch time."""
    return pages.select(
        "page_no", "fetched_at", F.posexplode("items").alias("item_pos", "it")
    ).select("page_no", "item_pos", "fetched_at", "it.*")


def _excluded(c: str):
    cond = F.lit(False)
    for w in EXCLUDED_WORDS:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(w), F.lit(False))
    return cond


def disk_items(items: DataFrame) -> DataFrame:
    """Priced items of the five disk products, without reservations and excluded meters."""
    return items.where(
        F.col("product_name").isin(DISK_PRODUCTS)
        & (F.coalesce(F.col("sku_name"), F.lit("")) != "")
        & F.col("retail_price").isNotNull() & (F.col("retail_price") != 0)
        & F.col("unit_price").isNotNull() & (F.col("unit_price") != 0)
        & ~F.coalesce(F.col("price_type") == "Reservation", F.lit(False))
        & ~_excluded("sku_name")
        & ~_excluded("meter_name")
    )


def disk_price_book(items: DataFrame) -> DataFrame:
    """The listed prices of ``disk_items``.  Exact repeats collapse; one key with two prices keeps two rows."""
    return (
        disk_items(items)
        .select(
            F.col("arm_region_name").alias("region"),
            F.col("product_name").alias("product"),
            F.col("sku_name").alias("sku"),
            F.col("meter_name").alias("meter"),
            F.col("unit_of_measure").alias("unit"),
            "retail_price",
        )
        .distinct()
    )


def resolve_prices(book: DataFrame) -> DataFrame:
    """A price per key only when exactly one distinct value exists.

    Keys are (region, sku) for tiered products and (region, meter) for
    metered ones.  An ambiguous key has price 0 and status ``ambiguous``.
    """
    keyed = book.select(
        "region",
        F.when(F.col("product").isin(TIERED_PRODUCTS), F.lit("sku")).otherwise(F.lit("meter")).alias("kind"),
        F.when(F.col("product").isin(TIERED_PRODUCTS), F.col("sku")).otherwise(F.col("meter")).alias("name"),
        "retail_price",
    )
    return (
        keyed.groupBy("region", "kind", "name")
        .agg(F.count_distinct("retail_price").alias("distinct_prices"), F.min("retail_price").alias("_p"))
        .select(
            "region", "kind", "name", "distinct_prices",
            F.when(F.col("distinct_prices") == 1, F.col("_p")).otherwise(F.lit(0.0)).alias("price"),
            F.when(F.col("distinct_prices") == 1, F.lit("ok")).otherwise(F.lit("ambiguous")).alias("price_status"),
        )
    )


def snapshot_prices(items: DataFrame) -> DataFrame:
    """Per region, the first snapshot item's price (page, then item order)."""
    return (
        disk_items(items).where((F.col("product_name") == SNAPSHOT_PRODUCT) & (F.col("sku_name") == SNAPSHOT_SKU))
        .groupBy(F.col("arm_region_name").alias("region"))
        .agg(F.min_by("retail_price", F.struct("page_no", "item_pos")).alias("snap_price"))
    )


def infra_price_book(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly controller VM rates per region, array SKU and term.

    Hourly prices are x 730 (term ``onDemand``); reservations are spread over
    12 or 36 months.  Items without a price are left out, so a SKU without a
    priced controller in a region has no row there.  A key with several
    distinct rates is ``ambiguous`` and takes the first one listed.
    """
    vms = catalog.select("sku", "vm_size")
    term_months = (
        F.when(F.col("reservation_term").contains("1"), F.lit(12.0))
        .when(F.col("reservation_term").contains("3"), F.lit(36.0))
    )
    rated = (
        items.where(
            (F.col("service_name") == "Virtual Machines") & F.col("retail_price").isNotNull()
            & ~F.coalesce(F.col("product_name").contains("Windows"), F.lit(False))
            & ~F.coalesce(F.col("meter_name").contains("Spot") | F.col("meter_name").contains("Low"), F.lit(False))
        )
        .join(vms, F.col("arm_sku_name") == F.col("vm_size"))
        .select(
            F.col("arm_region_name").alias("region"),
            "sku",
            "vm_size",
            F.when(F.col("price_type") == "Consumption", F.lit("onDemand"))
            .when(F.col("price_type") == "Reservation", F.col("reservation_term"))
            .alias("term"),
            F.when(F.col("price_type") == "Consumption", F.col("retail_price") * HOURS_PER_MONTH)
            .when(F.col("price_type") == "Reservation", F.col("retail_price") / term_months)
            .alias("rate"),
            F.struct("page_no", "item_pos").alias("_place"),
        )
        .where(F.col("term").isNotNull() & F.col("rate").isNotNull())
    )
    return (
        rated.groupBy("region", "sku", "vm_size", "term")
        .agg(F.count_distinct("rate").alias("_n"), F.min_by("rate", "_place").alias("month_rate"))
        .select(
            "region", "sku", "vm_size", "term", "month_rate",
            F.when(F.col("_n") == 1, F.lit("ok")).otherwise(F.lit("ambiguous")).alias("price_status"),
        )
    )


def peering_rates(items: DataFrame, regions: DataFrame) -> DataFrame:
    """Peering price per GB each way for each region of ``regions``.

    Per direction: the region's item (the last one when several), else the
    lowest price among items with an empty or ``Global`` region, else 0.01.
    """
    peer = items.where(
        F.lower(F.col("meter_name")).contains("intra-region") & F.col("retail_price").isNotNull()
    ).select(
        F.col("arm_region_name").alias("region"),
        F.when(F.lower(F.col("meter_name")).contains("ingress"), F.lit("ingress"))
        .when(F.lower(F.col("meter_name")).contains("egress"), F.lit("egress"))
        .alias("direction"),
        "retail_price", "page_no", "item_pos",
    ).where(F.col("direction").isNotNull())
    is_global = F.coalesce(F.col("region"), F.lit("")).isin("", "Global")
    regional = (
        peer.where(~is_global)
        .groupBy("region")
        .agg(
            F.max_by(F.when(F.col("direction") == "ingress", F.col("retail_price")),
                     F.when(F.col("direction") == "ingress", F.struct("page_no", "item_pos"))).alias("r_in"),
            F.max_by(F.when(F.col("direction") == "egress", F.col("retail_price")),
                     F.when(F.col("direction") == "egress", F.struct("page_no", "item_pos"))).alias("r_out"),
        )
    )
    # Two global fallback prices: one aggregate row of the price items.
    fb = peer.where(is_global).agg(
        F.min(F.when(F.col("direction") == "ingress", F.col("retail_price"))).alias("g_in"),
        F.min(F.when(F.col("direction") == "egress", F.col("retail_price"))).alias("g_out"),
    ).first()
    g_in = F.lit(fb["g_in"] if fb["g_in"] is not None else DEFAULT_PEERING_PER_GB).cast("double")
    g_out = F.lit(fb["g_out"] if fb["g_out"] is not None else DEFAULT_PEERING_PER_GB).cast("double")
    return (
        regions.select("region").where(F.col("region").isNotNull()).distinct()
        .join(regional, "region", "left")
        .select(
            "region",
            F.coalesce("r_in", g_in).alias("ingress"),
            F.coalesce("r_out", g_out).alias("egress"),
            F.when(F.col("r_in").isNotNull() & F.col("r_out").isNotNull(), F.lit("region"))
            .otherwise(F.lit("fallback")).alias("source"),
        )
        .withColumn("per_gb", F.col("ingress") + F.col("egress"))
        .select("region", "ingress", "egress", "per_gb", "source")
    )


def metered_prices(resolved: DataFrame) -> DataFrame:
    """One row per region with the six metered prices and their statuses (pivot)."""
    meters = resolved.where(F.col("kind") == "meter")
    aggs = []
    for (fam, part), meter in METERS.items():
        aggs.append(F.max(F.when(F.col("name") == meter, F.col("price"))).alias(f"{fam}_{part}"))
        aggs.append(F.max(F.when(F.col("name") == meter, F.col("price_status"))).alias(f"{fam}_{part}_status"))
    return meters.groupBy("region").agg(*aggs)


def latest_fetch(pages: DataFrame) -> DataFrame:
    return pages.agg(F.max("fetched_at").alias("prices_fetched_at"), F.count(F.lit(1)).alias("price_pages"))

