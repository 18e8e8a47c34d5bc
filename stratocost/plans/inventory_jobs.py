"""Jobs over one estate folder: cleaning, pricing and placement reports.

Each function takes a Spark session and the folder holding the estate's
tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.operators import cleaning as C
from stratocost.operators import placement as PL
from stratocost.operators import pricing as PR
from stratocost.operators import vmclass as V
from stratocost.plans.estate import Estate
from stratocost.session import cut_lineage
from stratocost.sources import prices as P

# Default search of the drill-down view: literal terms, not patterns.
DEFAULT_SEARCH_TERMS = ["sql", "Archive", "a+b"]
# Default VM name patterns (regular expressions).
DEFAULT_VM_PATTERNS = ["^sql-", "erp|etl"]
# Default network labels, in order.
DEFAULT_NETWORK_LABELS = ["hub", "core", "spoke"]
# Snapshot rate used to restate a parsed inventory.
RESTATE_RATE = 0.3


def clean_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return Estate(spark, root).clean.select(*C.CLEAN_COLUMNS)


def latest_disks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the newest export of every disk with all its columns, ready to be parsed."""
    chosen = cut_lineage(C.latest_disks(Estate(spark, root).raw), "latest-disks")
    return chosen.select("disk_id", "export_file", "line_no", "captured_at", "disk_size", "disk_status", "copies")


def validate_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_inventory(Estate(spark, root).raw)


def classify_disks_job(spark: SparkSession, root: str) -> DataFrame:
    return C.disk_type_classes(Estate(spark, root).clean)


def floor_disk_size_job(spark: SparkSession, root: str) -> DataFrame:
    return Estate(spark, root).floored.select("export_file", "line_no", "family", "size_gib", "floored_gib", "floored")


def flag_os_disks_job(spark: SparkSession, root: str) -> DataFrame:
    return C.os_flag_values(Estate(spark, root).floored)


def eligible_disks_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    kept = PL.eligibility(C.flag_os_disks(e.floored), e.tables.region_ranks).where("eligible")
    return kept.groupBy("region").agg(
        F.count(F.lit(1)).alias("disks"), F.sum("floored_gib").alias("capacity_gib")
    )


def filter_vms_job(spark: SparkSession, root: str) -> DataFrame:
    kept = C.filter_vms(Estate(spark, root).clean, DEFAULT_VM_PATTERNS)
    return kept.select("export_file", "line_no", "vm_name", "disk_type", "size_gib")


def label_networks_job(spark: SparkSession, root: str) -> DataFrame:
    out = C.label_networks(Estate(spark, root).clean, DEFAULT_NETWORK_LABELS, drop_other=False)
    return out.select("export_file", "line_no", "network", "network_label")


def search_filter_job(spark: SparkSession, root: str) -> DataFrame:
    clean = Estate(spark, root).clean
    m = C.search_match(DEFAULT_SEARCH_TERMS)
    return clean.select(
        F.when(m, F.lit("include")).otherwise(F.lit("exclude")).alias("mode"), "export_file", "line_no", "vm_name"
    )


def search_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return C.search_stats(Estate(spark, root).clean, DEFAULT_SEARCH_TERMS, "include")


def remap_zones_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return PL.zone_pairs(e.clean, e.tables.zone_map)


def replication_targets_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return PL.replication_targets(e.clean, e.tables.replication_rules)


def assign_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return PL.assign_groups(Estate(spark, root).clean)


def disk_price_book_job(spark: SparkSession, root: str) -> DataFrame:
    return Estate(spark, root).books.book


def resolve_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return Estate(spark, root).books.resolved


def infra_price_book_job(spark: SparkSession, root: str) -> DataFrame:
    return Estate(spark, root).books.infra


def peering_rates_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return P.peering_rates(e.books.items, e.clean)


def match_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return PR.tier_matches(Estate(spark, root).floored)


def _priced(e: Estate) -> DataFrame:
    return PR.price_disks(e.floored, e.books)


def price_tiered_job(spark: SparkSession, root: str) -> DataFrame:
    return PR.tiered_price_keys(_priced(Estate(spark, root)))


def price_premium_v2_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    p = _priced(e).where(F.col("family") == "premium_v2")
    return p.select("export_file", "line_no", "eff_iops", "eff_mbps", "cap_cost", "perf_cost")


def price_ultra_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    p = _priced(e).where(F.col("family") == "ultra")
    return p.select("export_file", "line_no", "eff_iops", "eff_mbps", "cap_cost", "perf_cost")


def price_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return PR.price_snapshots(e.floored, e.books).select(
        "export_file", "line_no", "measured", "snap_cost", "snap_unit_cost"
    )


def price_disks_job(spark: SparkSession, root: str) -> DataFrame:
    return _priced(Estate(spark, root)).select(
        "export_file", "line_no", "family", "paid_gib", "eff_iops", "eff_mbps", "cap_cost", "perf_cost",
        "snap_cost", "total_cost", "price_status", "reject_reason",
    )


def rescale_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    p = _priced(Estate(spark, root)).where(F.col("reject_reason").isNull())
    return PR.rescale_snapshots(p, RESTATE_RATE).select(
        "export_file", "line_no", "snap_cost", "new_snap_cost", "new_total_cost"
    )


def vm_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return V.vm_rollup(_priced(Estate(spark, root)))


def vm_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return V.vm_tier(V.vm_rollup(_priced(Estate(spark, root)))).select("vm_name", "vm_tier")


def vm_min_sku_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return V.vm_min_sku(V.vm_rollup(_priced(e)), e.catalog).select("vm_name", "min_rank")


def attach_vm_class_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    classes = V.vm_classes(_priced(e), e.catalog)
    per_vm = e.clean.groupBy("vm_name").agg(F.count(F.lit(1)).alias("disks"))
    return V.attach_vm_class(per_vm, classes).select("vm_name", "vm_tier", "min_rank", "disks")


def read_export_files_job(spark: SparkSession, exports: str) -> DataFrame:
    """All records of a folder of export files under one set of names; refused ones are stored with their reason."""
    from stratocost.sources.exports import read_exports

    rows, rejected = read_exports(spark, exports)
    cut_lineage(rejected, "rejected-exports")
    return rows.drop("line_no", "captured_at").withColumnsRenamed({"subscription": "account", "vnet": "network"}).select(
        "export_file", "disk_id", "vm_name", "account", "region", "zone", "network", "disk_type", "disk_size", "iops", "mbps",
        "disk_status", "os_type", "root_flag", "disk_usage", "snapshot_gb", "snapshot_count", "description", "min_sku",
    )


def parse_inventory_job(spark: SparkSession, root: str, exports: str | None = None) -> DataFrame:
    """Parses and stores the disks of an estate, from its inventory table or from a folder of export files."""
    from stratocost.plans.parse import PARSED_COLUMNS
    from stratocost.sources.datasets import save_parsed_dataset

    e = Estate(spark, root, exports)
    checks = C.validate_inventory(e.raw)
    failed = checks.where("failed").select("check").collect()
    if failed:
        raise ValueError("inventory mapping failed: " + ", ".join(r["check"] for r in failed))
    stored = save_parsed_dataset(e, dataset_id="inventory")
    return stored.select(*PARSED_COLUMNS)

# Columns of all price books together; those that a book lacks are null there.
BOOK_COLUMNS = [
    "book", "region", "product", "sku", "meter", "unit", "term", "retail_price", "month_rate", "price_status", "ingress",
    "egress",
]


def build_price_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds the disk, controller and peering books from every saved page and stores them."""
    from stratocost.sources.datasets import save_price_books

    e = Estate(spark, root)
    books = e.books
    peering = P.peering_rates(books.items, e.clean)
    save_price_books(
        spark, "current", {"disk": books.book, "infra": books.infra, "peering": peering},
        P.latest_fetch(e.tables.price_pages), root,
    )
    tagged = [("disk", books.book), ("infra", books.infra.drop("vm_size")), ("peering", peering.drop("per_gb", "source"))]
    disk, infra, rates = (book.withColumn("book", F.lit(name)) for name, book in tagged)
    every = disk.unionByName(infra, allowMissingColumns=True).unionByName(rates, allowMissingColumns=True)
    return every.select(*BOOK_COLUMNS)
