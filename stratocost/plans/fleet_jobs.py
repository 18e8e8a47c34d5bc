"""Planned-estate jobs: fleet archetypes and workload items to inventory rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.operators import fleet as G
from stratocost.plans.estate import Estate
from stratocost.operators.cleaning import classify_disks, clean_inventory, flag_os_disks, floor_disk_size
from stratocost.operators.placement import GROUP_KEY, eligibility
from stratocost.operators.pricing import price_disks
from stratocost.operators.service import size_service
from stratocost.plans.service_jobs import PRIMARY_SCENARIO, ServiceRun
from stratocost.session import fresh_path
from stratocost.sources.datasets import save_runs
from stratocost.sources.exports import write_exports

FLEET_COLUMNS = [
    "spec_id", "account", "zone", "network", "instance", "drive_no", "vm_name", "region", "disk_type", "root",
    "size_gib", "iops", "mbps", "min_sku",
]
WORKLOAD_COLUMNS = [
    "item_id", "instance", "drive_no", "template_key", "region", "zone", "network", "disk_type", "root",
    "size_gib", "iops", "mbps",
]


def expand_fleet_job(spark: SparkSession, root: str) -> DataFrame:
    """Expands the fleet specs and writes them as export files the parse job reads."""
    e = Estate(spark, root)
    rows = G.expand_fleet(e.tables.fleet_specs)
    out = fresh_path(spark, "exports", "fleet")
    write_exports(rows, out)
    return rows.select(*FLEET_COLUMNS)


def rejected_fleet_specs_job(spark: SparkSession, root: str) -> DataFrame:
    return G.rejected_specs(Estate(spark, root).tables.fleet_specs)


def expand_workload_job(spark: SparkSession, root: str) -> DataFrame:
    t = Estate(spark, root).tables
    return G.expand_workload(t.workload_items, t.vm_templates).select(*WORKLOAD_COLUMNS)


def estimate_vm_costs_job(spark: SparkSession, root: str) -> DataFrame:
    """Per planned VM of the workload items: storage, compute and total estimate."""
    t = Estate(spark, root).tables
    return G.estimate_vm_costs(t.workload_items, t.vm_templates, t.drive_rates, t.compute_rates)


def size_volumes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Estate(spark, root).tables
    return G.size_volumes(t.workload_items, t.vm_templates)


def size_planned_estates_job(spark: SparkSession, root: str) -> DataFrame:
    """Prices all planned estates and sizes the storage service for each of their placements, in one plan.

    The priced disks are stored as one dataset for each estate; refused disks
    have a reject_reason there, and refused specs are stored beside them.
    """
    e = Estate(spark, root)
    service, t, estate = ServiceRun(e), e.tables, ["source", "estate"]
    run_id = F.concat(F.lit("planned-"), F.to_json(F.struct(*estate))).alias("run_id")
    raw = G.planned_disks(t.fleet_specs, t.workload_items, t.vm_templates)
    priced = price_disks(floor_disk_size(classify_disks(clean_inventory(raw, keep=estate))), e.books)
    disks = eligibility(flag_os_disks(priced), t.region_ranks)
    refused = G.rejected_specs(t.fleet_specs).withColumns({"source": F.lit("fleet"), "estate": F.col("customer")})
    names = t.fleet_specs.select(F.lit("fleet").alias("source"), F.col("customer").alias("estate")).union(
        t.workload_items.select(F.lit("workload"), "workload")).distinct()
    tables = {"disks": disks.select("*", run_id), "rejected_specs": refused.select("*", run_id)}
    stored = save_runs(spark, "planned", tables, names.select("*", run_id), root, "fleet_specs, workload_items", "dataset")["disks"]

    demand = stored.where(F.col("eligible") & F.col("reject_reason").isNull()).groupBy(*estate, *GROUP_KEY).agg(
        F.count_distinct("vm_name").alias("vms"), F.count(F.lit(1)).alias("volumes"), F.sum("floored_gib").alias("capacity_gib"),
        F.sum("total_cost").alias("baseline_cost"), F.sum("eff_iops").alias("iops"), F.sum("eff_mbps").alias("mbps"),
    )
    sold = F.col("region").isin(service.catalog.regions)
    sized = size_service(demand, service.catalog, service.params[PRIMARY_SCENARIO])
    sized = sized.withColumns({c: F.when(sold, F.col(c)) for c in ("billed_gib", "arrays", "target_cost")})
    return sized.select(
        *estate, *GROUP_KEY, "vms", "volumes", "capacity_gib", "baseline_cost", "billed_gib", "arrays", "target_cost",
        (F.col("baseline_cost") - F.col("target_cost")).alias("savings"),
    )
