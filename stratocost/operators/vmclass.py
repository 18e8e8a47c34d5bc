"""VM profiles: performance tier and minimum array SKU of each named VM.

A VM is keyed by name alone.  Disks without a VM name are left out of the
profile (they would otherwise form one huge group) and take the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thresholds of the tier rules.
STD_IOPS_LIMIT = 999
STD_MBPS_LIMIT = 124
PERF_IOPS_LIMIT = 999
PERF_MBPS_LIMIT = 124
MEAN_IOPS_LIMIT = 3000
MEAN_MBPS_LIMIT = 150

# Throughput above which a VM needs the rank-500 or the rank-200 SKU.
MBPS_FOR_500 = 1800
MBPS_FOR_200 = 1024
# Share of a SKU's IOPS limit a VM may use.
IOPS_HEADROOM = 0.9

BASE_RANK = 100


def vm_rollup(priced: DataFrame) -> DataFrame:
    """Per named VM: volumes, IOPS, MBps split by standard and performance disks.

    A disk is standard when its type contains ``Standard`` (case-sensitive).
    Input: priced rows that are not rejected.
    """
    std = F.col("disk_type").contains("Standard")
    return (
        priced.where(F.col("vm_name").isNotNull() & F.col("reject_reason").isNull())
        .groupBy("vm_name")
        .agg(
            F.count_if(std).alias("std_volumes"),
            F.count_if(~std).alias("perf_volumes"),
            F.coalesce(F.sum(F.when(std, F.col("eff_iops"))), F.lit(0.0)).alias("std_iops"),
            F.coalesce(F.sum(F.when(std, F.col("eff_mbps"))), F.lit(0.0)).alias("std_mbps"),
            F.coalesce(F.sum(F.when(~std, F.col("eff_iops"))), F.lit(0.0)).alias("perf_iops"),
            F.coalesce(F.sum(F.when(~std, F.col("eff_mbps"))), F.lit(0.0)).alias("perf_mbps"),
            F.sum("paid_gib").alias("capacity_gib"),
            F.array_sort(F.collect_set("disk_type")).alias("disk_types"),
        )
    )


def vm_tier(rollup: DataFrame) -> DataFrame:
    """Adds vm_tier, 0 to 5: the highest tier whose rule holds.

    Text tests are case-sensitive, so ``UltraSSD_LRS`` never gives tier 5;
    the tier only matters where the SKU rises (see ``vm_classes``).
    """
    t1 = (F.col("std_iops") > STD_IOPS_LIMIT) | (F.col("std_mbps") > STD_MBPS_LIMIT)
    t2 = (F.col("perf_volumes") >= 2) | ((F.col("perf_volumes") >= 1) & (F.col("std_volumes") == 1))
    t3 = t2 & ((F.col("perf_iops") > PERF_IOPS_LIMIT) | (F.col("perf_mbps") > PERF_MBPS_LIMIT))
    types = F.col("disk_types")
    mean_iops = F.try_divide(F.col("perf_iops"), F.col("perf_volumes"))
    mean_mbps = F.try_divide(F.col("perf_mbps"), F.col("perf_volumes"))
    t4 = t3 & (
        F.coalesce(mean_iops > MEAN_IOPS_LIMIT, F.lit(False))
        | F.coalesce(mean_mbps > MEAN_MBPS_LIMIT, F.lit(False))
        | F.exists(types, lambda x: x.contains("V2"))
    )
    t5 = t3 & F.exists(types, lambda x: x.contains("ULTRA"))
    tier = F.when(t5, 5).when(t4, 4).when(t3, 3).when(t2, 2).when(t1, 1).otherwise(0)
    return rollup.withColumn("vm_tier", tier.cast("int"))


def sku_iops_limits(catalog: DataFrame) -> DataFrame:
    """One row with the IOPS limits of the rank-500 and rank-200 SKUs (catalog constants)."""
    return catalog.agg(
        F.max(F.when(F.col("rank") == 500, F.col("iops_limit"))).alias("iops_500"),
        F.max(F.when(F.col("rank") == 200, F.col("iops_limit"))).alias("iops_200"),
    )


def vm_min_sku(rollup: DataFrame, catalog: DataFrame, use_mbps: bool = True) -> DataFrame:
    """Adds min_rank: the smallest SKU rank the VM may use (first rule that holds)."""
    lim = sku_iops_limits(catalog).first()
    iops_500 = F.lit(lim["iops_500"]).cast("double")
    iops_200 = F.lit(lim["iops_200"]).cast("double")
    total = F.col("std_iops") + F.col("perf_iops")
    rank = F.lit(None).cast("int")
    rules = []
    if use_mbps:
        rules += [(F.col("perf_mbps") > MBPS_FOR_500, 500), (F.col("perf_mbps") > MBPS_FOR_200, 200)]
    rules += [
        (F.coalesce(total > iops_500 * IOPS_HEADROOM, F.lit(False)), 500),
        (F.coalesce(total > iops_200 * IOPS_HEADROOM, F.lit(False)), 200),
    ]
    expr = None
    for cond, r in rules:
        expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    rank = expr.otherwise(F.lit(BASE_RANK))
    return rollup.withColumn("min_rank", rank.cast("int"))


def cap_by_region(classes: DataFrame, vm_regions: DataFrame, region_ranks: DataFrame) -> DataFrame:
    """Optional region rule: rank 500 drops to 200 where the region table ranks
    every region a VM sits in below 500.

    ``vm_regions`` has vm_name and region; a VM in several regions keeps the
    highest rank any of them admits.
    """
    ranks = region_ranks.select(F.lower(F.btrim("region", F.lit(" \t"))).alias("region"), "rank") \
        .groupBy("region").agg(F.max("rank").alias("_rr"))
    allowed = vm_regions.join(ranks, "region", "left").groupBy("vm_name").agg(
        F.max(F.coalesce("_rr", F.lit(0))).alias("_cap"))
    j = classes.join(allowed, "vm_name", "left")
    capped = (F.col("min_rank") == 500) & F.coalesce(F.col("_cap") < 500, F.lit(False))
    return j.withColumn("min_rank", F.when(capped, F.lit(200)).otherwise(F.col("min_rank")).cast("int")).drop("_cap")


def vm_classes(priced: DataFrame, catalog: DataFrame, use_mbps: bool = True) -> DataFrame:
    """Per named VM: vm_tier and min_rank as put on its disks.

    A tier is kept only when the SKU rises above the base rank.
    """
    prof = vm_min_sku(vm_tier(vm_rollup(priced)), catalog, use_mbps)
    return prof.select(
        "vm_name",
        F.when(F.col("min_rank") > BASE_RANK, F.col("vm_tier")).otherwise(F.lit(0)).cast("int").alias("vm_tier"),
        "min_rank",
    )


def attach_vm_class(disks: DataFrame, classes: DataFrame) -> DataFrame:
    """Puts vm_tier and min_rank on each disk.

    Disks without a VM name skip the join (they would all hash to one
    partition) and take tier 0 and the base rank, as do VMs with no priced disk.
    """
    named = disks.where(F.col("vm_name").isNotNull()).join(classes, "vm_name", "left")
    unnamed = disks.where(F.col("vm_name").isNull()).withColumns(
        {"vm_tier": F.lit(None).cast("int"), "min_rank": F.lit(None).cast("int")}
    )
    both = named.unionByName(unnamed)
    return both.withColumns(
        {
            "vm_tier": F.coalesce(F.col("vm_tier"), F.lit(0)).cast("int"),
            "min_rank": F.coalesce(F.col("min_rank"), F.lit(BASE_RANK)).cast("int"),
        }
    )
