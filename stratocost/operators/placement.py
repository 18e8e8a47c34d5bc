"""Placement of disks: physical zones, replica zones, group ids, eligibility.

A placement group is one (account, region, network, zone).  Group ids follow
nested first-seen order of the input, which is computed on the small table of
placements, never on the disks themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocost.functions.text import lower_trim, trimmed
from stratocost.functions.windows import row_number
from stratocost.operators.cleaning import ALLOWED_STATUSES
from stratocost.operators.vmclass import attach_vm_class
from stratocost.session import cut_lineage

GROUP_KEY = ["account", "region", "network", "zone"]
PLACE_KEY = [*GROUP_KEY, "vm_name"]

# Zone given to a replica whose rule says "any".
DEFAULT_ZONE = "1"

# Region ranks at or above this value admit a region.
MIN_REGION_RANK = 200


def zone_lookup(zone_map: DataFrame) -> DataFrame:
    """Trimmed zone map, one row per (account, zone) with the smallest values."""
    return (
        zone_map.select(
            trimmed("account").alias("m_account"),
            trimmed("zone").alias("m_zone"),
            trimmed("physical_zone").alias("m_physical"),
            trimmed("account_alias").alias("m_alias"),
        )
        .groupBy("m_account", "m_zone")
        .agg(F.min("m_physical").alias("m_physical"), F.min("m_alias").alias("m_alias"))
    )


def remap_zones(disks: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Adds physical_zone and account_alias.

    An exact (account, zone) entry wins; else the ``all`` entry for the zone;
    unmatched rows keep their zone and account.
    """
    look = zone_lookup(zone_map)
    exact = look.select(F.col("m_account").alias("_ea"), F.col("m_zone").alias("_ez"),
                        F.col("m_physical").alias("_ep"), F.col("m_alias").alias("_el"))
    wild = look.where(F.col("m_account") == "all").select(
        F.col("m_zone").alias("_wz"), F.col("m_physical").alias("_wp"), F.col("m_alias").alias("_wl"))
    out = (
        disks.join(exact, (F.col("account") == F.col("_ea")) & (F.col("zone") == F.col("_ez")), "left")
        .join(wild, F.col("zone") == F.col("_wz"), "left")
    )
    has_exact = F.col("_ea").isNotNull()
    return out.withColumns(
        {
            "physical_zone": F.when(has_exact, F.col("_ep")).otherwise(F.coalesce("_wp", "zone")),
            "account_alias": F.coalesce(F.when(has_exact, F.col("_el")).otherwise(F.col("_wl")), F.col("account")),
        }
    ).drop("_ea", "_ez", "_ep", "_el", "_wz", "_wp", "_wl")


def zone_pairs(disks: DataFrame, zone_map: DataFrame) -> DataFrame:
    """One row per distinct (account, zone) with its mapping and row count."""
    pairs = disks.groupBy("account", "zone").agg(F.count(F.lit(1)).alias("rows"))
    return remap_zones(pairs, zone_map).select("account", "zone", "physical_zone", "account_alias", "rows")


def replication_targets(placements: DataFrame, rules: DataFrame) -> DataFrame:
    """Replica zone for each distinct (region, zone) from the first matching rule.

    A rule matches on region (ignoring case) or ``*``, and on source zone or
    ``*``.  Each placement is expanded to its four possible rule keys and
    equi-joined to the rules, so no pair-wise comparison is needed.  Target
    ``any`` means the default zone; a null target stays null.
    """
    r = rules.select(
        F.when(F.col("region") == "*", F.lit("*")).otherwise(F.lower(F.col("region"))).alias("r_region"),
        F.col("source_zone").alias("r_zone"),
        F.struct(F.col("position"), F.col("region"), F.col("source_zone")).alias("r_order"),
        F.when(F.col("target_zone") == "any", F.lit(DEFAULT_ZONE)).otherwise(F.col("target_zone")).alias("r_target"),
    )
    places = placements.where(F.col("region").isNotNull()).select("region", "zone").distinct()
    keys = places.select(
        "region", "zone",
        F.explode(
            F.array(
                F.struct(F.col("region").alias("k_region"), F.col("zone").alias("k_zone")),
                F.struct(F.col("region").alias("k_region"), F.lit("*").alias("k_zone")),
                F.struct(F.lit("*").alias("k_region"), F.col("zone").alias("k_zone")),
                F.struct(F.lit("*").alias("k_region"), F.lit("*").alias("k_zone")),
            )
        ).alias("k"),
    ).select("region", "zone", "k.k_region", "k.k_zone")
    matched = keys.join(
        r, (F.col("k_region") == F.col("r_region")) & (F.col("k_zone") == F.col("r_zone")), "left"
    )
    return matched.groupBy("region", "zone").agg(
        F.min_by("r_target", F.col("r_order")).alias("replica_zone")
    )


def assign_groups(disks: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Group table: group_id per (account, region, network, zone) and disk count.

    Ids are 1, 2, 3, ... in nested first-seen order of the input (export file,
    then line): accounts by first appearance, then regions within an account,
    networks within those, zones within those.  Rows with no region get no
    group.  The disks are aggregated once; ordering runs on the placement table.
    """
    pos = F.struct("export_file", "line_no")
    groups = (
        disks.where(F.col("region").isNotNull())
        .groupBy(*GROUP_KEY)
        .agg(F.min(pos).alias("z_first"), F.count(F.lit(1)).alias("disks"))
    )
    w_acc = Window.partitionBy("account")
    w_reg = Window.partitionBy("account", "region")
    w_net = Window.partitionBy("account", "region", "network")
    firsts = groups.withColumns(
        {
            "a_first": F.min("z_first").over(w_acc),
            "r_first": F.min("z_first").over(w_reg),
            "n_first": F.min("z_first").over(w_net),
        }
    )
    order = []
    for c in ("a_first", "r_first", "n_first", "z_first"):
        order += [F.col(f"{c}.export_file"), F.col(f"{c}.line_no")]
    ranked = row_number(firsts, order, out="group_id", num_partitions=num_partitions)
    return ranked.select("group_id", *GROUP_KEY, "disks")


def with_group_ids(disks: DataFrame, groups: DataFrame) -> DataFrame:
    """Puts group_id on each disk row (null region gives a null id)."""
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in GROUP_KEY], "group_id")
    cond = None
    for c in GROUP_KEY:
        e = F.col(c) == F.col(f"_g_{c}")
        cond = e if cond is None else cond & e
    return disks.join(g, cond, "left").drop(*[f"_g_{c}" for c in GROUP_KEY])


def disk_places(disks: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """group_id, vm_tier and min_rank for every placement and VM name among the disks.

    ``groups`` comes from ``assign_groups`` and ``classes`` from ``vm_classes``.
    The names are dealt out once, by VM, both to find the distinct ones and to
    meet their classes.
    """
    named = disks.where(F.col("vm_name").isNotNull()).select(*PLACE_KEY).repartition("vm_name").distinct()
    unnamed = disks.where(F.col("vm_name").isNull()).select(*PLACE_KEY).distinct()
    return cut_lineage(with_group_ids(attach_vm_class(named.unionByName(unnamed), classes), groups), "places")


def with_places(disks: DataFrame, places: DataFrame) -> DataFrame:
    """Puts the columns of ``places``, one row for each placement and VM name, on each disk row.

    Both sides are always shuffled: the table grows with the disks, so it is no
    table to broadcast.  Its part in a task is small enough to be looked up
    there, which spares sorting the disks.
    """
    p = places.withColumnsRenamed({c: f"_p_{c}" for c in PLACE_KEY}).hint("shuffle_hash")
    cond = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in PLACE_KEY])
    return disks.join(p, cond, "left").drop(*[f"_p_{c}" for c in PLACE_KEY])


def admitted_regions(region_ranks: DataFrame, min_rank: int = MIN_REGION_RANK) -> DataFrame:
    """Regions (trimmed, lower-cased) with some rank at or above ``min_rank``."""
    return (
        region_ranks.where(F.col("rank") >= min_rank)
        .select(lower_trim("region").alias("region"))
        .distinct()
    )


def eligibility(disks: DataFrame, region_ranks: DataFrame | None) -> DataFrame:
    """Adds eligible: data disk, allowed status, known and admitted region."""
    base = (~F.col("is_os")) & F.coalesce(F.col("status").isin(ALLOWED_STATUSES), F.lit(False)) \
        & F.col("region").isNotNull()
    if region_ranks is None:
        return disks.withColumn("eligible", base)
    adm = admitted_regions(region_ranks).withColumn("_adm", F.lit(True)).withColumnRenamed("region", "_ar")
    return (
        disks.join(adm, F.col("region") == F.col("_ar"), "left")
        .withColumn("eligible", base & F.coalesce(F.col("_adm"), F.lit(False)))
        .drop("_ar", "_adm")
    )
