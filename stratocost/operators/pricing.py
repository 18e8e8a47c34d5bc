"""Pricing of every disk: capacity, performance and snapshot parts.

Tiered disks (Premium SSD, Standard SSD, Standard HDD) are billed at a flat
monthly price per size tier; Premium SSD v2 and Ultra disks are metered per
GiB, IOPS and MBps.  All price lookups are broadcast hash joins against the
small price books, so pricing is one narrow pass over the disks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.functions.tiers import TIER_MAX_GIB, TIER_SHEET, TIERED_FAMILIES, tier_rows, tier_table
from stratocost.session import BROADCAST_MAX_ROWS, cut_lineage, local_copy, stored
from stratocost.sources import prices as P

# Efficiency applied to modelled snapshots when an inventory is parsed.
PARSE_EFFICIENCY = 0.66
# Default modelled snapshot rate.
DEFAULT_SNAPSHOT_RATE = 0.1

# Free allowance of Premium SSD v2 disks.
PV2_FREE_IOPS = 3000.0
PV2_FREE_MBPS = 125.0


def snapshot_factor(rate: float | Column) -> Column:
    """k(r): 0 for no snapshots, otherwise 1 + r/2."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return F.when(r == 0, F.lit(0.0)).otherwise(F.lit(1.0) + r / 2)


@dataclass
class PriceBooks:
    """The books derived from one set of price pages.

    ``resolved`` holds one price per disk key, ``metered`` one row per region
    with the six metered prices, ``snapshots`` the per-region snapshot price
    and ``infra`` the controller VM rates.  All are bounded by the number of
    price items, which is checked once.
    """

    items: DataFrame
    book: DataFrame
    resolved: DataFrame
    metered: DataFrame
    snapshots: DataFrame
    infra: DataFrame | None
    broadcastable: bool

    @classmethod
    def from_pages(cls, pages: DataFrame, catalog: DataFrame | None = None, key: str | None = None) -> "PriceBooks":
        """Books of ``pages``; with ``key`` (a fingerprint of the pages) they are stored and reused."""
        spark = pages.sparkSession
        # The exploded items are written once; every book is derived from that copy.
        if key is None:
            items = cut_lineage(P.price_items(pages), "price_items")
        else:
            items = stored(spark, f"price_items-{key}", lambda: P.price_items(pages))
        n_items = items.count()
        book = P.disk_price_book(items)
        if key is None:
            resolved = cut_lineage(P.resolve_prices(book), "resolved_prices")
        else:
            resolved = stored(spark, f"resolved_prices-{key}", lambda: P.resolve_prices(book))
        infra = P.infra_price_book(items, catalog) if catalog is not None else None
        metered = P.metered_prices(resolved)
        snapshots = P.snapshot_prices(items)
        small = n_items <= BROADCAST_MAX_ROWS
        if small:
            # Bounded by the checked item count: keep the books as local relations.
            resolved, metered, snapshots = (local_copy(x) for x in (resolved, metered, snapshots))
            infra = local_copy(infra) if infra is not None else None
        return cls(
            items=items,
            book=book,
            resolved=resolved,
            metered=metered,
            snapshots=snapshots,
            infra=infra,
            broadcastable=small,
        )

    def dim(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df


def match_tier(floored: DataFrame, tiers: DataFrame | None = None) -> DataFrame:
    """Adds size_int, tier, tier_gib, tier_iops, tier_mbps for tiered disks.

    The tier is the smallest band of the family whose upper bound holds the
    truncated size; sizes above the largest band get no tier.
    """
    spark: SparkSession = floored.sparkSession
    t = F.broadcast(tiers if tiers is not None else tier_table(spark)).select(
        F.col("family").alias("_tf"), F.col("hi_gib").alias("_th"), "tier", "tier_iops", "tier_mbps"
    )
    size = F.col("floored_gib").cast("long")
    # Upper bound of the smallest band holding the size, so the lookup is an equi-join.
    band = F.lit(None).cast("long")
    for entry in reversed(TIER_SHEET):
        band = F.when(size <= entry[0], F.lit(entry[0]).cast("long")).otherwise(band)
    hdd_first = max(row[3] for row in tier_rows() if row[0] == "hdd" and row[2] < 0)
    # greatest() skips nulls, so a size above the sheet must stay without a band.
    band = F.when((F.col("family") == "hdd") & band.isNotNull(),
                  F.greatest(band, F.lit(hdd_first).cast("long"))).otherwise(band)
    d = floored.withColumns({"size_int": size, "_band": band})
    return (
        d.join(t, (F.col("family") == F.col("_tf")) & (F.col("_band") == F.col("_th")), "left")
        .withColumn("tier_gib", F.col("_th").cast("double"))
        .drop("_tf", "_th", "_band")
    )


def tier_matches(floored: DataFrame) -> DataFrame:
    """One row per tiered (family, truncated size) with the matched band."""
    tiered = floored.where(F.col("family").isin(list(TIERED_FAMILIES)))
    m = match_tier(tiered)
    return (
        m.groupBy("family", "size_int", "tier", "tier_gib", "tier_iops", "tier_mbps")
        .agg(F.count(F.lit(1)).alias("disks"))
        .select(
            "family", "size_int", "tier",
            F.col("tier_gib").alias("paid_gib"),
            F.col("tier_iops").alias("eff_iops"),
            F.col("tier_mbps").alias("eff_mbps"),
            F.when(F.col("tier").isNull(), F.lit("size above tier maximum")).alias("reject_reason"),
            "disks",
        )
    )


def _status(*statuses: Column) -> Column:
    """Combined price status: ambiguous beats missing beats ok."""
    any_amb = F.lit(False)
    any_miss = F.lit(False)
    for s in statuses:
        any_amb = any_amb | F.coalesce(s == "ambiguous", F.lit(False))
        any_miss = any_miss | s.isNull() | F.coalesce(s == "missing", F.lit(False))
    return F.when(any_amb, "ambiguous").when(any_miss, "missing").otherwise("ok")


def price_disks(
    floored: DataFrame,
    books: PriceBooks,
    efficiency: float = PARSE_EFFICIENCY,
    snapshot_rate: float = DEFAULT_SNAPSHOT_RATE,
) -> DataFrame:
    """Adds the price columns to classified, floored disks.

    Adds paid_gib, eff_iops, eff_mbps, cap_cost, perf_cost, snap_cost,
    snap_unit_cost, measured, total_cost, price_status and reject_reason.  A
    rejected row (unknown family, tiered disk above 32,768 GiB) keeps null
    costs.  ``snap_unit_cost`` is the modelled snapshot cost at factor 1, so
    the snapshot part can be restated at another rate without repricing.
    """
    tiered = match_tier(floored)
    res = books.resolved.where(F.col("kind") == "sku").select(
        F.col("region").alias("_pr"), F.col("name").alias("_sku"),
        F.col("price").alias("tier_price"), F.col("price_status").alias("tier_status"),
    )
    joined = (
        tiered.withColumn(
            "_sku_key", F.when(F.col("tier").isNotNull(), F.concat_ws(" ", "tier", "redundancy"))
        )
        .join(books.dim(res), (F.col("region") == F.col("_pr")) & (F.col("_sku_key") == F.col("_sku")), "left")
        .drop("_pr", "_sku", "_sku_key")
        .join(books.dim(books.metered), "region", "left")
        .join(books.dim(books.snapshots), "region", "left")
    )
    fam = F.col("family")
    s = F.col("size_int").cast("double")
    is_tiered = fam.isin(list(TIERED_FAMILIES))
    reject = (
        F.when(fam.isNull(), F.lit("unknown family"))
        .when(is_tiered & F.col("tier").isNull(), F.lit("size above tier maximum"))
    )

    def price(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    pv2_iops = F.greatest(F.coalesce(F.col("iops"), F.lit(PV2_FREE_IOPS)), F.lit(PV2_FREE_IOPS))
    pv2_mbps = F.greatest(F.coalesce(F.col("mbps"), F.lit(PV2_FREE_MBPS)), F.lit(PV2_FREE_MBPS))
    ul_iops = F.coalesce(F.col("iops"), F.lit(1.0))
    ul_mbps = F.coalesce(F.col("mbps"), F.lit(1.0))
    h = F.lit(P.HOURS_PER_MONTH)

    eff_iops = F.when(is_tiered, F.col("tier_iops")).when(fam == "premium_v2", pv2_iops).when(fam == "ultra", ul_iops)
    eff_mbps = F.when(is_tiered, F.col("tier_mbps")).when(fam == "premium_v2", pv2_mbps).when(fam == "ultra", ul_mbps)
    paid = F.when(is_tiered, F.col("tier_gib")).otherwise(s)
    cap = (
        F.when(is_tiered, F.coalesce(F.col("tier_price"), F.lit(0.0)))
        .when(fam == "premium_v2", h * s * price("premium_v2_cap"))
        .when(fam == "ultra", h * s * price("ultra_cap"))
    )
    perf = (
        F.when(is_tiered, F.lit(0.0))
        .when(fam == "premium_v2", h * ((pv2_iops - PV2_FREE_IOPS) * price("premium_v2_iops")
                                        + (pv2_mbps - PV2_FREE_MBPS) * price("premium_v2_mbps")))
        .when(fam == "ultra", h * (ul_iops * price("ultra_iops") + ul_mbps * price("ultra_mbps")))
    )
    status = (
        F.when(is_tiered, _status(F.col("tier_status")))
        .when(fam == "premium_v2", _status(F.col("premium_v2_cap_status"), F.col("premium_v2_iops_status"),
                                           F.col("premium_v2_mbps_status")))
        .when(fam == "ultra", _status(F.col("ultra_cap_status"), F.col("ultra_iops_status"),
                                      F.col("ultra_mbps_status")))
    )
    measured, snap, unit = _snapshot_parts(efficiency, snapshot_rate)

    def keep(c: Column) -> Column:
        return F.when(F.col("reject_reason").isNull(), c)

    out = joined.withColumn("reject_reason", reject).withColumns(
        {
            "paid_gib": keep(paid),
            "eff_iops": keep(eff_iops),
            "eff_mbps": keep(eff_mbps),
            "cap_cost": keep(cap),
            "perf_cost": keep(perf),
            "snap_cost": keep(snap),
            "snap_unit_cost": keep(F.when(~measured, unit)),
            "measured": keep(measured),
            "price_status": keep(status),
        }
    ).withColumn("total_cost", F.col("cap_cost") + F.col("perf_cost") + F.col("snap_cost"))
    drop = [c for c in out.columns if c.startswith(("premium_v2_", "ultra_"))]
    return out.drop(*drop, "tier_price", "tier_status", "snap_price", "tier_iops", "tier_mbps", "tier_gib")


def _snapshot_parts(efficiency: float, snapshot_rate: float) -> tuple[Column, Column, Column]:
    """(measured, snap_cost, snap_unit_cost) from measured GB or the modelled rate of whole GiB."""
    snap_p = F.coalesce(F.col("snap_price"), F.lit(P.DEFAULT_SNAPSHOT_PRICE))
    measured = F.col("snapshot_gb").isNotNull()
    unit = F.lit(efficiency) * F.col("floored_gib").cast("long") * snap_p
    snap = F.when(measured, F.col("snapshot_gb") * snap_p).otherwise(unit * snapshot_factor(snapshot_rate))
    return measured, snap, unit


def price_snapshots(
    floored: DataFrame,
    books: PriceBooks,
    efficiency: float = PARSE_EFFICIENCY,
    snapshot_rate: float = DEFAULT_SNAPSHOT_RATE,
) -> DataFrame:
    """Snapshot cost of every disk with a known family, rejected or not."""
    measured, snap, unit = _snapshot_parts(efficiency, snapshot_rate)
    return (
        floored.where(F.col("family").isNotNull())
        .join(books.dim(books.snapshots), "region", "left")
        .withColumns({"measured": measured, "snap_cost": snap, "snap_unit_cost": F.when(~measured, unit)})
        .drop("snap_price")
    )


def tiered_price_keys(priced: DataFrame) -> DataFrame:
    """Distinct (region, tier, redundancy) of matched tiered disks with their price."""
    return (
        priced.where(F.col("region").isNotNull() & F.col("tier").isNotNull())
        .groupBy("region", "tier", "redundancy")
        .agg(F.count(F.lit(1)).alias("disks"), F.first("cap_cost").alias("month_price"),
             F.first("price_status").alias("price_status"))
        .select("region", "tier", "redundancy", "month_price", "price_status", "disks")
    )


def rescale_snapshots(priced: DataFrame, new_rate: float) -> DataFrame:
    """Restates modelled snapshot cost and total at ``new_rate``; measured rows stay."""
    new_snap = F.when(F.col("measured"), F.col("snap_cost")).otherwise(
        F.col("snap_unit_cost") * snapshot_factor(new_rate)
    )
    return priced.withColumn("new_snap_cost", new_snap).withColumn(
        "new_total_cost", F.col("cap_cost") + F.col("perf_cost") + F.col("new_snap_cost")
    )


__all__ = [
    "PriceBooks", "match_tier", "tier_matches", "price_disks", "price_snapshots", "tiered_price_keys", "rescale_snapshots",
    "snapshot_factor", "TIER_MAX_GIB",
]
