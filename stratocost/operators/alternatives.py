"""The cheapest disk type that serves each disk as well as its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocost.functions.tiers import tier_table
from stratocost.operators.pricing import PV2_FREE_IOPS, PV2_FREE_MBPS, PriceBooks
from stratocost.sources.prices import HOURS_PER_MONTH, METERS


def tier_offers(books: PriceBooks) -> DataFrame:
    """Per region and redundancy, all tiers with a clear price: ``tiers`` of (family, gib, iops, mbps, price)."""
    prices = books.resolved.where((F.col("kind") == "sku") & (F.col("price_status") == "ok"))
    kinds = tier_table(prices.sparkSession).withColumn("redundancy", F.explode(F.array(F.lit("LRS"), F.lit("ZRS"))))
    offer = F.struct("family", F.col("hi_gib").alias("gib"), F.col("tier_iops").alias("iops"), F.col("tier_mbps").alias("mbps"), "price")
    priced = prices.join(F.broadcast(kinds), F.col("name") == F.concat_ws(" ", "tier", "redundancy"))
    return priced.groupBy("region", "redundancy").agg(F.collect_list(offer).alias("tiers"))


def cheapest_disk_types(disks: DataFrame, books: PriceBooks) -> DataFrame:
    """For priced disks: current_cost, best_family, best_cost and saving, without snapshots.

    A tier serves a disk if it holds its whole GiB and gives at least its IOPS
    and throughput; metered types, sold with local redundancy alone, serve
    every disk at its own size and speed.  Types without a clear price don't count.  A disk keeps
    its family unless another costs less, or if its own price isn't clear.

    The offers of a region are one small row, so each disk is compared in place.
    """
    size, iops, mbps = F.col("size_gib").cast("long").cast("double"), F.col("eff_iops"), F.col("eff_mbps")
    hours = F.lit(HOURS_PER_MONTH)

    def candidate(cost: Column, family: Column) -> Column:
        return F.struct(cost.alias("cost"), (~family.eqNullSafe(F.col("family"))).alias("other"), family.alias("family"))

    def metered(family: str, performance: Column) -> Column:
        clear = F.col("redundancy") == "LRS"
        for kind, part in METERS:
            if kind == family:
                clear &= F.coalesce(F.col(f"{family}_{part}_status") == "ok", F.lit(False))
        return F.when(clear, candidate(hours * size * F.col(f"{family}_cap") + performance, F.lit(family)))

    def speed(family: str, free_iops: float, free_mbps: float) -> Column:
        beyond = (F.greatest(iops, F.lit(free_iops)) - free_iops) * F.col(f"{family}_iops")
        return hours * (beyond + (F.greatest(mbps, F.lit(free_mbps)) - free_mbps) * F.col(f"{family}_mbps"))

    serving = F.filter("tiers", lambda t: (t["gib"] >= size) & (t["iops"] >= iops) & (t["mbps"] >= mbps))
    tiers = F.array_min(F.transform(serving, lambda t: candidate(t["price"], t["family"])))
    best = F.array_min(F.array(tiers, metered("premium_v2", speed("premium_v2", PV2_FREE_IOPS, PV2_FREE_MBPS)), metered("ultra", speed("ultra", 0.0, 0.0))))
    offers = books.dim(tier_offers(books))
    compared = (
        disks.withColumn("current_cost", F.col("cap_cost") + F.col("perf_cost"))
        .join(offers, ["region", "redundancy"], "left")
        .join(books.dim(books.metered), "region", "left")
        .withColumn("_best", best)
    )
    moves = F.coalesce((F.col("price_status") == "ok") & (F.col("_best.cost") < F.col("current_cost")), F.lit(False))
    return compared.withColumns({
        "best_family": F.when(moves, F.col("_best.family")).otherwise(F.col("family")),
        "best_cost": F.when(moves, F.col("_best.cost")).otherwise(F.col("current_cost")),
    }).select(*disks.columns, "current_cost", "best_family", "best_cost", (F.col("current_cost") - F.col("best_cost")).alias("saving"))
