"""Managed storage service model: billed capacity, array count and throughput tier.

The service catalog is a one-row configuration table and scenarios are a
handful of parameter rows; both are read as parameters and folded into the
plan as literals.  The per-group work is one projection over the group
demand table, which is aggregated from the disks once for all scenarios.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


# Defaults of the service model.
SERVICE_DEFAULTS = {
    "efficiency": 0.65,
    "drr": 2.0,
    "snapshot_rate": 0.0,
    "throughput_mode": "on",
    "ignore_iops": False,
}
# Data reduction assumed when sizing raw capacity.
ESTIMATED_DRR = 4.0


@dataclass(frozen=True)
class ServiceCatalog:
    sku: str
    iops_limit: float
    tiers: list[tuple[int, int]]  # (mbps, iops), sorted by IOPS ascending
    cards: list[tuple[str, float, float, float]]  # (card, normal, encrypted, per_mbps), list order
    iops_divisor: float
    mbps_divisor: float
    min_gib: float
    min_drr: float
    max_raw_gib: float
    regions: list[str]

    @classmethod
    def from_table(cls, service_catalog: DataFrame) -> "ServiceCatalog":
        rows = service_catalog.limit(2).collect()
        if len(rows) != 1:
            raise ValueError("the service catalog must have exactly one SKU")
        r = rows[0]
        tiers = sorted(((t["mbps"], t["iops"]) for t in r["tiers"]), key=lambda t: (t[1], t[0]))
        return cls(
            sku=r["sku"],
            iops_limit=float(r["iops_limit"]),
            tiers=tiers,
            cards=[(c["card"], c["normal"], c["encrypted"], c["per_mbps"]) for c in r["cards"]],
            iops_divisor=float(r["iops_divisor"]),
            mbps_divisor=float(r["mbps_divisor"]),
            min_gib=float(r["min_gib"]),
            min_drr=float(r["min_drr"]),
            max_raw_gib=float(r["max_raw_gib"]),
            regions=sorted({x.strip(" \t").lower() for x in r["regions"]}),
        )

    @property
    def top_tier(self) -> tuple[int, int]:
        return self.tiers[-1]

    @property
    def max_mbps(self) -> int:
        return max(t[0] for t in self.tiers)


@dataclass(frozen=True)
class ServiceParams:
    scenario_id: int
    efficiency: float
    drr: float
    snapshot_rate: float
    throughput_mode: str
    ignore_iops: bool
    card: str
    capacity_rate: float
    per_mbps: float
    discount: float = 0.0
    margin: float = 0.0
    cloud_discount: float = 0.0
    min_rate: float = 0.0

    def with_efficiency(self, e: float) -> "ServiceParams":
        return ServiceParams(**{**self.__dict__, "efficiency": e})


def _get(row: Row, name: str, default):
    v = row[name] if name in row.asDict() else None
    return default if v is None else v


def pick_card(cat: ServiceCatalog, name: str | None) -> tuple[str, float, float, float]:
    """The named card, else the one with the lowest sum of its three rates (first on ties)."""
    if name is not None:
        for c in cat.cards:
            if c[0] == name:
                return c
    best = None
    for c in cat.cards:
        if best is None or c[1] + c[2] + c[3] < best[1] + best[2] + best[3]:
            best = c
    return best


def service_params(scenario: Row, cat: ServiceCatalog) -> ServiceParams:
    drr = float(_get(scenario, "drr", SERVICE_DEFAULTS["drr"]))
    card = pick_card(cat, _get(scenario, "rate_card", None))
    rate = card[2] if drr < cat.min_drr else card[1]
    return ServiceParams(
        scenario_id=int(scenario["scenario_id"]),
        efficiency=float(_get(scenario, "efficiency", SERVICE_DEFAULTS["efficiency"])),
        drr=drr,
        snapshot_rate=float(_get(scenario, "snapshot_rate", SERVICE_DEFAULTS["snapshot_rate"])),
        throughput_mode=str(_get(scenario, "throughput_mode", SERVICE_DEFAULTS["throughput_mode"])).strip().lower(),
        ignore_iops=bool(_get(scenario, "ignore_iops", SERVICE_DEFAULTS["ignore_iops"])),
        card=card[0],
        capacity_rate=float(rate),
        per_mbps=float(card[3]),
        discount=float(_get(scenario, "discount", 0.0)),
        margin=float(_get(scenario, "margin", 0.0)),
        cloud_discount=float(_get(scenario, "cloud_discount", 0.0)),
        min_rate=float(_get(scenario, "min_rate", 0.0)),
    )


def service_scenarios(scenarios: DataFrame, cat: ServiceCatalog) -> list[ServiceParams]:
    """Parameters of every scenario with model ``service`` (a small config table)."""
    rows = scenarios.where(F.col("model") == "service").orderBy("scenario_id").collect()
    return [service_params(r, cat) for r in rows]


def service_rates(scenarios: DataFrame, cat: ServiceCatalog) -> DataFrame:
    spark = scenarios.sparkSession
    ps = service_scenarios(scenarios, cat)
    return spark.createDataFrame(
        [(p.scenario_id, p.card, p.drr, p.capacity_rate, p.per_mbps) for p in ps],
        "scenario_id bigint, card string, drr double, capacity_rate double, per_mbps double",
    )


def group_demand(usable: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Per group: placement, capacity, IOPS, MBps, VMs, volumes and baseline cost.

    The one aggregate over disks that every sizing run starts from.
    """
    d = usable.where(~F.col("is_os"))
    if regions is not None:
        d = d.where(F.col("region").isin(regions))
    # A group has one placement; as keys, its names spare sorting the disks.
    return d.groupBy("group_id", "account", "region", "network", "zone").agg(
        F.sum("size_gib").alias("capacity_gib"),
        F.coalesce(F.sum("eff_iops"), F.lit(0.0)).alias("iops"),
        F.coalesce(F.sum("eff_mbps"), F.lit(0.0)).alias("mbps"),
        F.count_distinct("vm_name").alias("vms"),
        F.count(F.lit(1)).alias("volumes"),
        F.sum("total_cost").alias("baseline_cost"),
        F.sum("cap_cost").alias("baseline_cap_cost"),
        F.sum("perf_cost").alias("baseline_perf_cost"),
        F.sum("snap_cost").alias("baseline_snap_cost"),
        F.coalesce(F.sum("snapshot_gb"), F.lit(0.0)).alias("measured_snapshot_gb"),
    )


def _ceil(c: Column) -> Column:
    return F.ceil(c).cast("long")


def _tier_for(cat: ServiceCatalog, b_per: Column, i_per: Column | None) -> Column:
    """mbps of the first tier (IOPS order) covering the per-array demand, else the top tier."""
    expr = None
    for mbps, iops in cat.tiers:
        cond = F.lit(mbps) >= b_per
        if i_per is not None:
            cond = cond & (F.lit(iops) >= i_per)
        expr = F.when(cond, F.lit(mbps)) if expr is None else expr.when(cond, F.lit(mbps))
    return expr.otherwise(F.lit(cat.top_tier[0])).cast("long")


def size_service(demand: DataFrame, cat: ServiceCatalog, p: ServiceParams, capacity: str = "capacity_gib") -> DataFrame:
    """Adds billed_gib, arrays, tier_mbps, capacity_cost, throughput_cost, target_cost.

    Throughput ``on`` sizes arrays for throughput and picks a tier; ``off``
    ignores throughput and takes the top tier; ``optimized`` takes ``off``
    only when it is strictly cheaper.
    """
    licensed = F.col(capacity) * F.lit(p.efficiency * (1.0 + p.snapshot_rate / 2.0))
    billed = F.greatest(licensed, F.lit(cat.min_gib))
    i_dem = F.col("iops") / F.lit(cat.iops_divisor)
    b_dem = F.col("mbps") / F.lit(cat.mbps_divisor)
    count_iops = not p.ignore_iops

    def arrays(throughput: bool) -> Column:
        terms = [F.lit(1).cast("long"), _ceil(billed / F.lit(cat.max_raw_gib * ESTIMATED_DRR))]
        if count_iops:
            terms.append(_ceil(i_dem / F.lit(cat.iops_limit)))
        if throughput:
            terms.append(_ceil(b_dem / F.lit(float(cat.max_mbps))))
        return F.greatest(*terms)

    out = demand.withColumns({"billed_gib": billed, "_n_on": arrays(True), "_n_off": arrays(False)})
    tier_on = _tier_for(cat, b_dem / F.col("_n_on"), (i_dem / F.col("_n_on")) if count_iops else None)
    cost_cap = F.col("billed_gib") * F.lit(p.capacity_rate)
    out = out.withColumns(
        {
            "_t_on": tier_on,
            "_t_off": F.lit(cat.top_tier[0]).cast("long"),
        }
    ).withColumns(
        {
            "_c_on": F.col("_n_on") * F.col("_t_on") * F.lit(p.per_mbps),
            "_c_off": F.col("_n_off") * F.col("_t_off") * F.lit(p.per_mbps),
        }
    )
    if p.throughput_mode == "off":
        use_off = F.lit(True)
    elif p.throughput_mode == "optimized":
        use_off = (cost_cap + F.col("_c_off")) < (cost_cap + F.col("_c_on"))
    else:
        use_off = F.lit(False)
    out = out.withColumns(
        {
            "arrays": F.when(use_off, F.col("_n_off")).otherwise(F.col("_n_on")),
            "tier_mbps": F.when(use_off, F.col("_t_off")).otherwise(F.col("_t_on")),
            "throughput_mode": F.when(use_off, F.lit("off")).otherwise(F.lit("on")),
            "min_capacity_applied": licensed < F.lit(cat.min_gib),
        }
    ).withColumns(
        {
            "capacity_cost": cost_cap,
            "throughput_cost": F.col("arrays") * F.col("tier_mbps") * F.lit(p.per_mbps),
        }
    ).withColumn("target_cost", F.col("capacity_cost") + F.col("throughput_cost"))
    return out.drop("_n_on", "_n_off", "_t_on", "_t_off", "_c_on", "_c_off")


def service_summary(demand: DataFrame, cat: ServiceCatalog, p: ServiceParams) -> DataFrame:
    """One row per group sized under one scenario, with savings ratio."""
    sized = size_service(demand, cat, p)
    return sized.select(
        F.lit(p.scenario_id).cast("bigint").alias("scenario_id"),
        "group_id", "account", "region", "network", "zone", "capacity_gib", "vms", "volumes", "iops", "mbps",
        F.col("capacity_gib").alias("licensed_base_gib"),
        "billed_gib", "arrays", "tier_mbps", "capacity_cost", "throughput_cost", "target_cost",
        F.col("target_cost").alias("licence_cost"), F.lit(0.0).alias("infra_cost"),
        "baseline_cost", "baseline_cap_cost", "baseline_perf_cost", "baseline_snap_cost",
        F.try_divide(F.col("baseline_cost") - F.col("target_cost"),
                     F.when(F.col("baseline_cost") != 0, F.col("baseline_cost"))).alias("save_ratio"),
        "throughput_mode", "min_capacity_applied",
    )


SERVICE_ANALYSIS_COLUMNS = [
    "scenario_id", "group_id", "region", "capacity_gib", "vms", "volumes", "billed_gib", "arrays", "tier_mbps",
    "capacity_cost", "throughput_cost", "target_cost", "baseline_cost", "save_ratio",
]

