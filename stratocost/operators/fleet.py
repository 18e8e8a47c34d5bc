"""Planned estates: turn VM archetypes and workload items into inventory rows.

Expansion is a chain of generators (``posexplode`` over the nested lists and
``sequence`` over instance counts).  Large instance counts are first cut into
chunks that are spread over tasks, so one big archetype is not generated by
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocost.functions.text import blank_to_null, lower_trim, trimmed
from stratocost.functions.tiers import TIER_SHEET
from stratocost.operators.cleaning import family_of

# Disk types that may carry provisioned IOPS and throughput.
METERED_TYPES = ["PremiumV2_LRS", "UltraSSD_LRS"]
# Instances generated per task-sized chunk.
INSTANCE_CHUNK = 10_000

# Largest volume of a tiered and of a metered disk, GiB.
TIERED_MAX_VOLUME_GIB = 32768
METERED_MAX_VOLUME_GIB = 65536


def _instances(df: DataFrame, count: Column, out: str = "instance", chunk: int = INSTANCE_CHUNK) -> DataFrame:
    """One row per instance 1..count, generated chunk by chunk across tasks."""
    starts = F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(chunk))
    c = df.withColumn("_count", count).withColumn("_chunk", F.explode(starts))
    # Round-robin spreads the chunks of one large count over all tasks.
    c = c.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    last = F.least(F.col("_chunk") + chunk, F.col("_count"))
    return c.withColumn(out, F.explode(F.sequence(F.col("_chunk") + 1, last))).drop("_chunk", "_count")


def invalid_drive(d: Column) -> Column:
    """IOPS or MBps set on a drive type that is not metered, whatever its letter case and padding."""
    metered = F.lower(F.trim(d["disk_type"])).isin([t.lower() for t in METERED_TYPES])
    return (d["iops"].isNotNull() | d["mbps"].isNotNull()) & ~F.coalesce(metered, F.lit(False))


def rejected_specs(specs: DataFrame) -> DataFrame:
    """The drives for which a spec is refused whole, with the reason."""
    drives = specs.select("spec_id", "customer", "description", F.posexplode("drives").alias("place", "drive"))
    return drives.where(invalid_drive(F.col("drive"))).select(
        "spec_id",
        (F.col("place") + 1).alias("drive_no"),
        "customer",
        "description",
        "drive.disk_type",
        F.lit("iops on tiered disk").alias("reason"),
    )


def expand_fleet(specs: DataFrame) -> DataFrame:
    """One row per account x zone x network x instance x drive of each valid spec."""
    ok = specs.where(~F.exists("drives", invalid_drive) & (F.col("instances") >= 1))
    a = ok.select("*", F.posexplode("accounts").alias("_ai", "account"))
    z = a.select("*", F.posexplode("zones").alias("_zi", "zone"))
    n = z.select("*", F.posexplode("networks").alias("_ni", "network"))
    inst = _instances(n, F.col("instances"))
    d = inst.select("*", F.posexplode("drives").alias("_di", "drive"))
    prefix = F.coalesce(F.when(trimmed("prefix") != "", trimmed("prefix")), F.lit("vm"))
    vm_name = F.format_string(
        "%s-%d-a%d-z%d-n%d-%04d", prefix, F.col("spec_id"), F.col("_ai"), F.col("_zi"), F.col("_ni"), F.col("instance")
    )
    dmin = F.col("drive.min_sku")
    min_sku = F.when(dmin.isNull() | (lower_trim(dmin) == "none"), F.col("min_sku")).otherwise(dmin)
    return d.select(
        "spec_id", "account", "zone", "network", F.col("instance").cast("int"),
        (F.col("_di") + 1).cast("int").alias("drive_no"), vm_name.alias("vm_name"), "region",
        F.col("drive.disk_type").alias("disk_type"), F.col("drive.root").alias("root"),
        F.col("drive.size_gib").alias("size_gib"), F.col("drive.iops").alias("iops"),
        F.col("drive.mbps").alias("mbps"), min_sku.alias("min_sku"), "os_type", "description", "drive.status", "customer",
    )


def template_sizes(templates: DataFrame) -> DataFrame:
    """Templates keyed by trimmed key with their total drive GiB (OS disk included)."""
    return templates.select(
        trimmed("template_key").alias("template_key"), "drives", "vm_size", "min_sku", "label",
        F.aggregate("drives", F.lit(0.0), lambda acc, d: acc + F.coalesce(d["size_gib"], F.lit(0.0))).alias("template_gib"),
    )


def workload_instances(items: DataFrame, templates: DataFrame) -> DataFrame:
    """VM instances of workload items, by count or by capacity, with their template's columns.

    Unknown templates and invalid modes give nothing; items under one
    instance are dropped.
    """
    t = template_sizes(templates)
    mode = lower_trim("mode")
    it = items.withColumn("template_key", trimmed("template_key")).join(t, "template_key")
    count = (
        F.when(mode == "count", F.col("count"))
        .when(mode == "capacity", F.when(F.col("template_gib") > 0,
                                         F.floor(F.col("capacity_tib") * 1024 / F.col("template_gib"))))
    )
    it = it.withColumn("_n", count.cast("long")).where(F.col("_n") >= 1)
    return _instances(it, F.col("_n"))


def expand_workload(items: DataFrame, templates: DataFrame) -> DataFrame:
    """The disks of all VM instances of workload items."""
    d = workload_instances(items, templates).select("*", F.posexplode("drives").alias("_di", "drive"))
    region = F.coalesce(F.when(trimmed("region") != "", trimmed("region")), F.lit("eastus"))
    zone = F.coalesce(F.when(trimmed("zone") != "", trimmed("zone")), F.lit("0"))
    return d.select(
        "item_id", F.col("instance").cast("int"), (F.col("_di") + 1).cast("int").alias("drive_no"), "template_key",
        region.alias("region"), zone.alias("zone"), "network",
        F.col("drive.disk_type").alias("disk_type"), F.col("drive.root").alias("root"),
        F.col("drive.size_gib").alias("size_gib"), F.col("drive.iops").alias("iops"),
        F.col("drive.mbps").alias("mbps"), "vm_size", "workload", "drive.status",
    )


def planned_disks(specs: DataFrame, items: DataFrame, templates: DataFrame) -> DataFrame:
    """The disks of all planned estates as export rows, with their ``source`` and ``estate``.

    Each customer of the fleet specs and each workload is an estate.  A place
    listed twice in a spec counts once.  Workload disks have the workload as account.
    """
    places = {c: F.array_distinct(c) for c in ("accounts", "zones", "networks")}
    fleet = expand_fleet(specs.withColumns(places)).withColumns({"source": F.lit("fleet"), "estate": F.col("customer")})
    network = F.coalesce(blank_to_null("network"), F.lit("vnet1"))
    work = expand_workload(items, templates).withColumns({
        "source": F.lit("workload"), "estate": F.col("workload"), "account": F.col("workload"), "network": network,
        "vm_name": F.format_string("vm-%d-%06d", "item_id", "instance"),
    })
    size = F.col("size_gib").cast("decimal(38, 9)").cast("string")
    texts = {"disk_size": size, "iops": F.col("iops").cast("string"), "mbps": F.col("mbps").cast("string"), "root_flag": F.col("root").cast("string")}
    empty = [F.lit(None).cast("string").alias(c) for c in ("disk_usage", "snapshot_gb")]
    return fleet.unionByName(work, allowMissingColumns=True).select(
        "source", "estate", F.col("source").alias("export_file"), F.col("drive_no").cast("long").alias("line_no"),
        F.concat_ws("/", "vm_name", "drive_no").alias("disk_id"), "vm_name", F.col("account").alias("subscription"), "region", "zone",
        F.col("network").alias("vnet"), "disk_type", *[c.alias(name) for name, c in texts.items()],
        F.coalesce("status", F.lit("Attached")).alias("disk_status"), "description", "min_sku", *empty,
    )


def drive_cost(drive: Column, rate: Column) -> Column:
    """Monthly cost of a drive by its family's rate; null without a rate, a size or a step that is large enough.

    A rate either has steps, each the whole price of a drive up to its size,
    or charges GiB and the IOPS and MBps beyond those included.
    """
    fitting = F.filter(rate["steps"], lambda s: s["up_to_gib"] >= drive["size_gib"])
    step = F.array_min(F.transform(fitting, lambda s: F.struct(s["up_to_gib"], s["month_rate"])))

    def beyond(used: str, free: str, price: str) -> Column:
        extra = F.coalesce(drive[used], F.lit(0)) - F.coalesce(rate[free], F.lit(0))
        return F.greatest(extra, F.lit(0)) * F.coalesce(rate[price], F.lit(0.0))

    metered = drive["size_gib"] * rate["per_gib"] + beyond("iops", "free_iops", "per_iops") + beyond("mbps", "free_mbps", "per_mbps")
    return F.when(rate["steps"].isNotNull(), step["month_rate"]).otherwise(metered)


def template_costs(templates: DataFrame, drive_rates: DataFrame, compute_rates: DataFrame) -> DataFrame:
    """Monthly storage, compute and total of one VM of each template; a cost with a missing price is null."""
    rates = drive_rates.select(F.col("family").alias("_family"), F.struct("*").alias("_rate"))
    drives = templates.select(trimmed("template_key").alias("template_key"), "vm_size", F.explode_outer("drives").alias("drive"))
    cost = F.when(F.col("drive").isNull(), 0.0).otherwise(drive_cost(F.col("drive"), F.col("_rate")))
    priced = drives.join(rates, family_of(F.col("drive.disk_type")) == F.col("_family"), "left").withColumn("_cost", cost)
    storage = priced.groupBy("template_key", "vm_size").agg(
        F.count("drive").alias("drives"),
        F.sum("drive.size_gib").alias("capacity_gib"),
        F.when(F.count("_cost") == F.count(F.lit(1)), F.round(F.sum("_cost"), 2)).alias("storage"),
    )
    compute = compute_rates.select("vm_size", F.round("month_rate", 2).alias("compute"))
    status = (
        F.when(F.col("storage").isNull() & F.col("compute").isNull(), "no prices")
        .when(F.col("storage").isNull(), "no drive price")
        .when(F.col("compute").isNull(), "no compute price")
        .otherwise("priced")
    )
    return storage.join(compute, "vm_size", "left").select(
        "template_key", "vm_size", "drives", "capacity_gib", "storage", "compute",
        F.round(F.col("storage") + F.col("compute"), 2).alias("total"), status.alias("status"),
    )


def estimate_vm_costs(items: DataFrame, templates: DataFrame, drive_rates: DataFrame, compute_rates: DataFrame) -> DataFrame:
    """Monthly storage, compute and total estimate of every planned VM.

    Each template is priced once; its costs then join the VMs, so drives are
    never expanded by VM.
    """
    planned = workload_instances(items, templates).select("item_id", F.col("instance").cast("int"), "template_key")
    return planned.join(template_costs(templates, drive_rates, compute_rates), "template_key").select(
        "item_id", "instance", "template_key", "vm_size", "drives", "capacity_gib", "storage", "compute", "total", "status",
    )


def valid_volume_size(family: Column, gib: Column) -> Column:
    """Smallest valid size at or above ``gib``: the next tier bound for tiered disks, whole GiB otherwise."""
    whole = F.ceil(gib).cast("long")
    tier = F.lit(None).cast("long")
    for entry in reversed(TIER_SHEET):
        tier = F.when(whole <= entry[0], F.lit(entry[0]).cast("long")).otherwise(tier)
    tiered = family.isin("premium", "standard_ssd", "hdd")
    hdd_min = F.when(family == "hdd", F.greatest(tier, F.lit(32).cast("long"))).otherwise(tier)
    return F.when(tiered, hdd_min).otherwise(F.greatest(whole, F.lit(1).cast("long")))


def size_volumes(items: DataFrame, templates: DataFrame, efficiency: float = 0.65) -> DataFrame:
    """Capacity of each capacity-mode workload split over valid volumes.

    The licensed capacity (TiB) is divided by efficiency to get the GiB to
    provision, split over n volumes of at most 32 TiB (tiered) or 64 TiB
    (metered) each, and each volume rounded up to a valid size.  The volume
    type is the template's first data drive.
    """
    t = template_sizes(templates).select(
        "template_key",
        F.element_at(F.filter("drives", lambda d: ~F.coalesce(d["root"], F.lit(False))), 1)["disk_type"]
        .alias("disk_type"),
    )
    it = (
        items.where(lower_trim("mode") == "capacity")
        .withColumn("template_key", trimmed("template_key"))
        .join(t, "template_key")
        .where(F.col("capacity_tib").isNotNull() & (F.col("capacity_tib") > 0))
    )
    fam = family_of(F.col("disk_type"))
    max_vol = F.when(fam.isin("premium", "standard_ssd", "hdd"), F.lit(TIERED_MAX_VOLUME_GIB)).otherwise(
        F.lit(METERED_MAX_VOLUME_GIB))
    need = F.col("capacity_tib") * 1024 / F.lit(efficiency)
    it = it.withColumns({"family": fam, "required_gib": need, "_max": max_vol})
    it = it.withColumn("volumes", F.greatest(F.lit(1), F.ceil(F.col("required_gib") / F.col("_max"))).cast("long"))
    it = it.withColumn("volume_gib", valid_volume_size(F.col("family"), F.col("required_gib") / F.col("volumes")))
    return it.select(
        "item_id", "template_key", "disk_type", "family", "capacity_tib", "required_gib", "volumes", "volume_gib",
        (F.col("volumes") * F.col("volume_gib")).alias("provisioned_gib"),
    )
