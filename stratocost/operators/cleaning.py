"""Cleaning and row-level classification of exported disk lines.

The raw inventory keeps every cell as exported text.  ``clean_inventory``
turns it into typed canonical fields once; everything downstream works on
those fields.  All operators here are narrow (no shuffle) except the small
per-value reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocost.functions.text import (
    blank_to_null,
    contains_ci,
    is_blank,
    is_plain_decimal,
    lower_trim,
    plain_decimal,
    trimmed,
)

# Raw export fields, in export order, from VM name to requested minimum SKU.
RAW_FIELDS = [
    "vm_name", "subscription", "region", "zone", "vnet", "disk_type", "disk_size", "iops", "mbps",
    "disk_status", "os_type", "root_flag", "disk_usage", "snapshot_gb", "snapshot_count",
    "description", "min_sku",
]

# Defaults of fields that an export does not carry at all.
UNMAPPED_DEFAULTS = {
    "region": "eastus",
    "zone": "1",
    "subscription": "all",
    "vnet": "all",
    "iops": "0",
    "mbps": "0",
    "disk_status": "Attached",
}

CLEAN_COLUMNS = [
    "export_file", "line_no", "disk_id", "vm_name", "account", "region", "zone", "network",
    "disk_type", "size_gib", "iops", "mbps", "status", "snapshot_gb", "root_flag", "disk_usage",
    "description", "min_sku",
]

# Statuses of disks that can move, lower-cased.
ALLOWED_STATUSES = ["attached", "unattached", "reserved", "activesas", "readytoupload", "in-use", "available"]

# Root-flag values that mean "not an OS disk" (trimmed, lower-cased); anything else is an OS disk.
NOT_OS_FLAGS = ["", "nan", "null", "false"]

# Minimum size given to a disk with no usable size, per family.
FAMILY_MIN_GIB = {"hdd": 32.0, "premium_v2": 1.0}
DEFAULT_MIN_GIB = 4.0


def _text_or(c: str, default: str) -> Column:
    t = trimmed(c)
    return F.when(F.col(c).isNull() | (t == ""), F.lit(default)).otherwise(t)


def clean_inventory(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, trimmed canonical fields; rows without a disk type are dropped.

    Repeated export rows are kept: a file loaded twice counts twice.  Columns
    named in ``keep`` stay as they are.
    """
    zone_t = trimmed("zone")
    mbps_t = trimmed("mbps")
    extra = [c for c in ("captured_at", "os_type", "snapshot_count") if c in raw.columns]
    return (
        raw.where(~is_blank("disk_type"))
        .select(
            "export_file",
            "line_no",
            "disk_id",
            blank_to_null("vm_name").alias("vm_name"),
            _text_or("subscription", "blank").alias("account"),
            F.lower(blank_to_null("region")).alias("region"),
            F.when(F.col("zone").isNull() | (zone_t == ""), F.lit("0"))
            .otherwise(F.regexp_replace(zone_t, r"^([0-9]+)\.0$", "$1"))
            .alias("zone"),
            _text_or("vnet", "blank").alias("network"),
            trimmed("disk_type").alias("disk_type"),
            F.coalesce(plain_decimal("disk_size"), F.lit(0.0)).alias("size_gib"),
            plain_decimal("iops").alias("iops"),
            F.when(F.col("mbps").isNull() | (mbps_t == ""), F.lit(125.0))
            .otherwise(plain_decimal("mbps"))
            .alias("mbps"),
            F.lower(blank_to_null("disk_status")).alias("status"),
            plain_decimal("snapshot_gb").alias("snapshot_gb"),
            "root_flag",
            "disk_usage",
            "description",
            "min_sku",
            *extra,
            *keep,
        )
    )


def latest_disks(raw: DataFrame) -> DataFrame:
    """The newest export of every disk, whole, and in ``copies`` how many rows the disk has.

    The latest ``captured_at`` wins, null being earliest, then the greater
    export file and line.  Cells of different exports are never mixed.  Each
    task first reduces its own rows, so a disk exported very often sends one row
    from each task.
    """
    first = ["captured_at", "export_file", "line_no"]
    rest = [c for c in raw.columns if c not in ("disk_id", *first)]
    newest = raw.groupBy("disk_id").agg(F.max(F.struct(*first, *rest)).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return newest.select(*[F.col("disk_id") if c == "disk_id" else F.col("_row")[c].alias(c) for c in raw.columns], "copies")


def validate_inventory(raw: DataFrame, required: Sequence[str] = ("disk_type", "disk_size")) -> DataFrame:
    """Mapping checks, one row each: check, affected_rows, failed.

    A required field missing from the export fails its presence check.  The
    size check fails only when no row's size reads as a number.  One
    aggregate pass over the raw rows.
    """
    present = {f: f in raw.columns for f in required}
    aggs = []
    for f in required:
        aggs.append(
            (F.count_if(is_blank(f)) if present[f] else F.count(F.lit(1))).alias(f"{f}_blank")
        )
    if present.get("disk_size"):
        aggs.append(F.count_if(~is_blank("disk_size") & ~is_plain_decimal("disk_size")).alias("size_text"))
        aggs.append(F.count_if(is_plain_decimal("disk_size")).alias("size_numeric"))
    else:
        aggs.append(F.count(F.lit(1)).alias("size_text"))
        aggs.append(F.lit(0).cast("long").alias("size_numeric"))
    stats = raw.agg(*aggs)
    rows = []
    for f in required:
        rows.append(
            F.struct(
                F.lit(f"{f}_present").alias("check"),
                F.col(f"{f}_blank").cast("long").alias("affected_rows"),
                F.lit(not present[f]).alias("failed"),
            )
        )
    rows.append(
        F.struct(
            F.lit("disk_size_numeric").alias("check"),
            F.col("size_text").cast("long").alias("affected_rows"),
            (F.col("size_numeric") == 0).alias("failed"),
        )
    )
    return stats.select(F.inline(F.array(*rows)))


def family_of(disk_type: Column) -> Column:
    """Disk family from the type text; the first test that holds wins."""
    t = F.lower(disk_type)
    return (
        F.when(t.contains("ultra"), "ultra")
        .when(t.contains("standardssd"), "standard_ssd")
        .when(t.contains("standard"), "hdd")
        .when(t.contains("premiumv2"), "premium_v2")
        .when(t.contains("premium"), "premium")
    )


def redundancy_of(disk_type: Column) -> Column:
    return F.when(F.lower(disk_type).contains("zrs"), "ZRS").otherwise("LRS")


def classify_disks(clean: DataFrame) -> DataFrame:
    """Adds family and redundancy; an unknown type has a null family."""
    return clean.withColumns(
        {"family": family_of(F.col("disk_type")), "redundancy": redundancy_of(F.col("disk_type"))}
    )


def disk_type_classes(clean: DataFrame) -> DataFrame:
    """One row per distinct disk type: family, redundancy and disk count."""
    return (
        clean.groupBy("disk_type")
        .agg(F.count(F.lit(1)).alias("disks"))
        .select("disk_type", family_of(F.col("disk_type")).alias("family"),
                redundancy_of(F.col("disk_type")).alias("redundancy"), "disks")
    )


def floored_size(family: Column, size: Column) -> Column:
    minimum = F.lit(DEFAULT_MIN_GIB)
    for fam, gib in FAMILY_MIN_GIB.items():
        minimum = F.when(family == fam, F.lit(gib)).otherwise(minimum)
    return F.when(size <= 0, minimum).otherwise(size)


def floor_disk_size(classified: DataFrame) -> DataFrame:
    """Adds floored_gib and floored: sizes of zero or less take the family minimum."""
    return classified.withColumns(
        {
            "floored_gib": floored_size(F.col("family"), F.col("size_gib")),
            "floored": F.col("size_gib") <= 0,
        }
    )


def os_flag(root_flag: Column, not_os: Sequence[str] = NOT_OS_FLAGS) -> Column:
    """OS-disk flag from the root flag column.

    Only null and the listed words mean a data disk; ``0`` and ``no`` mark an
    OS disk: the flag column holds a value only on OS disks in the exports
    this reads, so any non-empty word counts.
    """
    return ~(root_flag.isNull() | lower_trim(root_flag).isin(list(not_os)))


def os_flag_from_usage(usage: Column, data_marker: str | None = None,
                       os_devices: Sequence[str] = ()) -> Column:
    """OS-disk flag from a usage column, for exports without a root flag.

    With a data marker, a disk is an OS disk when its usage differs from the
    marker; without one, when the usage is blank or zero.  Usage values in
    ``os_devices`` (device names such as ``/dev/sda``) always mark an OS disk.
    """
    u = lower_trim(usage)
    if data_marker is not None:
        flag = F.coalesce(u != F.lit(data_marker.strip().lower()), F.lit(True))
    else:
        flag = usage.isNull() | u.isin("", "0")
    if os_devices:
        flag = flag | F.coalesce(u.isin([d.strip().lower() for d in os_devices]), F.lit(False))
    return flag


def flag_os_disks(df: DataFrame, not_os: Sequence[str] = NOT_OS_FLAGS, rule: str = "flag",
                  data_marker: str | None = None, os_devices: Sequence[str] = ()) -> DataFrame:
    """Adds is_os by the chosen rule: ``flag`` (root flag column), ``usage``
    (usage column) or ``none`` (no disk is an OS disk)."""
    if rule == "usage":
        return df.withColumn("is_os", os_flag_from_usage(F.col("disk_usage"), data_marker, os_devices))
    if rule == "none":
        return df.withColumn("is_os", F.lit(False))
    return df.withColumn("is_os", os_flag(F.col("root_flag"), not_os))


def os_flag_values(floored: DataFrame) -> DataFrame:
    """One row per distinct trimmed root flag: is_os, disks, capacity."""
    return (
        floored.withColumn("root_flag", trimmed("root_flag"))
        .groupBy("root_flag")
        .agg(F.count(F.lit(1)).alias("disks"), F.sum("floored_gib").alias("capacity_gib"))
        .select("root_flag", os_flag(F.col("root_flag")).alias("is_os"), "disks", "capacity_gib")
    )


def filter_vms(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Rows whose VM name matches any regular expression, ignoring case."""
    if not patterns:
        return df.where(F.lit(False))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(F.col("vm_name").rlike(f"(?i){p}"), F.lit(False))
    return df.where(cond)


def network_label(network: Column, labels: Sequence[str]) -> Column:
    """First label contained in the network name, ignoring case, else null."""
    out = F.lit(None).cast("string")
    for lab in reversed(list(labels)):
        out = F.when(contains_ci(network, lab), F.lit(lab)).otherwise(out)
    return out


def label_networks(df: DataFrame, labels: Sequence[str], drop_other: bool = False) -> DataFrame:
    """Adds network_label; unlabelled rows keep their name or, with drop_other, are dropped."""
    lab = network_label(F.col("network"), labels)
    out = df.withColumn("_lab", lab)
    if drop_other:
        out = out.where(F.col("_lab").isNotNull())
    return out.withColumn("network_label", F.coalesce("_lab", "network")).drop("_lab")


SEARCH_COLUMNS = ["vm_name", "description", "disk_type", "account", "network"]


def search_match(terms: Sequence[str], cols: Sequence[str] = SEARCH_COLUMNS) -> Column:
    """True when some column contains some term, literally and ignoring case."""
    cond = F.lit(False)
    for t in terms:
        for c in cols:
            cond = cond | contains_ci(F.col(c), t)
    return cond


def search_filter(
    df: DataFrame, terms: Sequence[str], mode: str = "include", cols: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """Rows matching the search (include) or the others (exclude)."""
    m = search_match(terms, cols)
    return df.where(m) if mode == "include" else df.where(~m)


def search_stats(
    df: DataFrame, terms: Sequence[str], mode: str = "include", cols: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """Hits per term plus total, matched, kept and dropped rows, in one pass."""
    m = search_match(terms, cols)
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(m).alias("matched_rows")]
    for i, t in enumerate(terms):
        aggs.append(F.count_if(search_match([t], cols)).alias(f"_h{i}"))
    stats = df.agg(*aggs)
    kept = F.col("matched_rows") if mode == "include" else F.col("total_rows") - F.col("matched_rows")
    per_term = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(f"_h{i}").alias("hits")) for i, t in enumerate(terms)]
    )
    return stats.select(
        F.inline(per_term), "total_rows", "matched_rows", kept.alias("kept_rows"),
        (F.col("total_rows") - kept).alias("dropped_rows"),
    )
