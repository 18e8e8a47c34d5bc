"""Summaries and drill-down views of a priced inventory.

All summaries are grouped aggregates with map-side partial aggregation, so a
placement or region holding a large share of the disks still sends only one
partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocost.functions.text import is_blank, lower_trim
from stratocost.operators.cleaning import RAW_FIELDS

COST_PARTS = ["cap_cost", "perf_cost", "snap_cost", "total_cost"]


def os_disk_stats(priced: DataFrame) -> DataFrame:
    """Count and capacity of OS disks, and the count of data disks (priced rows)."""
    p = priced.where(F.col("reject_reason").isNull())
    return p.agg(
        F.count_if(F.col("is_os")).alias("os_disks"),
        F.coalesce(F.sum(F.when(F.col("is_os"), F.col("size_gib"))), F.lit(0.0)).alias("os_capacity_gib"),
        F.count_if(~F.col("is_os")).alias("data_disks"),
    )


def inventory_summary(usable: DataFrame) -> DataFrame:
    """One row: disks, capacity, groups, regions and cost by part."""
    return usable.agg(
        F.count(F.lit(1)).alias("disks"),
        F.coalesce(F.sum("size_gib"), F.lit(0.0)).alias("capacity_gib"),
        F.count_distinct("group_id").alias("groups"),
        F.count_distinct("region").alias("regions"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in COST_PARTS],
    )


def region_breakdown(usable: DataFrame, supported: DataFrame) -> DataFrame:
    """Disks, capacity and cost per region, flagged when a catalog sells there.

    With empty catalogs every region counts as supported.
    """
    per_region = usable.groupBy("region").agg(
        F.count(F.lit(1)).alias("disks"),
        F.sum("size_gib").alias("capacity_gib"),
        F.sum("total_cost").alias("total_cost"),
    )
    sup = supported.select(F.col("region").alias("_sr"), F.lit(True).alias("_sup"))
    any_sup = supported.limit(1).count() > 0
    out = per_region.join(sup, F.col("region") == F.col("_sr"), "left")
    flag = F.coalesce(F.col("_sup"), F.lit(False)) if any_sup else F.lit(True)
    return out.select("region", "disks", "capacity_gib", "total_cost", flag.alias("supported"))


def disk_type_breakdown(usable: DataFrame) -> DataFrame:
    return usable.groupBy("disk_type").agg(
        F.count(F.lit(1)).alias("disks"), F.sum("total_cost").alias("total_cost")
    )


def group_breakdown(usable: DataFrame) -> DataFrame:
    """Per group: placement, volumes, VMs, capacity, cost and a list per disk type.

    The per-type list is built from a (group, type) pre-aggregate, so the
    list has one element per type, never one per disk.
    """
    by_type = (
        usable.groupBy("group_id", "disk_type")
        .agg(F.count(F.lit(1)).alias("volumes"), F.sum("size_gib").alias("capacity_gib"))
        .groupBy("group_id")
        .agg(F.array_sort(F.collect_list(F.struct("disk_type", "volumes", "capacity_gib"))).alias("by_type"))
    )
    totals = usable.groupBy("group_id").agg(
        F.first("account").alias("account"),
        F.first("region").alias("region"),
        F.first("network").alias("network"),
        F.first("zone").alias("zone"),
        F.count(F.lit(1)).alias("volumes"),
        F.count_distinct("vm_name").alias("vms"),
        F.sum("size_gib").alias("capacity_gib"),
        F.sum("total_cost").alias("total_cost"),
    )
    return totals.join(by_type, "group_id").select(
        "group_id", "account", "region", "network", "zone", "volumes", "vms", "capacity_gib", "total_cost", "by_type"
    )


def _single_or_mixed(c: str):
    n = F.count_distinct(c)
    return F.when(n > 1, F.concat(F.lit("mixed ("), n.cast("string"), F.lit(")"))).otherwise(F.min(c))


def group_detail(usable: DataFrame) -> DataFrame:
    """Cost parts per group; each attribute shows its one value or ``mixed (n)``."""
    return usable.groupBy("group_id").agg(
        *[F.sum(c).alias(c) for c in COST_PARTS],
        _single_or_mixed("disk_type").alias("disk_type"),
        _single_or_mixed("family").alias("family"),
    )


def sample_rows(usable: DataFrame, by: str = "group_id", n: int = 1000) -> DataFrame:
    """First ``n`` rows of each group in input order, with the group's row count.

    The ``row_number() <= n`` filter becomes a per-task group limit before the
    shuffle, so at most ``n`` rows per group and task are exchanged.
    """
    order = Window.partitionBy(by).orderBy("export_file", "line_no")
    counts = usable.groupBy(by).agg(F.count(F.lit(1)).alias("total_rows"))
    first = usable.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n).drop("_rn")
    return first.join(counts, by).withColumn("truncated", F.col("total_rows") > n)


def _blank_count(cols: Sequence[str]):
    total = F.lit(0)
    for c in cols:
        total = total + is_blank(c).cast("int")
    return total


def preview_rows(raw: DataFrame, n: int = 3, cols: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """The ``n`` export rows with the fewest blank cells (a top-k over all rows)."""
    return (
        raw.withColumn("blanks", _blank_count(cols).cast("int"))
        .orderBy("blanks", "export_file", "line_no")
        .limit(n)
    )


def first_values(k: int, cols: Sequence[str]):
    """For ``mapInArrow``: the first ``k`` distinct values that a task has of each column, nulls left out.

    A value beyond the first ``k`` can be forgotten: the ones before it only move forward.
    """

    def find(batches):
        kept: dict[str, dict[str, tuple[str, int]]] = {c: {} for c in cols}
        for batch in batches:
            rows = pa.table(batch).sort_by([("export_file", "ascending"), ("line_no", "ascending")])
            for c in cols:
                own, values = kept[c], rows.column(c)
                for value in pc.unique(values.drop_null())[:k]:
                    at = pc.index(values, value).as_py()
                    place = rows.column("export_file")[at].as_py(), rows.column("line_no")[at].as_py()
                    own[value.as_py()] = min(place, own.get(value.as_py(), place))
                kept[c] = dict(sorted(own.items(), key=lambda item: item[1])[:k])
        found = [(c, value, *place) for c, own in kept.items() for value, place in own.items()]
        if found:
            names, values, files, lines = zip(*found)
            yield pa.record_batch(
                [pa.array(names), pa.array(values), pa.array(files), pa.array(lines, pa.int64())],
                names=["column_name", "value", "export_file", "line_no"],
            )

    return find


def column_samples(raw: DataFrame, k: int = 3, cols: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """First ``k`` distinct non-blank values of each column in input order.

    One scan; a task hands on at most ``k`` values of each column, however
    many different ones there are.
    """
    filled = [F.when(~is_blank(c), F.col(c).cast("string")).alias(c) for c in cols]
    found = raw.select("export_file", F.col("line_no").cast("long").alias("line_no"), *filled).mapInArrow(
        first_values(k, cols), "column_name string, value string, export_file string, line_no long"
    )
    firsts = found.groupBy("column_name", "value").agg(F.min(F.struct("export_file", "line_no")).alias("pos"))
    w = Window.partitionBy("column_name").orderBy("pos", "value")
    return (
        firsts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value")
    )


def region_capacity_sketch(usable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate distinct VMs and size percentiles per region (mergeable sketches)."""
    return usable.groupBy("region").agg(
        F.count(F.lit(1)).alias("disks"),
        F.approx_count_distinct("vm_name", 0.01).alias("approx_vms"),
        F.percentile_approx("size_gib", 0.5, accuracy).alias("p50_gib"),
        F.percentile_approx("size_gib", 0.95, accuracy).alias("p95_gib"),
    )


def supported_regions(array_catalog: DataFrame, service_catalog: DataFrame) -> DataFrame:
    """Distinct trimmed, lower-cased regions of both catalogs, with where each is listed."""
    a = array_catalog.select(F.explode("regions").alias("region")).select(
        lower_trim("region").alias("region"), F.lit(True).alias("in_array"), F.lit(False).alias("in_service"))
    s = service_catalog.select(F.explode("regions").alias("region")).select(
        lower_trim("region").alias("region"), F.lit(False).alias("in_array"), F.lit(True).alias("in_service"))
    return a.unionByName(s).groupBy("region").agg(
        F.bool_or("in_array").alias("in_array"), F.bool_or("in_service").alias("in_service")
    )
