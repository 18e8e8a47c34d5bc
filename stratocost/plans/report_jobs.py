"""Report jobs over the parsed inventory of one estate folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from stratocost.operators import reports as R
from stratocost.plans.estate import Estate
from stratocost.sources import catalogs as K
from stratocost.sources.datasets import load_dataset, save_parsed_dataset


def inventory_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_summary(Estate(spark, root).usable)


def region_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return R.region_breakdown(e.usable, R.supported_regions(e.catalog, e.service_catalog))


def disk_type_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return R.disk_type_breakdown(Estate(spark, root).usable)


def group_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return R.group_breakdown(Estate(spark, root).usable)


def group_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return R.group_detail(Estate(spark, root).usable)


def os_disk_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return R.os_disk_stats(Estate(spark, root).parsed)


def sample_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return R.sample_rows(Estate(spark, root).usable).select(
        "group_id", "export_file", "line_no", "total_rows", "truncated"
    )


def preview_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return R.preview_rows(Estate(spark, root).raw).select("export_file", "line_no", "blanks", "disk_type", "disk_size")


def column_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return R.column_samples(Estate(spark, root).raw)


def region_capacity_sketch_job(spark: SparkSession, root: str) -> DataFrame:
    return R.region_capacity_sketch(Estate(spark, root).usable)


def supported_regions_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return R.supported_regions(e.catalog, e.service_catalog)


def load_sku_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return K.load_sku_catalog(Estate(spark, root).catalog)


def available_skus_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return K.available_skus(e.usable, e.catalog)


def save_and_reload_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the parsed inventory with its lineage and reads it back."""
    e = Estate(spark, root)
    save_parsed_dataset(e, dataset_id="inventory")
    return load_dataset(spark, "inventory", root).select("export_file", "line_no", "group_id", "total_cost")


def list_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the estate's service runs, then lists stored datasets, runs and plans."""
    from stratocost.plans.service_jobs import ServiceRun
    from stratocost.sources.datasets import list_runs

    e = Estate(spark, root)
    save_parsed_dataset(e, dataset_id="inventory")
    ServiceRun(e).store()
    return list_runs(spark)



