"""Access to the input tables of one estate, stored as Parquet in a folder.

A folder holds one ``<name>.parquet`` per table: ``disk_inventory`` (exported
disk lines), ``price_pages`` (saved retail price pages), ``array_catalog``,
``service_catalog``, ``scenarios``, ``zone_map``, ``replication_rules``,
``region_ranks``, ``fleet_specs``, ``vm_templates``, ``workload_items``,
``move_priorities``, ``drive_rates`` and ``compute_rates``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Reads the tables of a folder; each read is lazy and column-pruned."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
