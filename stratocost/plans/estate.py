"""One estate: the input tables of a folder and the tables derived from them.

Derived tables are built lazily and at most once per ``Estate``.  The price
books and the parsed inventory are also stored in the shared work folder
under a fingerprint of their input files, so later jobs over the same
inputs read the stored tables instead of parsing again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stratocost.operators.cleaning import classify_disks, clean_inventory, floor_disk_size
from stratocost.operators.pricing import PriceBooks
from stratocost.plans.parse import PARSE_VERSION, parse_inventory, usable
from stratocost.session import cut_lineage, input_fingerprint, spread, stored, stored_path
from stratocost.sources.exports import read_exports
from stratocost.tables import Tables

# Price books per (application, input fingerprint); each holds a few small local tables.
_BOOKS: dict[tuple[str, str], PriceBooks] = {}

# Tables the parse reads.
PARSE_INPUTS = ["disk_inventory", "price_pages", "zone_map", "replication_rules", "region_ranks", "array_catalog"]


class Estate:
    """Tables of the folder ``root``; with ``exports``, the disks come from the export files in that folder."""

    def __init__(self, spark: SparkSession, root: str, exports: str | None = None):
        self.spark = spark
        self.root = root
        self.exports = exports
        self.tables = Tables(spark, root)

    @cached_property
    def raw(self) -> DataFrame:
        if self.exports is None:
            return spread(self.tables.disk_inventory)
        return cut_lineage(read_exports(self.spark, self.exports)[0], "export-rows")

    def fingerprint(self, names: list[str]) -> str:
        paths = {n: self.tables.path(n) for n in names}
        if self.exports is not None and "disk_inventory" in paths:
            paths["disk_inventory"] = self.exports
        return input_fingerprint(self.spark, list(paths.values()), PARSE_VERSION)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_inventory(self.raw)

    @cached_property
    def floored(self) -> DataFrame:
        return floor_disk_size(classify_disks(self.clean))

    @cached_property
    def catalog(self) -> DataFrame:
        return self.tables.array_catalog

    @cached_property
    def service_catalog(self) -> DataFrame:
        return self.tables.service_catalog

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.tables.scenarios

    @cached_property
    def books(self) -> PriceBooks:
        """Price books of the estate's pages, kept for the session per input fingerprint."""
        key = self.fingerprint(["price_pages", "array_catalog"])
        memo = (self.spark.sparkContext.applicationId, key)
        if memo not in _BOOKS:
            _BOOKS[memo] = PriceBooks.from_pages(self.tables.price_pages, self.catalog, key=key)
        return _BOOKS[memo]

    @cached_property
    def parsed_key(self) -> str:
        return f"parsed-{self.fingerprint(PARSE_INPUTS)}"

    @property
    def parsed_path(self) -> str:
        self.parsed
        return stored_path(self.spark, self.parsed_key)

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed inventory, stored once per set of inputs and reused by later jobs."""
        t = self.tables
        return stored(
            self.spark, self.parsed_key,
            lambda: parse_inventory(self.raw, self.books, t.zone_map, t.replication_rules, t.region_ranks, self.catalog),
        )

    @cached_property
    def usable(self) -> DataFrame:
        return usable(self.parsed)
