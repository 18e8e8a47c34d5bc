"""Continuous ingestion of export files into the priced inventory.

Export files land in a folder.  A Structured Streaming query picks them up
(the file source's checkpoint records which files are done), prices each
micro-batch with the same operators as the batch parse, and appends:

* ``inventory/``   priced rows, partitioned by ``batch_id``;
* ``rejected/``    rows without a disk type or refused by pricing, with a reason;
* ``region_costs/`` per-batch partial sums of eligible disks per region.

Each batch overwrites only its own ``batch_id`` partition, so a batch that
is replayed after a failure replaces its earlier attempt instead of adding
to it: rows are counted once per appearance in the input, never twice for
one restart.  Current region costs are the sum of the partial sums.

Eligibility needs only row-level facts (OS flag, status, region rank), so no
state beyond the file log is kept; group ids are assigned by the batch
parse job over the stored inventory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.functions.text import is_blank
from stratocost.operators.cleaning import flag_os_disks
from stratocost.operators.placement import eligibility
from stratocost.operators.pricing import PriceBooks
from stratocost.operators.reports import supported_regions
from stratocost.plans.parse import priced_inventory


# Size of the files that one batch takes.  Every batch costs several jobs, however small it is.
BATCH_BYTES = 1 << 30


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class ExportIngest:
    """Prices arriving export files and keeps the stored inventory current."""

    def __init__(self, spark: SparkSession, store: str, books: PriceBooks, region_ranks: DataFrame):
        self.spark = spark
        self.store = store
        self.books = books
        self.region_ranks = region_ranks

    def path(self, name: str) -> str:
        return os.path.join(self.store, name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        no_type = batch.where(is_blank("disk_type")).select(
            "export_file", "line_no", "disk_id", F.lit("no disk type").alias("reason")
        )
        priced = flag_os_disks(priced_inventory(batch, self.books))
        priced = eligibility(priced, self.region_ranks).withColumnRenamed("size_gib", "raw_size_gib") \
            .withColumnRenamed("floored_gib", "size_gib")
        _write_batch(priced, self.path("inventory"), batch_id)
        # Later steps read the written batch instead of pricing it again.
        stored = self.spark.read.parquet(self.path("inventory")).where(F.col("batch_id") == batch_id)
        refused = stored.where(F.col("reject_reason").isNotNull()).select(
            "export_file", "line_no", "disk_id", F.col("reject_reason").alias("reason")
        )
        _write_batch(no_type.unionByName(refused), self.path("rejected"), batch_id)
        partial = (
            stored.where(F.col("eligible") & F.col("reject_reason").isNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("disks"), F.sum("size_gib").alias("capacity_gib"),
                 F.sum("total_cost").alias("total_cost"))
        )
        _write_batch(partial, self.path("region_costs"), batch_id)

    def run(self, landing: str, schema, files_per_batch: int | None = None) -> None:
        """Processes every file now in ``landing`` and stops (resumable).

        A batch takes files up to ``BATCH_BYTES`` together, or ``files_per_batch``
        files if that is given.
        """
        limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
        stream = self.spark.readStream.schema(schema).option(*limit).parquet(landing)
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def region_costs(self, array_catalog: DataFrame, service_catalog: DataFrame) -> DataFrame:
        """Region breakdown over everything ingested so far."""
        parts = self.spark.read.parquet(self.path("region_costs"))
        per_region = parts.groupBy("region").agg(
            F.sum("disks").cast("long").alias("disks"), F.sum("capacity_gib").alias("capacity_gib"),
            F.sum("total_cost").alias("total_cost"),
        )
        sup = supported_regions(array_catalog, service_catalog)
        any_sup = sup.limit(1).count() > 0
        j = per_region.join(sup.select(F.col("region").alias("_sr")), F.col("region") == F.col("_sr"),
                            "left")
        flag = F.col("_sr").isNotNull() if any_sup else F.lit(True)
        return j.select("region", "disks", "capacity_gib", "total_cost", flag.alias("supported"))
