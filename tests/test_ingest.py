"""Export files that arrive together are ingested together."""

from __future__ import annotations

from stratocost.operators.pricing import PriceBooks
from stratocost.session import fresh_path
from stratocost.streaming.ingest import ExportIngest
from tests.builders import disk, pages_frame, raw_frame, region_items


def test_files_that_wait_share_a_batch(spark):
    landing, store = fresh_path(spark, "landing"), fresh_path(spark, "ingest")
    for n in range(3):
        raw = raw_frame(spark, [disk(n, "Premium_LRS", "100", export_file=f"exports/{n}.csv")])
        raw.coalesce(1).write.mode("append").parquet(landing)
    ranks = spark.createDataFrame([("testregion", 500)], "region string, rank int")
    ExportIngest(spark, store, PriceBooks.from_pages(pages_frame(spark, region_items())), ranks).run(landing, raw.schema)
    stored = spark.read.parquet(f"{store}/inventory")
    assert stored.count() == 3
    assert stored.select("batch_id").distinct().count() == 1
