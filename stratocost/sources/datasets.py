"""Stored results in the shared work folder: datasets, price books, runs and plans.

Every save writes its tables to new folders and then appends one record for each
result.  A result exists once it is recorded, so what an interrupted write leaves
behind is never read.  Results are told apart by estate, kind and id.  Saving one
again makes the new version current; earlier versions stay readable, also
for jobs that are still reading them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocost.session import fresh_path, work_path, write_table

# Names under which stored tables held a column before, and its current name.
EARLIER_NAMES = {
    "min_pscd_model": "min_sku",
    "min_ec_model": "min_sku",
    "pscd_tot_cost": "target_cost",
    "ec_tot_cost": "target_cost",
    "vm_perf_tier": "vm_tier",
    "subscription_or_account_id": "account",
    "vnet_or_vpc": "network",
    "count_compute": "vm_name",
    "disk_size": "size_gib",
    "disk_status": "status",
    "snapshot_provisioned_gb": "snapshot_gb",
}

RECORD = (
    "estate string, kind string, id string, version string, created_at timestamp, scenario_id long, name string, "
    "model string, parameters string, lineage string, tables map<string,struct<path:string,schema:string>>"
)


def upgrade_names(df: DataFrame) -> DataFrame:
    """Renames columns stored under earlier names, unless the current name is taken."""
    renames: dict[str, str] = {}
    for column in df.columns:
        new = EARLIER_NAMES.get(column)
        if new and new not in df.columns and new not in renames.values():
            renames[column] = new
    return df.withColumnsRenamed(renames)


# ---------------------------------------------------------------- records


def records(spark: SparkSession) -> DataFrame:
    """One row for each version of each stored result."""
    try:
        return spark.read.schema(RECORD).parquet(work_path(spark, "records"))
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], RECORD)


def save_results(spark: SparkSession, estate: str, kind: str, results: DataFrame, tables: Mapping[str, tuple[str, T.StructType]]) -> None:
    """Records ``results`` (id, and what else of a record is known) as the current versions.

    ``tables`` gives the folder and schema of each written table.  A table of
    several results has the result's id in its column ``run_id``.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    known = {
        "estate": F.lit(estate),
        "kind": F.lit(kind),
        # Later versions sort after earlier ones.
        "version": F.lit(f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"),
        "created_at": F.lit(now),
        "tables": F.create_map(*[
            part for name, (path, schema) in tables.items()
            for part in (F.lit(name), F.struct(F.lit(path).alias("path"), F.lit(schema.json()).alias("schema")))
        ]),
    }
    row = []
    for field in spark.createDataFrame([], RECORD).schema:
        value = known.get(field.name, F.col(field.name) if field.name in results.columns else F.lit(None))
        row.append(value.cast(field.dataType).alias(field.name))
    results.select(*row).write.mode("append").parquet(work_path(spark, "records"))


def find_result(spark: SparkSession, estate: str, kind: str, result_id: str, version: str | None = None) -> Row:
    """The record of a result: its current version, or the one named."""
    own = records(spark).where((F.col("estate") == estate) & (F.col("kind") == kind) & (F.col("id") == result_id))
    if version is not None:
        own = own.where(F.col("version") == version)
    found = own.orderBy(F.desc("version")).first()
    if found is None:
        raise ValueError(f"no stored {kind} {result_id!r} of {estate}")
    return found


def load_table(spark: SparkSession, estate: str, kind: str, result_id: str, table: str, version: str | None = None) -> DataFrame:
    """One table of a stored result, with current column names."""
    place = find_result(spark, estate, kind, result_id, version).tables[table]
    df = spark.read.schema(T.StructType.fromJson(json.loads(place.schema))).parquet(place.path)
    if "run_id" in df.columns:
        df = df.where(F.col("run_id") == result_id).drop("run_id")
    return upgrade_names(df)


def _write(df: DataFrame, *place: str) -> tuple[str, T.StructType]:
    """Writes ``df`` to a new folder; returns folder and schema.

    Where it holds several runs, the rows of a run lie together in each file, so
    that reading one skips most others.  There is no folder for each run, as there
    can be very many.
    """
    path = fresh_path(df.sparkSession, *place)
    write_table(df.sortWithinPartitions("run_id") if "run_id" in df.columns else df, path)
    return path, df.schema


# ---------------------------------------------------------------- datasets and price books


def save_dataset(
    spark: SparkSession,
    disks: DataFrame | None,
    dataset_id: str,
    lineage: DataFrame,
    params: Mapping[str, object],
    books: Mapping[str, DataFrame] | None = None,
    path: str | None = None,
    estate: str = "",
) -> DataFrame:
    """Stores a dataset with its lineage, settings and price books; returns it read back.

    With ``path`` an already stored table is recorded as it is, without copying.
    """
    stored = (path, spark.read.parquet(path).schema) if path else _write(disks, "datasets", dataset_id)
    tables = {"disks": stored} | {f"prices_{name}": _write(book, "price_books", name) for name, book in (books or {}).items()}
    result = lineage.select(
        F.lit(dataset_id).alias("id"),
        F.lit(json.dumps(dict(params), sort_keys=True)).alias("parameters"),
        F.to_json(F.struct(*lineage.columns)).alias("lineage"),
    )
    save_results(spark, estate, "dataset", result, tables)
    return load_dataset(spark, dataset_id, estate)


def load_dataset(spark: SparkSession, dataset_id: str, estate: str = "", version: str | None = None) -> DataFrame:
    """Reads a stored dataset back, its current version or the one named."""
    return load_table(spark, estate, "dataset", dataset_id, "disks", version)


def load_dataset_at(spark: SparkSession, path: str) -> DataFrame:
    """Reads a dataset stored at a path (Parquet or CSV export) and upgrades names."""
    if path.lower().endswith(".csv"):
        return upgrade_names(spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path))
    return upgrade_names(spark.read.parquet(path))


def save_parsed_dataset(estate, dataset_id: str = "inventory") -> DataFrame:
    """Runs the parse of an estate and stores it as dataset ``dataset_id``."""
    from stratocost.operators.pricing import DEFAULT_SNAPSHOT_RATE, PARSE_EFFICIENCY
    from stratocost.sources.prices import latest_fetch

    params = {"efficiency": PARSE_EFFICIENCY, "snapshot_rate": DEFAULT_SNAPSHOT_RATE, "source": estate.exports or estate.root}
    books = {"disk": estate.books.book, "resolved": estate.books.resolved}
    if estate.books.infra is not None:
        books["infra"] = estate.books.infra
    lineage = latest_fetch(estate.tables.price_pages)
    return save_dataset(estate.spark, None, dataset_id, lineage, params, books, estate.parsed_path, estate.root)


def save_price_books(spark: SparkSession, books_id: str, books: Mapping[str, DataFrame], fetch: DataFrame, estate: str = "") -> None:
    """Stores price books as tables with the fetch time of the pages used."""
    result = fetch.select(F.lit(books_id).alias("id"), F.to_json(F.struct(*fetch.columns)).alias("lineage"))
    save_results(spark, estate, "prices", result, {name: _write(book, "price_books", name) for name, book in books.items()})


# ---------------------------------------------------------------- runs and plans


def save_runs(
    spark: SparkSession,
    model: str,
    tables: Mapping[str, DataFrame],
    scenarios: DataFrame,
    estate: str,
    dataset_id: str = "inventory",
    kind: str = "run",
) -> dict[str, DataFrame]:
    """Stores the tables of several runs at once; returns them read back.

    Every table and ``scenarios`` (one row per run, with its parameters) carry
    a ``run_id`` column; each table is written in one job.
    """
    written = {name: _write(df, "runs", model, name) for name, df in tables.items()}
    result = scenarios.select(
        F.col("run_id").alias("id"),
        F.lit(model).alias("model"),
        F.lit(dataset_id).alias("lineage"),
        F.to_json(F.struct(*[c for c in scenarios.columns if c != "run_id"])).alias("parameters"),
        *[c for c in ("scenario_id", "name") if c in scenarios.columns],
    )
    save_results(spark, estate, kind, result, written)
    return {name: spark.read.schema(schema).parquet(path) for name, (path, schema) in written.items()}


def read_plan(spark: SparkSession, plan_id: str, estate: str, version: str | None = None) -> DataFrame:
    """Reads a plan back; missing start is 1, done at least start, precedence middle."""
    df = load_table(spark, estate, "plan", plan_id, "plan", version)
    start = F.coalesce(F.col("start_month"), F.lit(1)).cast("int")
    return df.withColumns(
        {
            "start_month": start,
            "done_month": F.greatest(F.coalesce(F.col("done_month"), start), start).cast("int"),
            "precedence": F.coalesce(F.col("precedence"), F.lit("middle")),
        }
    )


def list_runs(spark: SparkSession, estate: str | None = None) -> DataFrame:
    """Stored datasets, price books, runs and plans in their current version, newest first; of all estates or one."""
    every = records(spark)
    if estate is not None:
        every = every.where(F.col("estate") == estate)
    same = Window.partitionBy("estate", "kind", "id")
    current = every.withColumn("_newest", F.max("version").over(same)).where(F.col("version") == F.col("_newest"))
    columns = ["estate", "kind", "id", "version", "created_at", "scenario_id", "name", "model", "parameters", "lineage"]
    return current.select(*columns).orderBy(F.desc("created_at"), "kind", "id", "estate")
