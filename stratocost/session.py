"""Session-level helpers: the shared work folder, stored tables and size-checked broadcasts.

Joins with configuration tables (catalogs, maps, rules, templates) carry no
broadcast hint: Spark's planner broadcasts them when their estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise,
and adaptive execution re-checks sizes at run time.  Explicit hints are
kept for tables whose size is bounded by construction (tier sheet, offset
tables, scenario tables) or checked here (``small``, ``local_copy``).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# Tables up to this many rows may be ordered by a single task.
SINGLE_TASK_MAX_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Stored datasets, runs and checkpoints live below it.  A local session
    without the setting gets a fresh temporary folder; a cluster session
    without it is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="stratocost-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(d, "checkpoints"))
    return d


def work_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), "stratocost", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the work folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet.  Disk ids and names repeat in part, so zstd takes a third less room than the default."""
    df.write.option("compression", "zstd").parquet(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared work folder and reads it back.

    Used where a plan is read more than once and must give the same rows
    every time (range partitioning samples its input), and where several
    later plans start from the same intermediate table.  One write, and the
    copy survives the loss of any executor; later scans read only the
    columns they need.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def stored_path(spark: SparkSession, key: str) -> str | None:
    """The folder of the complete table stored under ``key``, or None."""
    from pyspark.errors import AnalysisException

    try:
        records = spark.read.schema("folder string").json(work_path(spark, "stored", key, "complete")).collect()
    except AnalysisException:  # nothing stored yet
        return None
    # Two jobs that built the table at the same time left a record each.
    return min((r["folder"] for r in records), default=None)


def stored(spark: SparkSession, key: str, build) -> DataFrame:
    """The table stored under ``key`` in the work folder, built and written on first use.

    ``key`` must identify the inputs and settings of ``build`` (see
    ``input_fingerprint``), so a stored table is reused only for the same
    inputs.  Each write takes a new folder, which is recorded once it is
    complete; what an interrupted write left behind is never read.
    """
    path = stored_path(spark, key)
    if path is None:
        target = fresh_path(spark, "stored", key, "tables")
        write_table(build(), target)
        record = spark.createDataFrame([(target,)], "folder string").coalesce(1)
        record.write.mode("append").json(work_path(spark, "stored", key, "complete"))
        path = stored_path(spark, key)
    return spark.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Digest of the files below ``paths`` (name, size, modification time) and settings."""
    import hashlib

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
        .collect()
    )
    h = hashlib.sha1()
    for r in sorted(listing, key=lambda r: r["path"]):
        h.update(f"{r['path']}|{r['length']}|{r['modificationTime']}\n".encode())
    for s in settings:
        h.update(repr(s).encode())
    return h.hexdigest()[:24]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than the cluster has cores.

    A large input already arrives in many splits and is left alone; a
    single unsplittable file would otherwise be cleaned and priced by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def local_copy(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A small configuration-derived table as an in-plan local relation.

    For tables derived from price pages and catalogs (bounded by the number
    of price items, checked here), so that every later plan scans the rows
    directly instead of re-deriving them.  Larger tables are written to the
    work folder instead.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return cut_lineage(df)
    return df.sparkSession.createDataFrame(rows, df.schema)


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension table whose size has been checked.

    The row count of a dimension read from a small input table is cheap.  A
    table above the bound is returned unhinted, so the join falls back to a
    shuffle join that adaptive execution may still turn into a broadcast.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
