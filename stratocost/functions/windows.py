"""Ranks and running sums that do not funnel a table through one task.

``row_number()`` or a running ``sum`` over a window without a partition key,
or over a partition key with one very large value, runs in a single task.
These helpers range-partition the rows on the full ordering instead, compute
the window inside each range partition, and add the totals of all earlier
partitions as a small offset table.  Only that offset table, with at most one
row per (range partition, key) pair, is combined across partitions.  A table
whose row count is checked to be small takes one ordinary window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratocost.session import SINGLE_TASK_MAX_ROWS, cut_lineage


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_sums(
    df: DataFrame,
    values: dict[str, str | Column],
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
    num_partitions: int | None = None,
    single_task_rows: int = SINGLE_TASK_MAX_ROWS,
) -> DataFrame:
    """Adds one column per entry of ``values``: the sum of that value over rows
    ordered before (and, when inclusive, at) each row within its
    ``partition_by`` key.  ``order_by`` must make the order unique within a key.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = list(partition_by)
    order = _cols(order_by)
    names = list(values)
    tmp = {f"_v{i}": (F.col(v) if isinstance(v, str) else v).cast("double") for i, v in enumerate(values.values())}
    if single_task_rows > 0 and df.count() <= single_task_rows:
        # Checked to be small: one ordinary window, no range partitioning.
        frame = Window.partitionBy(*parts).orderBy(*order)
        if inclusive:
            frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        else:
            frame = frame.rowsBetween(Window.unboundedPreceding, -1)
        out = df.withColumns(tmp).withColumns(
            {name: F.coalesce(F.sum(f"_v{i}").over(frame), F.lit(0.0)) for i, name in enumerate(names)}
        )
        return out.drop(*tmp)
    ranged = (
        df.withColumns(tmp)
        .repartitionByRange(n, *_cols(parts), *order)
        .withColumn("_b", F.spark_partition_id())
    )
    # The range bounds come from a sample; fix the assignment before using it twice.
    ranged = cut_lineage(ranged)
    frame = Window.partitionBy("_b", *parts).orderBy(*order)
    if inclusive:
        frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = frame.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {f"_l{i}": F.coalesce(F.sum(f"_v{i}").over(frame), F.lit(0.0)) for i in range(len(names))}
    )
    totals = ranged.groupBy("_b", *parts).agg(*[F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(names))])
    before = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *[F.col(c).alias(f"_o_{c}") for c in parts],
        *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0.0)).alias(f"_o{i}") for i in range(len(names))],
    )
    if not parts:
        offsets = F.broadcast(offsets)
    cond = F.col("_b") == F.col("_ob")
    for c in parts:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = local.join(offsets.withColumnRenamed("_b", "_ob"), cond, "left")
    out = joined.withColumns(
        {name: F.col(f"_l{i}") + F.coalesce(F.col(f"_o{i}"), F.lit(0.0)) for i, name in enumerate(names)}
    )
    drop = ["_b", "_ob", *[f"_o_{c}" for c in parts]]
    for i in range(len(names)):
        drop += [f"_v{i}", f"_l{i}", f"_o{i}"]
    return out.drop(*drop)


def running_sum(
    df: DataFrame,
    value: str | Column,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    out: str = "running_sum",
    inclusive: bool = True,
    num_partitions: int | None = None,
    single_task_rows: int = SINGLE_TASK_MAX_ROWS,
) -> DataFrame:
    """Adds ``out``: the running sum of one value (see ``running_sums``)."""
    return running_sums(df, {out: value}, order_by, partition_by, inclusive, num_partitions, single_task_rows)


def row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    out: str = "rn",
    num_partitions: int | None = None,
    single_task_rows: int = SINGLE_TASK_MAX_ROWS,
) -> DataFrame:
    """Adds ``out`` = 1, 2, 3, ... in ``order_by`` order within each key."""
    res = running_sum(df, F.lit(1), order_by, partition_by, out="_rn", num_partitions=num_partitions,
                      single_task_rows=single_task_rows)
    return res.withColumn(out, F.col("_rn").cast("long")).drop("_rn")
