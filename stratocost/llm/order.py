"""Neighbours in a global order, without sorting everything in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 100  # sampled keys for each range


def in_order(df: DataFrame, key: str, ties: list[str], keys: DataFrame | None = None) -> DataFrame:
    """Deals ``df`` out in ranges of ``key`` (never null), each range sorted by key and ``ties``.

    Adds ``range`` and ``side``.  A range has its own rows at side 0.  Before
    them, at side -1, come copies of the last rows of the range before, and
    after them, at side 1, copies of the first rows of the next, so that every
    row meets both neighbours.  The order is a circle: the first range follows
    the last.  ``keys`` may give the same keys at less cost than ``df``.
    """
    keys = (df if keys is None else keys).select(key)
    total = keys.count()
    ranges = max(keys.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, SAMPLES * ranges / max(total, 1))
    sample = np.sort(keys.sample(share, 7).toPandas()[key].to_numpy())
    bounds = np.unique(sample[(np.arange(1, ranges) * len(sample)) // ranges]) if len(sample) else sample

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), "right").astype(np.int32))

    ends = keys.withColumn("range", range_of(key)).groupBy("range").agg(F.min(key).alias("first"), F.max(key).alias("last")).toPandas().sort_values("range")
    filled, firsts, lasts = (ends[c].to_numpy() for c in ("range", "first", "last"))

    @F.pandas_udf("array<struct<range:int,side:int>>")
    def places(values: pd.Series) -> pd.Series:
        values = values.to_numpy()
        at = np.searchsorted(filled, np.searchsorted(bounds, values, "right"))
        first, last = values == firsts[at], values == lasts[at]
        out = []
        for i, f, n in zip(at.tolist(), first.tolist(), last.tolist()):
            row = [(filled[i], 0)]
            if f:
                row.append((filled[i - 1], 1))
            if n:
                row.append((filled[(i + 1) % len(filled)], -1))
            out.append([{"range": int(r), "side": s} for r, s in row])
        return pd.Series(out)

    dealt = df.withColumn("at", F.explode(places(key))).select("*", "at.range", "at.side").drop("at")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "side", key, *ties)
