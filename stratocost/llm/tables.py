"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.session import fresh_path

HOT_KEYS = 1 << 15  # most keys of a join that every task receives


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Later plans read the same rows however often they run and whichever
    executor is lost, and nothing before this point is computed again.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int = 5):
    """Remainder of the CRC-32 of ``key`` as text: the same split of documents on every run."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def int64(values: np.ndarray) -> pa.Array:
    """Hashes as Spark longs, bit for bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


class Tally:
    """Sums counts by key within a task, so that one row a key and task is shuffled.

    Memory is bounded: beyond ``limit`` keys the sums so far are handed out
    and counting starts again.
    """

    def __init__(self, limit: int = 1 << 21):
        self.limit, self.parts, self.pending = limit, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append(summed(keys, counts))
        self.pending += len(self.parts[-1][0])
        if self.pending > self.limit:
            self.parts = [summed(*map(np.concatenate, zip(*self.parts)))]
            self.pending = len(self.parts[0][0])
            if self.pending > self.limit // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts:
            yield summed(*map(np.concatenate, zip(*self.parts)))
        self.parts, self.pending = [], 0


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each (or its number)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    ends = np.append(first, len(keys))
    return keys[first], np.diff(ends) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def look_up(rows: DataFrame, counts: DataFrame, key: list[str], total: int) -> DataFrame:
    """Adds the other columns of ``counts`` to the rows whose ``key`` it holds, safe from hot keys.

    Column n of ``counts`` bounds how many rows share a key, and ``total`` is
    at least the sum of n.  Keys with 1 / ``HOT_KEYS`` of the total, so at most
    ``HOT_KEYS`` of them, go to every task.  All others are too rare to
    crowd the task in which a shuffle join brings them together.
    """
    hot = F.col("n") >= total / HOT_KEYS
    often, seldom = F.broadcast(counts.where(hot)), counts.where(~hot)
    rest = rows.join(often.select(*key), key, "left_anti").join(seldom, key)
    return rows.join(often, key).unionByName(rest)
