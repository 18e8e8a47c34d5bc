"""Benchmark passages in training text, found with suffix arrays.

Each block of training text is a shard with its own suffix array.  Every
suffix of every benchmark item is searched in it by bisection, which gives the
places that repeat it word for word; neighbouring places join into the longest
verbatim matches.  Words that no benchmark item holds end every match, so only
stretches of known words enter the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.tables import read_table
from stratocost.llm.words import WORD, blocks, split_words, utf8

WINDOW = 10  # words of a benchmark item that must occur in a row
ITEM_CHARS = 1 << 26  # benchmark text that every task gets at once; more text takes several passes


class Suffixes(NamedTuple):
    """Windows of benchmark items: the codes of their words, their lengths, items and places there."""

    words: np.ndarray
    codes: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray
    names: list


def item_suffixes(names: list, texts: pa.Array, window: int) -> Suffixes:
    words = split_words(*utf8(texts), WORD)
    known, code = np.unique(words.hashes, return_inverse=True)
    size = np.diff(words.first)
    place = np.arange(len(code)) - words.first[words.doc]
    length = np.minimum(window, size[words.doc])
    starts = np.flatnonzero(place + length <= size[words.doc])
    return Suffixes(known, keys(code.astype(np.int64) + 1, starts, length[starts], window), length[starts], words.doc[starts], place[starts], names)


def keys(code: np.ndarray, starts: np.ndarray, length: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """``window`` word codes from each start as one byte string, which sorts like the words."""
    steps = np.arange(window)
    at = np.minimum(starts[:, None] + steps, max(len(code) - 1, 0))
    return np.ascontiguousarray(np.where(steps < length[:, None], code[at], fill).astype(">u4")).view(f"S{4 * window}").ravel()


def matches(items: Suffixes, data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Longest matches in a shard: text, first word there, words, item; and the words of each text."""
    words = split_words(data, offsets, WORD)
    size = np.diff(words.first)
    none = np.empty(0, np.int64)
    if not len(items.length) or not len(words.hashes):
        return none, none, none, none, size
    at = np.minimum(np.searchsorted(items.words, words.hashes), len(items.words) - 1)
    code = np.where(items.words[at] == words.hashes, at + 1, 0)
    # How many known words follow from each place within its text.
    stop = np.flatnonzero(np.append(code == 0, True))
    run = np.minimum(stop[np.searchsorted(stop, np.arange(len(code)))], words.first[words.doc + 1]) - np.arange(len(code))
    starts = np.flatnonzero(run >= items.length.min())
    suffix = keys(code, starts, np.minimum(run[starts], window), window)
    order = np.argsort(suffix, kind="stable")
    suffix, starts = suffix[order], starts[order]
    upper = items.codes.view(np.uint8).reshape(len(items.length), -1).copy()
    upper[np.arange(4 * window) >= 4 * items.length[:, None]] = 255
    low = np.searchsorted(suffix, items.codes, "left")
    found = np.maximum(np.searchsorted(suffix, upper.view(f"S{4 * window}").ravel(), "right") - low, 0)
    which = np.repeat(np.arange(len(found)), found)
    place = starts[low[which] + np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)]
    # Matches of neighbouring suffixes at neighbouring places are one longer match.
    item, shift = items.item[which], place - items.place[which]
    order = np.lexsort((place, shift, item))
    item, shift, place, length = item[order], shift[order], place[order], items.length[which][order]
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    doc = words.doc[place[first]]
    return doc, place[first] - words.first[doc], place[last] + length[last] - place[first], item[first], size


def passes(items: DataFrame, window: int) -> Iterator[Suffixes]:
    """The benchmark in portions small enough for every task."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // ITEM_CHARS)
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).select(F.col("item_id").cast("string"), "text").toArrow()
        yield item_suffixes(part.column(0).to_pylist(), part.column(1).combine_chunks(), window)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All longest verbatim matches of benchmark items in each row of ``docs``.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns doc_id,
    n_words and matches: an array of item, first word (from 0) and number of
    words.  A match has at least ``window`` words, or is a whole shorter item.
    Null texts have no words, and items without words match nothing.  Repeated
    documents are searched each; an item without an id gives matches with a
    null item.
    """
    kind = "array<struct<item:string,start:long,length:long>>"
    found = docs.select(F.col("doc_id").cast("long"), "text", F.length("text").cast("long").alias("n_words"), F.array().cast(kind).alias("matches"))
    portions = list(passes(items, window)) or [item_suffixes([], pa.array([], pa.string()), window)]
    for i, portion in enumerate(portions):
        last = i == len(portions) - 1
        shared = docs.sparkSession.sparkContext.broadcast(portion)

        def search(batches, shared=shared, last=last):
            for block in blocks(batches):
                part = shared.value
                doc, start, length, item, size = matches(part, *utf8(block.column("text")), window)
                rows = block.column("matches").to_pylist()
                for d, s, n, k in zip(doc.tolist(), start.tolist(), length.tolist(), item.tolist()):
                    rows[d].append({"item": part.names[k], "start": s, "length": n})
                rows = pa.array(rows, block.schema.field("matches").type)
                text = pa.nulls(len(block), pa.string()) if last else block.column("text")
                yield pa.record_batch([block.column("doc_id"), text, pa.array(size.astype(np.int64)), rows], names=["doc_id", "text", "n_words", "matches"])

        found = found.mapInArrow(search, f"doc_id long, text string, n_words long, matches {kind}")
    return found.drop("text")


def covered_words() -> Column:
    """Number of words that lie in any of the ``matches``."""
    return F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("stop")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, m: F.struct((a.n + F.greatest(F.lit(0), m.stop - F.greatest(a.reach, m.start))).alias("n"), F.greatest(a.reach, m.stop).alias("reach")),
        lambda a: a.n,
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage, with all their columns."""
    for portion in passes(items, window):
        shared = docs.sparkSession.sparkContext.broadcast(portion)

        def clean(batches, shared=shared):
            for block in blocks(batches):
                doc = matches(shared.value, *utf8(block.column("text")), window)[0]
                good = np.ones(len(block), bool)
                good[doc] = False
                yield block.filter(pa.array(good))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each document repeats of the benchmark: words, items and whether it is contaminated."""
    found = find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select("doc_id", "n_words", covered_words().alias("n_hit"), names.alias("items"), "matches").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
