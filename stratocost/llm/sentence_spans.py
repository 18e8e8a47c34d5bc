"""Substring deduplication by sliding sentence spans.

Runs of consecutive sentences, each just long enough, are hashed and the hashes
meet in a global join.  All occurrences of a run but the first, by document id and
place, are repeats, and the sentences in them are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocost.llm.tables import int64, keep, read_table
from stratocost.llm.words import BACK, STEP, WORD, Words, blocks, mix, powers, split_words, utf8

WORDS_LEAST = 20  # in a span, be it one sentence or several
TASK_SPANS = 1 << 21  # spans that a task compares among themselves before it passes them on
ENDS = np.isin(np.arange(256), [10, 13, 33, 46, 63])  # line breaks and . ! ?


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of all texts, and the number of the first word of each sentence, with the end of the last."""
    words = split_words(data, offsets, WORD)
    past = np.append(0, np.cumsum(ENDS[data]))[words.start]
    new = np.ones(len(past), bool)
    new[1:] = (past[1:] != past[:-1]) | (words.doc[1:] != words.doc[:-1])
    return words, np.append(np.flatnonzero(new), len(past))


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first sentence there, sentence after the last, and hash of every span.

    From each sentence goes the shortest span forwards, and to each the
    shortest from behind.  So spans cover all of any passage of whole sentences
    that is long enough, its last short sentence too.
    """
    words, begin = sentences(data, offsets)
    n = len(begin) - 1
    stop = np.searchsorted(begin, begin[:-1] + WORDS_LEAST)
    start = np.searchsorted(begin, begin[1:] - WORDS_LEAST, "right") - 1
    start, stop = np.append(np.arange(n), start), np.append(stop, np.arange(1, n + 1))
    inside = (start >= 0) & (stop <= n)
    start, stop = np.divmod(np.unique(start[inside] * (n + 1) + stop[inside]), n + 1)
    doc = words.doc[begin[start]]
    inside = doc == words.doc[begin[stop] - 1]
    start, stop, doc = start[inside], stop[inside], doc[inside]
    total = np.append(np.uint64(0), np.cumsum(words.hashes * powers(STEP, len(words.hashes))))
    a, b = begin[start], begin[stop]
    first = np.searchsorted(begin, words.first[:-1])[doc]
    return doc, start - first, stop - first, mix((total[b] - total[a]) * powers(BACK, len(words.hashes) + 1)[a])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Sentences of ``docs`` (doc_id, content, text) that lie in a repeated span: doc_id, content, cuts.

    ``cuts`` holds first sentence and sentence after the last of each span.
    """

    def list_spans(batches):
        parts, pending = [], 0

        def rows():
            """Spans in order; those that repeat an earlier one of the task are marked."""
            doc, content, start, stop, key = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, content, doc, key))
            doc, content, start, stop, key = (x[order] for x in (doc, content, start, stop, key))
            again = np.zeros(len(key), bool)
            again[1:] = key[1:] == key[:-1]
            # The same place in a repeated row is no repeat.
            head = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))
            again &= (doc != doc[head]) | (content != content[head]) | (start != start[head])
            yield pa.record_batch([pa.array(doc), pa.array(content), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), int64(key), pa.array(again)], names=names)

        for block in blocks(batches):
            doc, start, stop, key = spans(*utf8(block.column("text")))
            ids, content = (block.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "content"))
            parts.append((ids[doc], content[doc], start, stop, key))
            pending += len(key)
            if pending > TASK_SPANS:
                yield from rows()
                parts, pending = [], 0
        if pending:
            yield from rows()

    names = ["doc_id", "content", "start", "stop", "span", "again"]
    listed = keep(docs.mapInArrow(list_spans, "doc_id long, content long, start int, stop int, span long, again boolean"), "spans")
    # A span reaches the join once a task at most, however often it occurs.
    place = F.struct("doc_id", "content", "start")
    everywhere = Window.partitionBy("span")
    met = listed.where(~F.col("again")).withColumn("first", F.min(place).over(everywhere)).where(F.col("first") != place)
    repeats = listed.where("again").drop("again", "span").unionByName(met.select("doc_id", "content", "start", "stop"))
    return repeats.groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))


def cut_sentences(data: np.ndarray, offsets: np.ndarray, cuts: list) -> list[str | None]:
    """Each text without the sentences in its cuts; None for a text without cuts."""
    words, begin = sentences(data, offsets)
    at = np.append(words.start, len(data))[begin]  # where each sentence begins
    first = np.searchsorted(begin, words.first)
    out: list[str | None] = [None] * len(cuts)
    for i, own in enumerate(cuts):
        if not own:
            continue
        size = first[i + 1] - first[i]
        gone = np.zeros(size + 1, int)
        np.add.at(gone, [c["start"] for c in own], 1)
        np.add.at(gone, [c["stop"] for c in own], -1)
        gone = np.cumsum(gone)[:-1] > 0
        edges = np.append(at[first[i] : first[i] + size], offsets[i + 1])
        edges[0] = offsets[i]
        out[i] = b"".join(data[a:b].tobytes() for a, b, g in zip(edges[:-1], edges[1:], gone) if not g).decode().rstrip()
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with all rows and columns; repeated sentence spans are cut from text.

    Spans are compared by their words in lower case.  Where the table has
    n_chars, it becomes the length of the new text.  Texts that are null or
    shorter than a span stay as they are.  Rows that agree in id and text
    count as one, so that neither loses what both hold; null ids come first.
    """
    content = F.coalesce(F.xxhash64("text"), F.lit(0))
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), content.alias("content"), "text")
    cuts = find_repeats(own).select(F.col("doc_id").alias("_cut_id"), F.col("content").alias("_cut_content"), F.col("cuts").alias("_cuts"))
    joined = docs.join(cuts, (F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))) == F.col("_cut_id")) & (content == F.col("_cut_content")), "left")

    names = docs.columns

    def cut(batches):
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            new = cut_sentences(data, offsets, block.column("_cuts").to_pylist())
            changed = pa.array([x is not None for x in new])
            columns = {name: block.column(name) for name in names}
            columns["text"] = pa.array([x if x is not None else y for x, y in zip(new, columns["text"].to_pylist())], columns["text"].type)
            if "n_chars" in columns:
                sizes = pa.array([len(x or "") for x in new], columns["n_chars"].type)
                columns["n_chars"] = pc.if_else(changed, sizes, columns["n_chars"])
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return joined.select(*names, "_cuts").mapInArrow(cut, docs.schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or sentence already has."""
    return remove_repeats(read_table(spark, folder, "documents"))
