"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word (the
anchor).  Boilerplate and word lists hold few common words, so signatures
stand for running text.  A fingerprint is the set of a text's signatures, and
two texts are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.order import in_order
from stratocost.llm.tables import read_table
from stratocost.llm.words import BLOCK_BYTES, WORD, mix, split_words, utf8

CHAIN = 3  # content words in a signature
# Common English, German, French and Spanish words.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were with "
    "auch auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les pas par pour que qui sur un une "
    "como con de del el las lo los más no para se su una y"
).split()


def signatures(texts: pa.Array, chain: int = CHAIN) -> np.ndarray:
    """Distinct signatures of all texts in order, each as text number << 32 | hash.

    The start of a text is an anchor too, so a text with a word has a
    signature.  Where a text holds no common word, all its words are anchors.
    """
    words = split_words(*utf8(texts), WORD)
    common = np.sort(split_words(*utf8(pa.array(ANCHORS)), WORD).hashes)
    h, doc = words.hashes, words.doc
    if not len(h):
        return np.empty(0, np.uint64)
    anchor = common[np.minimum(np.searchsorted(common, h), len(common) - 1)] == h
    anchored = np.bincount(doc, anchor, len(texts))[doc] > 0
    content = np.flatnonzero(~anchor)
    following = np.searchsorted(content, np.arange(len(h)), "right")  # first content word after each word
    begins = words.first[:-1][np.diff(words.first) > 0]
    at = np.concatenate([np.flatnonzero(anchor | ~anchored), begins])
    next_content = np.concatenate([following[at[: len(at) - len(begins)]], np.searchsorted(content, begins)])
    total = np.concatenate([h[at[: len(at) - len(begins)]], np.zeros(len(begins), np.uint64)])
    padded = np.append(content, np.full(chain, -1))
    for i in range(chain):
        spot = padded[np.minimum(next_content + i, len(content))]
        same = (spot >= 0) & (doc[spot] == doc[at])
        total = mix(total + np.where(same, h[spot], np.uint64(0)) + np.uint64(i + 1))
    return np.unique(doc[at].astype(np.uint64) << np.uint64(32) | total >> np.uint64(32))


def likeness(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Jaccard similarity of the n pairs of sets in ``a`` and ``b``; two empty sets are equal."""
    both = np.sort(np.concatenate([a, b]))
    shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=n)[:n]
    union = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=n)[:n] - shared
    return np.where(union > 0, shared / np.maximum(union, 1), 1.0)


def as_text(sets: np.ndarray, n: int) -> list[str]:
    """Each set as one string: its 32-bit signatures in order, in base 64."""
    ends = np.searchsorted(sets, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
    packed = sets.astype("<u4").tobytes()
    return [base64.b64encode(packed[4 * a : 4 * b]).decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def chains_of_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Consecutive rows of one range in lists of bounded text; each begins with the last row of the list before."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("range", "side", "doc_id", "text"))):
            if rows and (row[0] != rows[-1][0] or size > BLOCK_BYTES):
                yield rows
                rows = rows[-1:] if row[0] == rows[-1][0] else []
                size = sum(len(r[3]) for r in rows)
            rows.append(row)
            size += len(row[3])
    if rows:
        yield rows


def fingerprint_edits(docs: DataFrame, chain: int = CHAIN) -> DataFrame:
    """Fingerprints of all rows of ``docs`` (doc_id, text), of edited texts, and how alike they are.

    In an edited text the last third (rounded down) is replaced by the
    beginning of the next document's text, in descending order of doc_id; the
    last one is followed by the first.  A null text is empty, null ids come
    last, and rows with equal ids are ordered by a hash of their text.
    """
    own = docs.select(
        F.coalesce(-F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order"),
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def compare(batches):
        for rows in chains_of_rows(batches):
            n = len(rows) - 1
            texts = [r[3] for r in rows]
            edited = [t[: len(t) - len(t) // 3] + following[: len(t) // 3] for t, following in zip(texts, texts[1:])]
            sets, edits = signatures(pa.array(texts, pa.string()), chain), signatures(pa.array(edited, pa.string()), chain)
            one = np.uint64(1 << 32)
            names, edited_names = as_text(sets, n + 1), as_text(edits, n)
            near_edited = likeness(sets[sets >> np.uint64(32) < n], edits, n)
            near_next = likeness(sets[sets >> np.uint64(32) < n], sets[sets >= one] - one, n)
            out = [
                (rows[i][2], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), names[i], edited_names[i], float(near_edited[i]), float(near_next[i]))
                for i in range(n)
                if rows[i][1] == 0
            ]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=columns)

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    dealt = in_order(own.withColumn("tie", F.xxhash64("text")), "order", ["tie"])
    return dealt.select("range", "side", "doc_id", "text").mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and its edited text."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
