"""Packing: documents as token sequences of one length with little padding.

Texts are tokenized once, and documents longer than a sequence are cut.  Only
the histogram of piece lengths reaches the planner.  It places the lengths
longest first, each into the packs that are shortest so far, and handles all
packs with equal contents together.  Pieces then find their places by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocost.llm.tables import keep, read_table
from stratocost.llm.words import blocks

SEQUENCE = 4096
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
CACHED_WORDS = 1_000_000  # words whose ids a task remembers
WORD_END = "</w>"  # how the vocabulary marks tokens that end a word
SIGNS = ".,;:!?#$%&*()"
AFTER_LATIN = "\u0250"  # letters before it have one lower case wherever they stand
_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Tokens never span white space, so the ids of each word are remembered.
    Texts in which that could fail are encoded whole: those with special
    tokens, or with separators that count as white space in Python alone.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.cache = Tokenizer.from_file(path), {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = ["<|" in t or any(c in t for c in "\x1c\x1d\x1e\x1f") for t in texts]
        split = [[] if special else t.split() for t, special in zip(texts, whole)]
        words = set().union(*split)
        if len(self.cache) > CACHED_WORDS:
            self.cache = {"": b""}
        self.learn({w for w in words if w not in self.cache})
        return [self.one(t) if special else b"".join(map(self.cache.__getitem__, s)) for t, s, special in zip(texts, split, whole)]

    def one(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Adds words to the cache.  Signs after letters are a token run of their own, and case doesn't count."""
        words, stems, signs = list(words), [], []
        for word in words:
            stem = word.rstrip(SIGNS)
            lower = stem.lower()
            if lower.isalpha():
                stems.append(lower if max(stem) < AFTER_LATIN else stem)
                signs.append(word[len(stem) :])
            else:
                stems.append(word)
                signs.append("")
        new = [p for p in {*stems, *signs} if p not in self.cache]
        # Words of letters alone are encoded as one text, and its ids divided at the ends of words.
        plain = [p for p in new if p.lower().isalpha()]
        ids = self.one(" ".join(plain))
        ends = (4 * np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 4).tolist()
        if len(ends) == len(plain):
            self.cache.update(zip(plain, (ids[a:b] for a, b in zip([0, *ends], ends))))
            new = [p for p in new if p not in self.cache]
        for part, code in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.cache[part] = np.array(code.ids, "<u4").tobytes()
        for word, stem, sign in zip(words, stems, signs):
            self.cache[word] = self.cache[stem] + self.cache[sign]


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Cuts each document's ids into pieces of at most ``length``.

    ``vocabulary`` is the path of a tokenizer file on every machine.  Each
    document ends with ``end_id``; a null text has only that.  ``part`` and
    ``place`` number the pieces of one length within a task.
    """

    def cut(batches):
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, Encoder(vocabulary))
        part, seen, end = TaskContext.get().partitionId(), [0] * (length + 1), np.array([end_id], "<u4").tobytes()
        for block in blocks(batches):
            rows = []
            texts = encoder.encode([t or "" for t in block.column("text").to_pylist()])
            for doc, ids in zip(block.column("doc_id").to_pylist(), texts):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    n = len(piece) // 4
                    rows.append((doc, start, n, zlib.crc32(piece), total, part, seen[n]))
                    seen[n] += 1
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, place long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, first pack, packs, offset).

    A place holds one piece in each of ``packs`` consecutive packs.
    """
    places: list[tuple[int, int, int, int, int]] = []
    open_packs: list[tuple[int, int, int]] = []  # tokens so far, first pack, packs
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                filled, first, packs = heapq.heappop(open_packs)
            else:
                filled, first, packs = 0, opened, -(-left // (capacity // length))
                opened += packs
            if packs > left:
                heapq.heappush(open_packs, (filled, first + left, packs - left))
                packs = left
            # Level these packs with the next shortest before turning to others.
            level = open_packs[0][0] if open_packs else capacity
            copies = max(1, min(left // packs, (min(level, capacity) - filled) // length))
            for _ in range(copies):
                places.append((length, rank, first, packs, filled))
                rank, left, filled = rank + packs, left - packs, filled + length
            heapq.heappush(open_packs, (filled, first, packs))
    return places


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Packs all rows of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  Sequences have no gaps, only padding at their
    end.  Repeated rows are packed each; a null id stays null.
    """
    pieces = keep(token_pieces(docs, vocabulary, length, end_id), "token-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan_packs(histogram, length)), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def put(batches):
        table = shared.value
        width = int(table[:, 1].max() + 1) if len(table) else 1
        order = table[:, 0] * width + table[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = table[np.searchsorted(order, size * width + np.minimum(rank, width - 1), "right") - 1]
            yield pa.record_batch([*batch.columns[:5], pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 4])], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    ranked = pieces.join(counts.drop("n"), ["length", "part"]).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(put, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
