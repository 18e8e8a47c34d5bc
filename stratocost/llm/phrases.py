"""Phrase collocations: word runs that occur together more often than their parts suggest.

Counting goes by direct addresses.  A task ranks the words of a stretch of text by
frequency, so that frequent pairs crowd into few square tiles of the table of
all pairs.  Crowded tiles are counted as dense arrays, the others as sorted
coordinates.  For longer phrases the pairs are ranked anew, and each with its
next word is again a pair.  Spark adds up what the tasks found.

A phrase can't be more frequent than its parts.  So before phrases of one length
are counted, every task receives a table of bits that marks the frequent
phrases one word shorter.  Its size is fixed; where marks coincide, some rare
phrases are counted in vain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocost.llm.tables import int64, keep, look_up, read_table
from stratocost.llm.words import LOWER, blocks, mix, split_words, utf8

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
BEST = 2000  # phrases listed for a language
SHARE = 50  # per cent of a phrase's occurrences inside a longer one that make it a mere part
SCALE = 1_000_000  # score of words that only occur together
SIDE = 256  # words along the side of a tile
CROWDED = SIDE * SIDE // 8  # pairs that make a tile dense
STRETCH = 1 << 21  # phrases counted at once
MARKS = 1 << 26  # bits that mark frequent phrases
GROUPS = 1024  # groups in which the best phrases of a language are found first
SPACES, STOPS = b"\t ", b".,;:!?\n\x0b\x0c\r"
# What counts for each byte of a word; the capital A never occurs otherwise and stands for byte 0.
PHRASE = bytes(0 if b in SPACES + STOPS else LOWER[b] or 65 for b in range(256))
STOP = np.isin(np.arange(256), list(STOPS))


def word_keys(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Key of every word of ``block`` (lang, text), the piece it is in, and its byte range; and each text's language.

    The key stands for the word and the language of its text.
    """
    data, offsets = utf8(block.column("text"))
    words = split_words(data, offsets, PHRASE)
    languages = block.column("lang").to_pylist()
    seed = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(languages)}
    keys = mix(words.hashes + np.array([seed[lang] for lang in languages], np.uint64)[words.doc]).view(np.int64)
    piece = np.append(0, np.cumsum(STOP[data]))[words.start] + words.doc
    return keys, piece, words.start, words.end, languages


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of each language: w1 (its key), lang, text and n."""

    def count(batches):
        for block in blocks(batches):
            keys, _, start, end, languages = word_keys(block)
            data, offsets = utf8(block.column("text"))
            lower = np.frombuffer(LOWER, np.uint8)[data].tobytes()
            distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
            doc = np.searchsorted(offsets, start[first], "right") - 1
            texts = [lower[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.record_batch([pa.array(distinct), pa.array([languages[i] for i in doc.tolist()], pa.string()), pa.array(texts, pa.string()), pa.array(n)], names=["w1", "lang", "text", "n"])

    return docs.mapInArrow(count, "w1 long, lang string, text string, n long").groupBy("w1", "lang", "text").agg(F.sum("n").alias("n"))


def by_frequency(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, most frequent first, and the rank of each key given."""
    distinct, place, n = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[place]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks with their numbers, from dense tiles and from sorted coordinates."""
    across = int(right.max()) // SIDE + 1 if len(right) else 1
    tile = left // SIDE * across + right // SIDE
    tiles, place, size = np.unique(tile, return_inverse=True, return_counts=True)
    dense = size >= CROWDED
    found = []
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(size)
    for t in np.flatnonzero(dense):
        own = order[ends[t] - size[t] : ends[t]]
        n = np.bincount(left[own] % SIDE * SIDE + right[own] % SIDE, minlength=SIDE * SIDE)
        cell = np.flatnonzero(n)
        found.append((tiles[t] // across * SIDE + cell // SIDE, tiles[t] % across * SIDE + cell % SIDE, n[cell]))
    sparse = ~dense[place]
    width = across * SIDE
    cell, n = np.unique(left[sparse] * width + right[sparse], return_counts=True)
    found.append((cell // width, cell % width, n))
    return tuple(map(np.concatenate, zip(*found)))


def count_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``words`` (one row for each place in the phrase) and how often each occurs."""
    keys, ranks = by_frequency(words.ravel())
    ranks = ranks.reshape(words.shape)
    left, spelled = ranks[0], np.arange(len(keys))[None]
    for right in ranks[1:-1]:  # pairs so far become the ranks that the next word is paired with
        pairs, left = by_frequency(left * len(keys) + right)
        spelled = np.vstack([spelled[:, pairs // len(keys)], pairs % len(keys)])
    left, right, n = count_pairs(left, ranks[-1])
    return keys[np.vstack([spelled[:, left], right])], n


def slot(words: list, bits: int) -> object:
    """Which of ``bits`` marks a phrase, from the keys of its words; for numpy arrays and columns alike."""
    first, *others = words
    for place, word in enumerate(others):
        shifted = F.shiftright(word, 11 + place) if isinstance(word, Column) else word >> 11 + place
        first = first.bitwiseXOR(shifted) if isinstance(first, Column) else first ^ shifted
    return first.bitwiseAND(F.lit(bits - 1)) if isinstance(first, Column) else first & bits - 1


def marks(phrases: DataFrame, length: int) -> np.ndarray:
    """The bits of all ``phrases``: at most ``MARKS`` / 64 numbers, however many phrases there are."""
    bit = phrases.select(slot([F.col(f"w{i + 1}") for i in range(length)], MARKS).alias("bit"))
    sums = bit.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, np.int64)
    table[sums["at"].to_numpy()] = sums["bits"].to_numpy()
    return table.view(np.uint8)


def count_phrases(docs: DataFrame, length: int, shorter: DataFrame, least: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times: w1, w2 and so on, and n.

    ``shorter`` holds all such phrases with one word less.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks(shorter, length - 1))
    names = [f"w{i + 1}" for i in range(length)]

    def count(batches) -> Iterator[pa.RecordBatch]:
        marked, parts, pending = shared.value, [], 0

        def rows():
            words, n = count_runs(np.concatenate(parts, axis=1))
            return pa.record_batch([*map(int64, words), pa.array(n)], names=[*names, "n"])

        for block in blocks(batches):
            keys, piece, *_ = word_keys(block)
            runs = len(keys) - length + 1
            if runs < 1:
                continue
            bit = slot([keys[i : i + runs + 1] for i in range(length - 1)], 8 * len(marked))
            frequent = marked[bit >> 3] >> (bit & 7) & 1 == 1
            at = np.flatnonzero((piece[:runs] == piece[length - 1 :]) & frequent[:-1] & frequent[1:])
            parts.append(np.stack([keys[at + i] for i in range(length)]))
            pending += len(at)
            if pending > STRETCH:
                yield rows()
                parts, pending = [], 0
        if pending:
            yield rows()

    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    return docs.mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exact for counts below 10**14."""
    a, left, right = (c.cast("decimal(14,0)") for c in (a, left, right))
    top, bottom = F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right
    # Remainders are exact, and so is the quotient once they are gone.
    return ((top - top % bottom) / bottom).cast("decimal(20,0)").cast("long")


def with_scores(phrases: DataFrame, length: int, parts: dict[int, DataFrame], total: int) -> DataFrame:
    """Adds lang, text, and l, r and score of the cut with the lowest score to ``phrases`` (w1 and so on, n)."""
    names = [f"w{i + 1}" for i in range(length)]

    def part(own: list[str], count: str, text: str) -> DataFrame:
        """Counts of the part in the columns ``own``, beside n, which bounds how many phrases share it."""
        columns = [F.col(f"w{i + 1}").alias(name) for i, name in enumerate(own)]
        return parts[len(own)].select(*columns, "n", F.col("n").alias(count), F.col("lang").alias("_lang"), F.col("text").alias(text))

    rows = phrases.withColumnRenamed("n", "a")
    for cut in range(1, length):
        rows = look_up(rows, part(names[:cut], "_l", "_first"), names[:cut], total).drop("n")
        rows = look_up(rows.withColumnRenamed("_lang", "_language"), part(names[cut:], "_r", "_rest"), names[cut:], total).drop("n", "_lang")
        rows = rows.withColumn("_score", score(F.col("a"), F.col("_l"), F.col("_r")))
        if cut == 1:
            found = [F.col("_language").alias("lang"), F.concat_ws(" ", "_first", "_rest").alias("text"), F.col("_l").alias("l"), F.col("_r").alias("r"), F.col("_score").alias("score")]
        else:
            lower = F.col("_score") < F.col("score")
            found = ["lang", "text", *(F.when(lower, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("l", "r", "score"))]
        rows = keep(rows.select(*names, "a", *found), "phrase-scores")
    return rows


def mine_phrases(docs: DataFrame, least: int = LEAST, best: int = BEST, share: int = SHARE, longest: int = LONGEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n
    (words of the language) and score.  Phrases don't cross punctuation or line ends.
    One that mostly occurs inside a longer phrase is left out.  All texts count
    whole and all rows count, repeated ones too; a null text is empty, a null
    language is ``und``.  Ties are broken by phrase, so the result is always the
    same.  Other columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = keep(count_words(docs), "phrase-words")
    languages = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    parts = {1: words.where(F.col("n") >= least)}
    for length in range(2, longest + 1):
        counted = keep(count_phrases(docs, length, parts[length - 1], least), "phrases")
        parts[length] = with_scores(counted, length, parts, total).withColumn("n", F.col("a"))
    candidates = []
    for length in range(2, longest + 1):
        names = [f"w{i + 1}" for i in range(length)]
        own = parts[length]
        inside = [
            parts[longer].select(*(F.col(f"w{first + i + 1}").alias(name) for i, name in enumerate(names)), F.col("a").alias("within"))
            for longer in range(length + 1, longest + 1)
            for first in range(longer - length + 1)
        ]
        if inside:
            every = inside[0]
            for more in inside[1:]:
                every = every.union(more)
            own = own.join(every.groupBy(*names).agg(F.max("within").alias("within")), names, "left")
            own = own.where(F.coalesce(100 * F.col("within") < share * F.col("a"), F.lit(True)))
        candidates.append(own.select("lang", F.col("text").alias("phrase"), "a", "l", "r", "score"))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.union(more)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of a language are among the best of each of its groups.
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents of a folder."""
    return mine_phrases(read_table(spark, folder, "documents"))
