"""Language-model scores: prediction by partial matching over byte contexts.

Every training text is counted: how often each byte follows each context of
up to ``ORDER`` bytes.  The probability of a byte blends those after all its
contexts, shortest first.  A context weighs more the more often it was seen and
the fewer different bytes follow it.  Every count takes part, however rare.

Contexts of fewer than ``SHORT`` bytes form a trie, which is small whatever the
corpus.  For longer ones, runs of ``ORDER`` + 1 bytes are dealt out by the last
``SHORT`` bytes of their context, which brings together all that shares a longer
one.  A text's score is the sum over its runs: the cost of frequent runs (at most
1 / ``GRAM_SHARE``) goes to every task, all others meet theirs in a join.

The same pass counts words.  They give every text a base score, that of a
smoothed unigram model.  Frequent words (at most 1 / ``WORD_SHARE``) go to
every task; all others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.quality import lookup
from stratocost.llm.tables import Tally, fold, int64, keep, read_table, summed
from stratocost.llm.words import LOWER, SPACED, blocks, split_words, utf8

ORDER = 6  # bytes of context
SHORT = 3  # bytes of the longest runs whose counts every task gets
GRAM_SHARE = 5e-8  # least share of a run whose cost every task gets
RUNS_PER_TASK = 1_000_000  # distinct runs that one task works out costs from
WORD_SHARE = 2e-7  # least share of a word that every task gets
END, PAD = 255, 254  # bytes that UTF-8 never uses: end of text, and beyond it
END_WORD = -1  # key of the end of a text among the words


class Trie(NamedTuple):
    """Contexts as states.  Row state * width + code of a byte holds the next state and the byte's log10 probability."""

    code: np.ndarray
    width: int
    step: np.ndarray
    cost: np.ndarray


def packed_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of ORDER + 1 bytes, packed, over the texts with ORDER ends before and after each."""
    n = len(offsets) - 1
    padded = np.full(len(data) + n * ORDER + ORDER, END, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * ORDER, np.diff(offsets))] = np.frombuffer(LOWER, np.uint8)[data]
    key = np.zeros(len(padded) - ORDER, np.int64)
    for i in range(ORDER + 1):
        key = key << 8 | padded[i : i + len(key)]
    return key


def text_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of a text or at its end, and the number of the text."""
    size = np.diff(offsets) + 1
    doc = np.repeat(np.arange(len(size)), size)
    return packed_runs(data, offsets)[np.arange(len(doc)) + doc * (ORDER - 1)], doc


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Counts of all runs of 1 to ORDER + 1 bytes, as (length, packed run, count)."""
    key, count = summed(packed_runs(data, offsets))
    for length in range(ORDER + 1, 0, -1):
        yield length, key, count
        if length > 1:
            key = key >> 8
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            key, count = key[first], np.add.reduceat(count, first)


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, key, n): kind 0 counts words by hash, kind k runs of k bytes, over all texts.

    Runs of SHORT + 1 to ORDER bytes are left out: the longest ones tell their counts.
    """

    def count(batches):
        tallies = [Tally(1 << 20) for _ in range(ORDER + 2)]

        def rows(kind, sums):
            for keys, n in sums:
                yield pa.record_batch([pa.array(np.full(len(keys), kind, np.int8)), int64(keys), int64(n.astype(np.int64))], names=["kind", "key", "n"])

        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            hashes = split_words(data, offsets, SPACED).hashes.view(np.int64)
            yield from rows(0, tallies[0].add(hashes))
            yield from rows(0, tallies[0].add(np.array([END_WORD]), np.array([len(block)])))
            for length, keys, n in byte_grams(data, offsets):
                if length <= SHORT or length > ORDER:
                    yield from rows(length, tallies[length].add(keys, n))
        for kind, tally in enumerate(tallies):
            yield from rows(kind, tally.rest())

    counted = docs.select("text").mapInArrow(count, "kind tinyint, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def build_trie(grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> Trie:
    """The trie over all counted byte runs: {length: (packed runs in order, counts)}.

    Bytes that the corpus lacks share one column.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    keys, counts = grams.get(1, none)
    counts = np.where(keys == END, counts // ORDER, counts)  # each text is preceded by ORDER ends
    grams = grams | {1: (keys, counts)}
    total = int(counts.sum())
    symbols = np.union1d(keys, [END])
    width = len(symbols) + 2  # one column for bytes never seen, one for what lies beyond a text
    code = np.full(256, width - 2)
    code[symbols] = np.arange(len(symbols))
    code[PAD] = width - 1
    bytes_of = np.ones(width)
    bytes_of[-2:] = 255 - len(symbols), 0

    level, size = np.zeros(1, np.int64), np.array([total])  # contexts of one length, and how often each occurs
    back = np.zeros(1, np.int64)  # the same without their first byte, in the level before
    shorter = np.full((1, width), 1 / 255)
    steps, costs, first = [], [], 0
    for length in range(ORDER + 1):
        keys, counts = grams.get(length + 1, none)
        place = np.minimum(np.searchsorted(level, keys >> 8), len(level) - 1)
        inside = level[place] == keys >> 8
        if length:
            inside &= keys & 0xFFFF != END << 8 | END
        keys, counts, place = keys[inside], counts[inside], place[inside]
        seen = np.zeros((len(level), width))
        seen[place, code[keys & 255]] = counts
        distinct, covered = (seen > 0).sum(axis=1), seen.sum(axis=1)
        size = np.maximum(size, covered)
        ruled_out = np.where(seen > 0, 0.0, shorter[back])
        left = ruled_out @ bytes_of
        escape = np.where(left <= 0, 0.0, np.where(distinct > 0, (size - covered + distinct) / np.maximum(size + distinct, 1), 1.0))
        here = seen * ((1 - escape) / np.maximum(covered, 1))[:, None] + ruled_out * (escape / np.where(left > 0, left, 1.0))[:, None]
        costs.append(np.log10(np.maximum(here, 1e-30)).astype(np.float32))
        steps.append(steps[-1][back] if length else np.zeros((1, width), np.int32))
        if length + 2 not in grams:
            break
        child, child_size, parent = keys, counts, place
        tail = child & ((1 << 8 * length) - 1)
        link = np.minimum(np.searchsorted(level, tail), len(level) - 1)
        known = level[link] == tail
        child, size, parent, back = child[known], child_size[known], parent[known], link[known]
        if not len(child):
            break
        first += len(level)
        steps[-1][parent, code[child & 255]] = first + np.arange(len(child))
        level, shorter = child, here
    cost = np.concatenate(costs)
    cost[:, -1] = 0
    return Trie(code, width, np.concatenate(steps).ravel().astype(np.int32), cost.ravel())


def short_probabilities(trie: Trie, runs: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each packed run after the SHORT - 1 bytes before it."""
    state = np.zeros(len(runs), np.int64)
    for place in range(SHORT - 1, 0, -1):
        state = trie.step[state * trie.width + trie.code[runs >> 8 * place & 255]].astype(np.int64)
    return 10.0 ** trie.cost[state * trie.width + trie.code[runs & 255]].astype(float)


def run_costs(counts: DataFrame, runs: DataFrame, trie, tasks: int) -> DataFrame:
    """(key, cost): log10 probability of the last byte of each of ``runs`` (key) after the bytes before it.

    ``counts`` comes from ``count_corpus``; ``trie`` is broadcast and holds its short runs.
    """

    def costs(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        keys, n = (column.to_numpy() for column in rows.columns)
        seen, asked, n = keys[n > 0], keys[n == 0], n[n > 0]
        p = short_probabilities(trie.value, asked)
        for length in range(SHORT + 1, ORDER + 2):
            mask = (1 << 8 * length) - 1
            known, often = summed(seen & mask, n)
            contexts, size = summed(known >> 8, often)
            _, distinct = summed(known >> 8)
            own = lookup(known, often, asked & mask, 0)
            size, distinct = (lookup(contexts, of, (asked & mask) >> 8, 0) for of in (size, distinct))
            p = np.where(size > 0, (own + distinct * p) / np.maximum(size + distinct, 1), p)
        yield pa.record_batch([int64(asked), pa.array(np.log10(p))], names=["key", "cost"])

    both = long_runs(counts).select("key", "n").unionByName(runs.select("key", F.lit(0).cast("long").alias("n")))
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    return both.repartition(tasks, context).mapInArrow(costs, "key long, cost double")


def long_runs(counts: DataFrame) -> DataFrame:
    """The counted runs of ORDER + 1 bytes, without those that lie beyond a text."""
    return counts.where((F.col("kind") == ORDER + 1) & (F.col("key").bitwiseAND(F.lit(0xFFFF)) != (END << 8 | END)))


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each of ``n`` texts: the sum of its keys' values, how many keys the table has, and a list of the others."""
    known, values = table
    order = np.argsort(keys)
    keys, doc = keys[order], doc[order]
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    total = np.bincount(doc[found], values[at[found]] if len(known) else None, n).astype(float)
    rare, owner = keys[~found], doc[~found]
    order = np.argsort(owner, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n)))
    return total, np.bincount(doc[found], minlength=n), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), int64(rare[order]))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text) by models of all ``training`` texts.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  A
    null text counts as empty: it has one token, its end.  Repeated rows are
    scored each; a null id stays null.  Without training texts every byte and
    word is equally likely.
    """
    spark = docs.sparkSession
    counts = keep(count_corpus(training), "corpus-counts")
    sums = {r.kind: (r.n, r.v) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect()}
    tokens, distinct = sums.get(0, (0, 0))
    symbols, runs = sums.get(ORDER + 1, (0, 0))
    tasks = max(spark.sparkContext.defaultParallelism, runs // RUNS_PER_TASK + 1)

    def sorted_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        key, value = (column.to_numpy() for column in rows.toArrow().columns)
        order = np.argsort(key)
        return key[order], value[order]

    short = {k: sorted_table(counts.where(F.col("kind") == k).select("key", "n")) for k in range(1, SHORT + 1)}
    trie = spark.sparkContext.broadcast(build_trie(short))
    often = long_runs(counts).where(F.col("n") >= GRAM_SHARE * symbols)
    common_runs = spark.sparkContext.broadcast(sorted_table(run_costs(counts, often, trie, tasks)))
    words = counts.where((F.col("kind") == 0) & (F.col("n") >= WORD_SHARE * tokens))
    common_words = spark.sparkContext.broadcast(sorted_table(words.select("key", F.log10(F.col("n") + 0.5))))
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))

    def score(batches):
        row = (TaskContext.get().partitionId() << 40) - 1
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            words = split_words(data, offsets, SPACED)
            n = len(block)
            tokens = np.append(words.hashes.view(np.int64), np.full(n, END_WORD)), np.append(words.doc, np.arange(n))
            base, known, rare = look_up(common_words.value, *tokens, n)
            cost, _, runs = look_up(common_runs.value, *text_runs(data, offsets), n)
            rows = row + 1 + np.arange(n)
            row += n
            yield pa.record_batch(
                [block.column("doc_id"), int64(rows), int64(np.diff(words.first) + 1), int64(known.astype(np.int64)), pa.array(base), pa.array(cost), rare, runs],
                names=["doc_id", "row", "n_tokens", "known", "base", "score", "rare", "runs"],
            )

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, row long, n_tokens long, known long, base double, score double, rare array<long>, runs array<long>"
    )
    scored = keep(scored, "text-scores")
    rare_runs = scored.select("row", F.explode("runs").alias("key"))
    costs = run_costs(counts, rare_runs.select("key").distinct(), trie, tasks)
    spelt = rare_runs.join(costs, "key").groupBy("row").agg(F.sum("cost").alias("more_score"))
    others = counts.where((F.col("kind") == 0) & (F.col("n") < WORD_SHARE * tokens)).select("key", "n")
    met = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(others, "key")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 0.5)).alias("more"), F.count("n").alias("more_known"))
    )
    n_known = F.col("known") + F.coalesce("more_known", F.lit(0))
    return scored.drop("rare", "runs").join(met, "row", "left").join(spelt, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + (F.col("n_tokens") - n_known) * float(np.log10(0.5)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by models of four fifths of them, and marks the fifth held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, docs.where(fold("doc_id") != 1))
    return scores.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
