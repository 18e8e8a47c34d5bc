"""Near-duplicate documents by ProbMinHash.

A text is a set of runs of five words, weighted by how often they occur.  Each
run is a Poisson process whose rate is its weight: its arrivals fall on the
components of the signature, and each component keeps the run that arrives
first.  Arrivals later than all kept ones change nothing, so runs stop early.
Two signatures agree in a component with the probability Jaccard similarity.

Texts that agree in a whole band of components are candidates.  Within a band
all meet one pivot, never each other, and an exact comparison of the word runs
follows.  The pivot then leaves the band, and a band whose texts are all linked
is done.  After some rounds only crowded bands are left, of texts that share
much but not enough; these texts meet by their rarest word runs, which finds
every similar pair.  Linked texts form classes by repeated contraction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.tables import int64, keep, read_table
from stratocost.llm.words import WORD, blocks, mix, runs, split_words, utf8

SHINGLE = 5  # words in a run
SIMILARITY = 0.8
COMPONENTS = 128  # a power of two
BANDS, ROWS = 25, 5  # finds 99.99 % of the pairs with similarity 0.8
ROUNDS = 4  # of pivots, before the texts still apart meet by their rarest runs


def weighted_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text in order: text, 44-bit hash and weight."""
    run, doc = runs(hashes, first, SHINGLE)
    keys = np.sort(doc.astype(np.uint64) << np.uint64(44) | run >> np.uint64(20))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    keys, count = keys[new], np.diff(np.append(new, len(keys)))
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), 1 + np.log(count)


def signatures(doc: np.ndarray, run: np.ndarray, weight: np.ndarray, n: int, size: int = COMPONENTS) -> np.ndarray:
    """The run that arrives first at each component, for n texts."""
    kept, winner = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    time, seed = np.zeros(len(doc)), mix(run)
    # Each run visits all components, in an order of its own.
    stride, begin = (seed >> np.uint64(8)) | np.uint64(1), seed >> np.uint64(32)
    streams = mix(np.arange(size, dtype=np.uint64))
    for arrival in range(size):
        luck = mix(seed + streams[arrival : arrival + 1]) >> np.uint64(11)
        # Exponential waiting times; visited components no longer count.
        time = time - np.log((luck + 0.5) / 2.0**53) * (size / ((size - arrival) * weight))
        component = (begin + stride * np.uint64(arrival)) & np.uint64(size - 1)
        place = doc * size + component.astype(np.int64)
        early = np.flatnonzero(time < kept[place])
        early = early[np.argsort(-time[early])]  # of several at one place the earliest is written last
        kept[place[early]], winner[place[early]] = time[early], run[early]
        alive = time < kept.reshape(n, size).max(axis=1)[doc]
        if not alive.any():
            break
        doc, run, weight, time, seed, stride, begin = (x[alive] for x in (doc, run, weight, time, seed, stride, begin))
    return winner.reshape(n, size)


def sketch(docs: DataFrame) -> DataFrame:
    """Of every row: doc_id, content (a hash of its text), text_key (of its words, null without any), bands and word runs."""

    def work(batches):
        for block in blocks(batches):
            words = split_words(*utf8(block.column("text")), WORD)
            size = np.diff(words.first)
            place = (np.arange(len(words.hashes)) - words.first[words.doc]).astype(np.uint64)
            key = np.zeros(len(block), np.uint64)
            np.add.at(key, words.doc, mix(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)))
            doc, run, weight = weighted_runs(words.hashes, words.first)
            rows = signatures(doc, run, weight, len(block))[:, : BANDS * ROWS].reshape(len(block), BANDS, ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(block), BANDS))
            for i in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
            ends = np.append(0, np.cumsum(np.bincount(doc, minlength=len(block))))
            short = (run >> np.uint64(12)).astype(np.uint32).view(np.int32)
            yield pa.record_batch(
                [
                    block.column("doc_id"),
                    block.column("content"),
                    pa.array(mix(key).view(np.int64), mask=size == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * BANDS, pa.int32()), int64(band.ravel())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(short)),
                ],
                names=["doc_id", "content", "text_key", "bands", "runs"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text").mapInArrow(work, "doc_id long, content long, text_key long, bands array<long>, runs array<int>")


def similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets of word runs have at least the given Jaccard similarity."""
    one, other = (texts.select(F.col("text_key").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(one, "a").join(other, "b").where(shared >= least * (F.size("runs_a") + F.size("runs_b") - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node (node, root) can reach over ``links`` (a, b).

    In each round all nodes join their least neighbour; what links remain
    between the joined nodes go on.  Nothing but a count comes to the driver.
    """
    levels = []
    while True:
        both = links.union(links.select("b", "a"))
        joined = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "joined")
        levels.append(joined)
        one, other = (joined.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = links.join(one, "a").join(other, "b").where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
        links = keep(links, "links")
        if links.isEmpty():
            break
    roots = levels.pop()
    while levels:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = levels.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return roots


def similar_across(crowd: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of different groups in ``crowd`` (member, group) with at least the given Jaccard similarity.

    With all runs ordered from rare to common, the first run that two similar
    texts share comes early in both.  So texts meet only by their first runs,
    and what a whole crowd shares brings nobody together.
    """
    held = texts.join(crowd, F.col("text_key") == F.col("member")).select("member", "group", F.explode("runs").alias("run"))
    ranked = held.join(held.groupBy("run").agg(F.count("*").alias("n")), "run").groupBy("member", "group").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
    size = F.size("runs")
    early = F.slice("runs", F.lit(1), (F.floor(size * (1 - least) + 1e-6) + 1).cast("int"))
    first = ranked.select("member", "group", size.alias("size"), F.posexplode(early).alias("at", "of")).where("of.n > 1").select("member", "group", "size", "at", "of.run")
    first = keep(first, "rare-runs")
    # Members of a run's largest group meet only those of other groups.
    groups = first.groupBy("run", "group").agg(F.count("*").alias("n")).groupBy("run").agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups"))
    first = first.join(groups.where("groups > 1").select("run", "largest"), "run")
    one, other = (x.select("run", *(F.col(c).alias(f"{c}_{side}") for c in ("member", "group", "size", "at"))) for x, side in ((first.where("group != largest"), "a"), (first, "b")))
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))  # runs that both can share from here on
    met = one.join(other, "run").where((F.col("group_a") != F.col("group_b")) & (most >= least * (F.col("size_a") + F.col("size_b") - most)))
    return similar(met.select(F.least("member_a", "member_b").alias("a"), F.greatest("member_a", "member_b").alias("b")).distinct(), texts, least)


def link_rounds(members: DataFrame, texts: DataFrame, least: float) -> DataFrame | None:
    """Classes (node, root) of texts that share a band in ``members`` (member, band); None without any link."""
    links = roots = None
    known = members.withColumn("group", F.col("member"))
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            # One pivot for each band: at first the same for as many bands as possible, then by lot.
            luck = F.xxhash64("member", "band", F.lit(turn)) if turn else F.col("member")
            pivots = known.groupBy("band").agg(F.min(F.struct(luck.alias("luck"), F.col("member").alias("pivot"), F.col("group").alias("of"))).alias("p"))
            met = known.join(pivots.select("band", "p.pivot", "p.of"), "band").where("member != pivot")
            pairs = met.where("group != of").select(F.least("member", "pivot").alias("a"), F.greatest("member", "pivot").alias("b")).distinct()
            new = similar(pairs, texts, least)
        else:
            new = similar_across(known.select("member", "group").distinct(), texts, least)
        new = keep(new, "links")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            roots = components(links)
        if turn == ROUNDS:
            break
        known = met.select("member", "band", "group")
        if roots is not None:
            known = known.drop("group").join(roots, F.col("member") == F.col("node"), "left").select("member", "band", F.coalesce("root", "member").alias("group"))
        several = known.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("band")
        known = keep(known.join(several, "band"), "members")
        if known.isEmpty():
            break
    return roots


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text): doc_id, content, root and class_id.

    Texts with the same words in the same order are copies.  Distinct texts
    are linked if their sets of five-word runs have a Jaccard similarity of
    ``least`` or more, and linked texts share a class, named by its least
    doc_id.  A text without words, null included, is a class of its own with a
    null root; one of fewer than five words has only copies in its class.
    """
    rows = keep(sketch(docs), "sketches")
    texts = rows.where("text_key is not null").dropDuplicates(["text_key"])
    members = texts.select(F.col("text_key").alias("member"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = keep(members.join(shared, "band"), "members")
    candidates = members.select(F.col("member").alias("text_key")).distinct()
    texts = keep(rows.select("text_key", "runs").join(candidates, "text_key", "left_semi").dropDuplicates(["text_key"]), "candidates")
    roots = link_rounds(members, texts, least)
    found = rows.select("doc_id", "content", "text_key")
    if roots is None:
        found = found.withColumn("root", F.col("text_key"))
    else:
        found = found.join(roots, F.col("text_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text_key"))
    found = found.select("doc_id", "content", "root")
    names = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "root", "left").select("doc_id", "content", "root", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the least doc_id of each class stays, with all columns.

    Texts without words all stay.  Rows that agree in id and text count as one
    document and stay or go together.
    """
    found = keep(classes(docs, least).where("root is not null"), "classes")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    extra = found.join(first, "root").where(~F.struct("doc_id", "content").eqNullSafe(F.col("first"))).select(F.col("doc_id").alias("_extra_id"), F.col("content").alias("_extra_content")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_extra_id")) & (F.xxhash64("text") == F.col("_extra_content"))
    return docs.join(extra, same, "left_anti")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")
