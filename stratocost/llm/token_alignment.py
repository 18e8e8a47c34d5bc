"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes.

Texts are cut into words where neither vocabulary can span, so each different word
is aligned once in a while and not at every occurrence, together with all other
new words of a block.  Within a word, the character offsets of one tokenizer and
the spans of the other give coarse cuts.  Characters of several bytes, and tokens
that hold only a part of one, are refined with the decoded bytes.  Between two
common cuts lies a group; its tokens are linked with each other, and documents are
counted for every linked pair.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocost.llm.tables import Tally, int64, keep, read_table, summed
from stratocost.llm.words import blocks

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
CACHED_WORDS = 300_000  # aligned words that a task remembers
CACHED_LENGTH = 100  # characters of the longest word that is remembered
SPACE = "▁"  # stands for a space in pieces
PLACES = 1 << 32  # the id pair (a, b) is the number a * PLACES + b
GAP = re.compile(r"(?<=\S) ")
BATCH = 16_384  # words aligned at once, so that few token lists exist at a time
SMALL = 64  # links of a group that are listed one by one
COMMON_PAIRS = 1 << 19  # most id pairs whose counts every task receives
_aligners: dict[tuple[str, str], "Aligner"] = {}


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first`` and hold ``size`` numbers, one range after the other."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(first - before, size)


class Links(NamedTuple):
    """Alignments of numbered words: their groups as text, token and group counts, and linked id pairs.

    Word i has ``size[i]`` pairs from place ``first[i]`` on, each linked ``times`` times.
    A word that the tokens of either side don't spell is not ``spelled``.
    """

    groups: list[str]
    spelled: np.ndarray
    sizes: np.ndarray  # tokens of either side, groups
    first: np.ndarray
    size: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def plus(self, more: "Links") -> "Links":
        joined = [np.concatenate(x) for x in zip(self[1:], more._replace(first=more.first + len(self.pairs))[1:])]
        return Links(self.groups + more.groups, *joined)

    def start(self, n: int) -> "Links":
        """The first ``n`` words."""
        pairs = int(self.size[:n].sum())
        return Links(self.groups[:n], self.spelled[:n], self.sizes[:n], self.first[:n], self.size[:n], self.pairs[:pairs], self.times[:pairs])


NO_LINKS = Links([], np.empty(0, bool), np.empty((0, 3), np.int64), *(np.empty(0, np.int64) for _ in range(4)))


def byte_alphabet() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns the tokens of a byte-level BPE file (tokenizers) and a BPE model with byte fallback (sentencepiece)."""

    def __init__(self, vocabulary: str, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.ours, self.theirs = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=model)
        self.ours.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.bytes_a = {i: bytes(alphabet[c] for c in t) if set(t) <= alphabet.keys() else t.encode() for t, i in self.ours.get_vocab().items()}
        pieces = [(i, self.theirs.id_to_piece(i)) for i in range(self.theirs.get_piece_size())]
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if self.theirs.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces}
        # A token that held a letter and then a space would reach over the edge of a word.
        self.whole = any(GAP.search(t.decode(errors="replace")) for t in [*self.bytes_a.values(), *self.bytes_b.values()])
        self.count = max([*self.bytes_a, *self.bytes_b]) + 1
        self.names = [f"{i}{sign}" for sign in ",|;" for i in range(self.count)]
        self.length_a, self.length_b = (np.array([len(b.get(i, b"")) for i in range(self.count)]) for b in (self.bytes_a, self.bytes_b))
        self.space = self.theirs.piece_to_id(SPACE)
        self.places: dict[str, int] = {}
        self.links = NO_LINKS

    def split(self, text: str) -> list[str]:
        """Words, each without the space before it; all other white space belongs to a word."""
        return [text] if self.whole else GAP.split(text)

    def learn(self, words: set[str]) -> tuple[dict[str, int], Links]:
        """The place of every word, and the alignments at these places."""
        if len(self.places) > CACHED_WORDS:
            self.places, self.links = {}, NO_LINKS
        new = sorted(words - self.places.keys(), key=len)
        if not new:
            return self.places, self.links
        places = self.places | dict(zip(new, range(len(self.places), len(self.places) + len(new))))
        found = NO_LINKS
        gc.disable()  # token lists form no cycles, but are many enough to start a search for them again and again
        try:
            for i in range(0, len(new), BATCH):
                found = found.plus(self.align(new[i : i + BATCH]))
        finally:
            gc.enable()
        links, short = self.links.plus(found), sum(len(w) <= CACHED_LENGTH for w in new)
        if short == len(new):
            self.places, self.links = places, links
        else:  # longer words come last and are forgotten
            self.places = self.places | dict(zip(new[:short], range(len(self.places), len(self.places) + short)))
            self.links = self.links.plus(found.start(short))
        return places, links

    def align(self, words: list[str]) -> Links:
        """Groups and links of all words at once."""
        ours = self.ours.encode_batch([" " + w for w in words], add_special_tokens=False)
        theirs = self.theirs.encode(words, return_type="offset_mapping", num_threads=1)
        ids_a, ids_b = [x.ids for x in ours], [x["ids"] if w else [self.space] for w, x in zip(words, theirs)]
        own = [b" " + w.encode() for w in words]
        bytes_a, bytes_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        spelled = np.array([b"".join(map(bytes_a, a)) == o == b"".join(map(bytes_b, b)) for a, b, o in zip(ids_a, ids_b, own)], bool)
        length = np.where(spelled, [len(o) for o in own], 0)
        plain = length == [len(w) + 1 for w in words]  # each character is one byte
        start = np.cumsum(length) - length

        def tokens(ids: list[list[int]], ends: list[int], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Ids of one side's tokens, the byte at which each ends, and how many each word has.

            ``ends`` are the characters at which the tokens of plain words end.
            """
            count = np.array([len(x) if s else 0 for x, s in zip(ids, spelled)])
            flat = np.array(list(chain.from_iterable(x for x, s in zip(ids, spelled) if s)), np.int64)
            end = np.cumsum(lengths[flat])
            coarse = np.repeat(plain, count)
            end[coarse] = np.repeat(start, count)[coarse] + ends
            return flat, end, count

        kept = plain.tolist()
        a, a_end, n_a = tokens(ids_a, [end for x, p in zip(ours, kept) if p for _, end in x.offsets], self.length_a)
        b, b_end, n_b = tokens(ids_b, [end + 1 for w, x, p in zip(words, theirs, kept) if p for _, end in (x["offsets"] if w else [(0, 0)])], self.length_b)
        ends_a, ends_b = np.zeros((2, int(length.sum()) + 1), bool)
        ends_a[a_end] = ends_b[b_end] = True
        a_cut, b_cut = ends_b[a_end], ends_a[b_end]  # the last tokens of groups
        last_a, last_b = np.flatnonzero(a_cut) + 1, np.flatnonzero(b_cut) + 1
        size_a, size_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        first_a, first_b = last_a - size_a, last_b - size_b
        word = np.repeat(np.arange(len(words)), n_a)[last_a - 1]
        groups = np.bincount(word, minlength=len(words))

        # Both sides in the order of the text, each token with the sign that follows it.
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + np.repeat(first_b, size_a)] = a + self.count * a_cut
        shown[np.arange(len(b)) + np.repeat(last_a, size_b)] = b + 2 * self.count * b_cut
        text = list(map(self.names.__getitem__, shown.tolist()))
        edge = np.append(0, np.cumsum(n_a + n_b)).tolist()
        texts = ["".join(text[i:j]) for i, j in zip(edge, edge[1:])]

        links = size_a * size_b
        small = links <= SMALL
        each = np.repeat(np.flatnonzero(small), links[small])
        place = ranges(np.zeros(int(small.sum()), np.int64), links[small])
        pairs = a[first_a[each] + place // size_b[each]] * PLACES + b[first_b[each] + place % size_b[each]]
        owner, times = word[each], np.ones(len(pairs), np.int64)
        if not small.all():  # many tokens of a long word, but few different ones
            more = [(owner, pairs, times)]
            for g in np.flatnonzero(~small):
                x, n = np.unique(a[first_a[g] : last_a[g]], return_counts=True)
                y, m = np.unique(b[first_b[g] : last_b[g]], return_counts=True)
                more.append((np.full(len(x) * len(y), word[g]), np.add.outer(x * PLACES, y).ravel(), np.outer(n, m).ravel()))
            owner, pairs, times = map(np.concatenate, zip(*more))
            order = np.argsort(owner, kind="stable")
            owner, pairs, times = owner[order], pairs[order], times[order]
        size = np.bincount(owner, minlength=len(words))
        return Links(texts, spelled, np.stack([n_a, n_b, groups], axis=1), np.cumsum(size) - size, size, pairs, times)


def align_texts(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Aligns every text of ``docs`` (doc_id, text): counts, a digest of the groups, and all links.

    ``pairs`` holds the different id pairs of a text as a * 2**32 + b, ``times``
    how often each is linked.
    """

    def align(batches):
        path = vocabulary, model
        aligner = _aligners.get(path) or _aligners.setdefault(path, Aligner(*path))
        for block in blocks(batches):
            texts = [aligner.split(t) if t else [] for t in block.column("text").to_pylist()]
            places, links = aligner.learn(set().union(*texts))
            rows, pairs, times = [], [], []
            for words in texts:
                at = np.array([places[w] for w in words], np.int64)
                if not links.spelled[at].all():
                    at = at[:0]
                own = ranges(links.first[at], links.size[at])
                every, often = summed(links.pairs[own], links.times[own])
                groups = "".join([links.groups[i] for i in at.tolist()])
                digest = hashlib.sha256(groups[:-1].encode()).hexdigest() if groups else ""
                rows.append((*links.sizes[at].sum(axis=0).tolist(), int(often.sum()), digest))
                pairs.append(every)
                times.append(often)
            offsets = pa.array(np.append(0, np.cumsum([len(p) for p in pairs])), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (pairs, times)]
            *sizes, digests = zip(*rows)
            yield pa.record_batch([block.column("doc_id"), *(pa.array(c, pa.int64()) for c in sizes), pa.array(digests, pa.string()), *lists], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every id pair: n, the number of ``aligned`` texts that link it, and whether no pair of its first id has more."""

    def count(batches):
        tally = Tally()
        for batch in batches:
            for keys, n in tally.add(batch.column("pairs").flatten().to_numpy()):
                yield pa.record_batch([int64(keys), int64(n)], names=["pair", "n"])
        for keys, n in tally.rest():
            yield pa.record_batch([int64(keys), int64(n)], names=["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(first))


def compare_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) that says how its tokens align.

    ``vocabulary`` and ``model`` are tokenizer files on every machine.  Both read
    the text with a space before it.  n_a and n_b count tokens, n_groups groups and
    n_links linked occurrences; n_best are those whose pair is the most
    frequent of its first id, ties included, and count_sum adds up the
    documents of their pairs.  Texts that are null, empty or not spelled by
    the tokens have zeros and an empty digest.  Texts are read whole, repeated
    rows count each, a null id stays null, and other columns are ignored.

    Every task receives the counts of frequent pairs, at most ``COMMON_PAIRS``;
    the links of all others meet their counts in a join.
    """
    aligned = keep(align_texts(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = keep(pair_counts(aligned), "pair-counts")
    common = F.col("n") >= (counts.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS
    table = counts.where(common).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches):
        keys, counts, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            at, often, totals = at[known], times[known], np.zeros((2, len(batch)), np.int64)
            np.add.at(totals[0], row[known], often * best[at])
            np.add.at(totals[1], row[known], often * counts[at])
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(batch)))), pa.int32())
            rest = [pa.ListArray.from_arrays(ends, x[~known]) for x in (own, times)]
            yield pa.record_batch([batch.column("row"), *map(int64, totals), *rest], names=["row", "n_best", "count_sum", "pairs", "times"])

    met = keep(aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "common-links")
    links = met.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    rare = links.join(counts.where(~common), "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    sums = met.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, aligned with the vocabularies in the folder that TOKENIZER_DIR names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    return compare_tokens(read_table(spark, folder, "documents"), *files)
