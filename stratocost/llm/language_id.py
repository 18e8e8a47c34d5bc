"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained with numpy by backpropagation through time on a bounded
sample of labelled texts.  It labels every byte of a text from what stands
before and after it; a text's probabilities are the mean over its letters.
Texts are cut into stretches that run through the network side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.tables import fold, read_table
from stratocost.llm.words import LOWER, blocks, utf8

SAMPLE = 1500  # texts of each language to learn from, about
EXCERPT = 400  # characters taken at a random place of each
UNITS = 6  # of each direction
STRETCH, LANES = 128, 1024  # bytes in a stretch; stretches that run together
STEPS, BATCH, SPAN = 300, 256, 40  # of training: updates, stretches in each, bytes in a stretch
UNKNOWN = "und"


class Network(NamedTuple):
    """Weights by direction: of each byte, of the state (update, reset, candidate) and of the output."""

    byte: np.ndarray  # 2, 3 units, 256
    state: np.ndarray  # 2, 3 units, units
    out: np.ndarray  # 2, languages, units
    bias: np.ndarray  # languages


def squash(x: np.ndarray, room: np.ndarray) -> None:
    """x / (1 + |x|) in place: the S-shaped curve of all units, several times cheaper than a hyperbolic tangent."""
    np.abs(x, out=room)
    room += 1
    x /= room


def run(net: Network, text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Scores of every language at every byte of the stretches in the columns of ``text``.

    All arrays have the stretches last and are used again at every step.
    """
    steps, lanes = text.shape
    units = net.state.shape[2]
    scores = np.empty((steps, len(net.bias), lanes), np.float32)
    scores[:] = net.bias[:, None]
    h = np.zeros((2, units, lanes), np.float32)
    x, g = np.empty((2, 3 * units, lanes), np.float32), np.empty((2, 3 * units, lanes), np.float32)
    room, label = np.empty_like(x), np.empty(scores.shape[1:], np.float32)
    for t in range(steps):
        np.take(net.byte[0], text[t], axis=1, out=x[0], mode="clip")
        np.take(net.byte[1], text[-1 - t], axis=1, out=x[1], mode="clip")
        np.matmul(net.state, h, out=g)
        gates, n = x[:, : 2 * units], x[:, 2 * units :]
        z, r, inner = x[:, :units], x[:, units : 2 * units], g[:, 2 * units :]
        gates += g[:, : 2 * units]
        squash(gates, room[:, : 2 * units])
        gates += 1
        gates *= 0.5
        if trace is not None:
            trace.append([h.copy(), inner.copy()])
        inner *= r
        n += inner
        squash(n, room[:, 2 * units :])
        h -= n
        h *= z
        h += n
        if trace is not None:
            trace[-1] += [z.copy(), r.copy(), n.copy(), h.copy()]
        scores[t] += np.matmul(net.out[0], h[0], out=label)
        scores[-1 - t] += np.matmul(net.out[1], h[1], out=label)
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    """Turns scores into probabilities, in place."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def slope(gate: np.ndarray) -> np.ndarray:
    """Derivative of a gate, which is half of one plus the squashed input."""
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def gradients(net: Network, text: np.ndarray, label: np.ndarray) -> Network:
    """Of the mean cross entropy over all bytes, by backpropagation through time."""
    trace: list = []
    error = softmax(run(net, text, trace))
    error[:, label, np.arange(len(label))] -= 1
    error /= text.size
    units = net.state.shape[2]
    d_byte, d_state, d_out = (np.zeros_like(w) for w in net[:3])
    inputs = np.empty((len(text), 2, 3 * units, text.shape[1]), np.float32)
    carry = np.zeros_like(trace[0][0])
    turned = [w.transpose(0, 2, 1) for w in (net.out, net.state)]
    for t in reversed(range(len(text))):
        h, inner, z, r, n, new = trace[t]
        e = np.stack([error[t], error[-1 - t]])
        d_out += e @ new.transpose(0, 2, 1)
        d = turned[0] @ e + carry
        d_n = d * (1 - z) * (1 - np.abs(n)) ** 2
        d_r = d_n * inner * slope(r)
        d_z = d * (h - n) * slope(z)
        inputs[t] = np.concatenate([d_z, d_r, d_n], axis=1)
        d_g = np.concatenate([d_z, d_r, d_n * r], axis=1)
        d_state += d_g @ h.transpose(0, 2, 1)
        carry = d * z + turned[1] @ d_g
    for way, order in ((0, text), (1, text[::-1])):
        for j in range(3 * units):
            d_byte[way, j] = np.bincount(order.ravel(), inputs[:, way, j].ravel(), 256)
    return Network(d_byte, d_state, d_out, error.sum(axis=(0, 2)))


def train(texts: list[bytes], labels: np.ndarray, languages: int, seed: int = 1) -> Network:
    """Learns from stretches at random places of the texts, each language as often."""
    rng = np.random.default_rng(seed)
    shapes = (2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, languages, UNITS), (languages,)
    net = Network(*(rng.normal(0, 0.3, s).astype(np.float32) for s in shapes))
    mean, square = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    by_language = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, STEPS + 1):
        label = rng.integers(0, languages, BATCH)
        text = np.full((SPAN, BATCH), 32, np.uint8)
        for lane, k in enumerate(label):
            chosen = texts[rng.choice(by_language[k])]
            start = rng.integers(0, max(1, len(chosen) - SPAN + 1))
            piece = np.frombuffer(chosen[start : start + SPAN], np.uint8)
            text[: len(piece), lane] = piece
        rate = 0.03 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(net, gradients(net, text, label), mean, square):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def text_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each language for every text: the mean over all bytes of its letters."""
    size = np.diff(offsets)
    count = -(-size // STRETCH)
    doc = np.repeat(np.arange(len(size)), count)
    start = offsets[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
    stop = np.minimum(start + STRETCH, offsets[doc + 1])
    lower = np.frombuffer(LOWER, np.uint8)[data]
    total = np.zeros((len(size), len(net.bias)))
    for i in range(0, len(doc), LANES):
        at = start[i : i + LANES] + np.arange(STRETCH)[:, None]
        inside = at < stop[i : i + LANES]
        text = np.where(inside, lower[np.minimum(at, len(data) - 1)], 32)
        letters = (text >= 128) | (text >= 97) & (text <= 122)
        p = softmax(run(net, text))
        p *= letters[:, None]
        for k, lane in enumerate(p.sum(axis=0)):
            total[:, k] += np.bincount(doc[i : i + LANES], lane, len(size))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def labelled_sample(labelled: DataFrame, per_language: int) -> tuple[list[str], list[bytes], np.ndarray]:
    """Languages, and about ``per_language`` excerpts of each with their labels."""
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return [], [], np.empty(0, int)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    rows = labelled.where(luck < share[F.col("lang")] * (1 << 20)).select("lang", F.col("text").substr(start, F.lit(EXCERPT)).alias("text")).collect()
    rows = sorted(set((r.lang, r.text) for r in rows))
    return languages, [r[1].encode().translate(LOWER) for r in rows], np.array([languages.index(r[0]) for r in rows])


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text), learnt from ``labelled`` (text, lang).

    Returns doc_id, lang_pred and score, the probability of that language.
    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text where nothing is labelled.  Rows without a label or letters
    teach nothing.
    """
    letter = r"\p{L}"
    languages, texts, labels = labelled_sample(labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(letter)), per_language)
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, labels, len(languages)) if languages else None)

    def identify(batches):
        for block in blocks(batches):
            lettered = block.column("lettered").to_numpy(zero_copy_only=False)
            best, score = [UNKNOWN] * len(block), np.zeros(len(block))
            if languages:
                p = text_probabilities(shared.value, *utf8(block.column("text")))
                best = [languages[k] if good else UNKNOWN for k, good in zip(p.argmax(axis=1), lettered)]
                score = np.where(lettered, p.max(axis=1), 0.0)
            yield pa.record_batch([block.column("doc_id"), pa.array(best, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    own = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(letter), F.lit(False)).alias("lettered"))
    return own.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of all documents from four fifths of them, and marks the fifth held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(fold("doc_id") != 0))
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")
