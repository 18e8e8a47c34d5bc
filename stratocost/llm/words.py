"""Vectorised splitting and hashing of whole text columns.

Tasks receive Arrow batches.  The UTF-8 bytes of a text column are one long
array, so words, word runs and sentences of many texts are found and hashed
with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words of ASCII letters, ASCII digits and everything beyond ASCII; 0 separates words.
WORD = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 0 for b in range(256))
# Words between ASCII white space, lower-cased.
SPACED = bytes(0 if b == 32 or 9 <= b <= 13 else LOWER[b] or 1 for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit changes every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
STEP, BACK = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on modulo 2**64, n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``size`` bytes of ``column``, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of several texts: hash, byte range and text number of each, and each text's first word."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, table: bytes = WORD, classes: bytes | None = None) -> Words:
    """Finds and hashes the words of all texts.

    ``table`` gives the byte that counts for each byte, 0 where no word is.
    With ``classes`` a word also ends where the class of its bytes changes.
    """
    n = len(data)
    seen = np.frombuffer(table, np.uint8)[data]
    kind = (seen != 0).astype(np.uint8) if classes is None else np.frombuffer(classes, np.uint8)[data]
    edge = np.zeros(n + 1, bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edge = np.flatnonzero(edge)
    start, end = edge[:-1], edge[1:]
    inside = kind[start] != 0 if n else np.zeros(0, bool)
    start, end = start[inside], end[inside]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[seen] * powers(STEP, n), out=total[1:])
    hashes = mix((total[end] - total[start]) * powers(BACK, n + 1)[start])
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(hashes, start, end, doc, first)


def split_column(column: pa.Array, table: bytes = WORD, classes: bytes | None = None, size: int = BLOCK_BYTES) -> Words:
    """``split_words`` of a large column, a block at a time, so that memory follows the words and not the bytes."""
    parts, texts, words, place = [], 0, 0, 0
    for block in blocks([pa.record_batch([column], names=["text"])], size=size):
        data, offsets = utf8(block.column("text"))
        part = split_words(data, offsets, table, classes)
        parts.append(Words(part.hashes, part.start + place, part.end + place, part.doc + texts, part.first[:-1] + words))
        texts, words, place = texts + len(block), words + len(part.hashes), place + len(data)
    if not parts:
        return split_words(*utf8(column), table, classes)
    whole = Words(*map(np.concatenate, zip(*parts)))
    return whole._replace(first=np.append(whole.first, words))


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the run's text.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    weights = powers(STEP, length + 1)[1:]
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    place = np.arange(len(hashes)) - first[doc]
    left = counts[doc] - place
    total = np.zeros(len(hashes), np.uint64)
    for i in range(length):
        total += np.where(left > i, padded[i : i + len(hashes)] * weights[i], np.uint64(0))
    keep = (left >= length) | (place == 0)
    return mix(total[keep]), doc[keep]
